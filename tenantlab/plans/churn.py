"""A model of which subscriptions will be canceled, from what is known after a month.

Each subscription is described by its plan and account and by its first 30 days:
check-ins with the account team, payment attempts and the account's usage. Nothing
later enters, so a new subscription can be scored as soon as its first month is over.
The model is a logistic regression that Spark trains on all cores.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.functions import isotime
from tenantlab.session import materialize
from tenantlab.sources.generators import PLANS, REGIONS, TIERS
from tenantlab.sources.raw import RawTables, distinct_events, distinct_payments

FIRST_DAYS = 30
# One subscription in so many is kept from training, to judge the model by.
FOLDS = 5
REGULARISATION = 0.01

CHECKINS = "checkin_id long, subscription_id long, checked_at string, seats long, seats_used long, satisfaction long"


def held_out(subscription_id: Column) -> Column:
    return F.crc32(subscription_id.cast("string")) % FOLDS == 0


def churn_features(raw: RawTables, checkins: DataFrame) -> DataFrame:
    """subscription_id, plan, canceled and one numeric column for each feature.

    A subscription without check-ins, payments or usage in its first days has zeros
    there; so has one without a valid start, and check-ins say how many there were.
    """
    start = isotime.iso_epoch("start_at")
    contracts = materialize(
        raw.subscriptions.select(
            "subscription_id", "account_id", "plan", start.alias("start"), (F.col("status") == "canceled").alias("canceled")
        )
    )
    begins = contracts.select("subscription_id", "start")

    def early(rows: DataFrame, time: str) -> DataFrame:
        """``rows`` of a subscription's first days."""
        age = isotime.iso_epoch(time) - F.col("start")
        return rows.join(begins, "subscription_id").where(age.between(0, FIRST_DAYS * isotime.SECONDS_PER_DAY - 1))

    used = F.col("seats_used") / F.nullif("seats", F.lit(0))
    meetings = early(checkins, "checked_at").groupBy("subscription_id").agg(
        F.count("*").alias("checkins"),
        F.avg(used).alias("seats_used"),
        F.max_by(used, "checked_at").alias("last_seats_used"),
        # The distance from a neutral answer, so that a missing one is neutral, too.
        F.avg(F.col("satisfaction") - 3).alias("satisfaction"),
    )
    attempts = early(distinct_payments(raw.payments), "paid_at").groupBy("subscription_id").agg(
        F.count_if(F.col("status") == "paid").alias("paid"), F.count_if(F.col("status") == "failed").alias("failed")
    )
    # Usage by account and day, then the first days of each subscription: no event meets every contract of its account.
    day = isotime.utc_date(isotime.iso_epoch("occurred_at"))
    daily = distinct_events(raw.usage_events.select("event_id", "account_id", "event_type", day.alias("day"))).groupBy(
        "account_id", "day"
    ).agg(F.count("*").alias("events"), F.count_if(F.col("event_type") == "error").alias("errors"))
    first_days = F.sequence(isotime.utc_date("start"), F.date_add(isotime.utc_date("start"), FIRST_DAYS - 1))
    usage = (
        contracts.select("subscription_id", "account_id", F.explode(first_days).alias("day"))
        .join(daily, ["account_id", "day"])
        .groupBy("subscription_id")
        .agg(F.log1p(F.sum("events")).alias("events"), F.log1p(F.sum("errors")).alias("errors"))
    )
    # Sorted out by key, so that a repeated account doesn't repeat its subscriptions.
    accounts = raw.accounts.select("account_id", "tier", "region").dropDuplicates(["account_id"])
    joined = contracts.join(accounts, "account_id", "left")
    for part in (meetings, attempts, usage):
        joined = joined.join(part, "subscription_id", "left")
    features = {c: F.col(c).cast("double") for part in (meetings, attempts, usage) for c in part.columns[1:]}
    for column, (values, _) in {"plan": PLANS, "tier": TIERS, "region": REGIONS}.items():
        features |= {f"{column}_{value}": (F.col(column) == value).cast("double") for value in values[1:]}
    return joined.select(
        "subscription_id", "plan", "canceled", *[F.coalesce(f, F.lit(0.0)).alias(name) for name, f in features.items()]
    )


def churn_propensity(raw: RawTables, checkins: DataFrame) -> DataFrame:
    """Score every subscription by how likely it is to be canceled.

    Returns subscription_id, held_out (kept from training), canceled, plan_rate (the
    share of canceled ones among the training subscriptions of its plan, for
    comparison; null for a plan without any) and score, from 0 to 1. Without training
    subscriptions the score is null.
    """
    table = churn_features(raw, checkins)
    names = table.columns[3:]
    rows = materialize(
        VectorAssembler(inputCols=names, outputCol="features")
        .transform(table.withColumn("held_out", held_out(F.col("subscription_id"))))
        .select("subscription_id", "plan", "canceled", "held_out", "features", F.col("canceled").cast("double").alias("label"))
    )
    training = rows.where("NOT held_out AND label IS NOT NULL")
    if training.isEmpty():
        scored = rows.withColumn("score", F.lit(None).cast("double"))
    else:
        model = LogisticRegression(regParam=REGULARISATION, maxIter=50).fit(training)
        scores = F.get(vector_to_array("probability"), F.lit(1))
        # A model that has seen no canceled subscription knows only one outcome.
        scored = model.transform(rows).withColumn("score", F.coalesce(scores, F.lit(0.0)))
    rates = training.groupBy("plan").agg(F.avg("label").alias("plan_rate"))
    return scored.join(rates, "plan", "left").select("subscription_id", "held_out", "canceled", "plan_rate", "score")


def churn_propensity_job(spark: SparkSession, root: str) -> DataFrame:
    """Train on the stored subscriptions and score all of them."""
    checkins = spark.read.schema(CHECKINS).parquet(f"{root.rstrip('/')}/checkins.parquet")
    return churn_propensity(RawTables(spark, root), checkins)
