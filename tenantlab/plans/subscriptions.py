"""Subscription lifecycle jobs: churn, monthly activity, overlaps and gaps.

Lifetimes are [start_at, end_at) with an open end while a subscription is
active. Order-dependent questions (overlaps, the next subscription) are
answered with time buckets so that an account holding a large share of all
subscriptions is still split over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlab.functions import isotime
from tenantlab.operators.holdings import held_at, held_intervals, held_periods
from tenantlab.operators.merge import read_dimension, try_read, write_version
from tenantlab.session import materialize, new_work_dir
from tenantlab.sources.raw import RawTables, distinct_events

CALENDAR_START = _dt.date(2024, 1, 1)
CALENDAR_END = _dt.date(2025, 12, 1)


def churn_by_plan(subscriptions: DataFrame) -> DataFrame:
    """Per plan: subscriptions, canceled, churn rate and mean canceled length in days."""
    s = subscriptions.select(
        "plan", "status",
        (isotime.iso_epoch("end_at") - isotime.iso_epoch("start_at")).alias("_len"),
    )
    canceled = F.col("status") == "canceled"
    agg = s.groupBy("plan").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(canceled).alias("canceled"),
        F.avg(F.when(canceled, F.col("_len") / 86400.0)).alias("mean_canceled_days"),
    )
    return agg.select("plan", "subscriptions", "canceled",
                      (F.col("canceled") / F.col("subscriptions")).alias("churn_rate"), "mean_canceled_days")


CHURN_BY_PLAN_SQL = """
SELECT plan, count(*) AS subscriptions,
       count(*) FILTER (WHERE status = 'canceled') AS canceled,
       count(*) FILTER (WHERE status = 'canceled') / count(*) AS churn_rate,
       avg((epoch(try_strptime(end_at, '%Y-%m-%dT%H:%M:%SZ')) - epoch(try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ'))) / 86400.0)
           FILTER (WHERE status = 'canceled') AS mean_canceled_days
FROM subscriptions GROUP BY plan
"""


def active_subscriptions_by_month(subscriptions: DataFrame, first_month: _dt.date = CALENDAR_START,
                                  last_month: _dt.date = CALENDAR_END) -> DataFrame:
    """Per calendar month and plan: subscriptions live in the month, started in
    it and ended in it; every (month, plan present) pair appears.

    Each subscription is expanded only over the months it is live (at most
    the calendar length), so the work is linear in subscriptions.
    """
    s = subscriptions.select(
        "plan",
        isotime.iso_epoch("start_at").alias("_s"),
        isotime.iso_epoch("end_at").alias("_e"),
        F.col("end_at").isNull().alias("_open"),
    ).where(F.col("_s").isNotNull() & (F.col("_open") | F.col("_e").isNotNull()))
    cal_lo, cal_hi = F.lit(first_month), F.lit(last_month)
    first_live = F.greatest(isotime.utc_month("_s"), cal_lo)
    last_live = F.least(F.when(F.col("_open"), cal_hi).otherwise(isotime.utc_month(F.col("_e") - 1)), cal_hi)
    live = s.where(first_live <= last_live).select(
        "plan", F.explode(F.sequence(first_live, last_live, F.expr("INTERVAL 1 MONTH"))).alias("month")
    ).groupBy("month", "plan").agg(F.count(F.lit(1)).alias("live"))
    started = s.groupBy(isotime.utc_month("_s").alias("month"), "plan").agg(F.count(F.lit(1)).alias("started"))
    ended = s.where(F.col("_e").isNotNull()).groupBy(isotime.utc_month("_e").alias("month"), "plan").agg(
        F.count(F.lit(1)).alias("ended")
    )
    grid = subscriptions.select("plan").distinct().select(
        "plan", F.explode(F.sequence(cal_lo, cal_hi, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    out = grid.join(live, ["month", "plan"], "left").join(started, ["month", "plan"], "left").join(
        ended, ["month", "plan"], "left"
    )
    return out.select(
        "month", "plan",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("live", "started", "ended")],
    )


ACTIVE_SUBSCRIPTIONS_BY_MONTH_SQL = """
WITH s AS (SELECT plan, end_at IS NULL AS open_end,
                  try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ') AS st,
                  try_strptime(end_at, '%Y-%m-%dT%H:%M:%SZ') AS en FROM subscriptions),
v AS (SELECT * FROM s WHERE st IS NOT NULL AND (open_end OR en IS NOT NULL)),
m AS (SELECT CAST(x AS DATE) AS month FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(x)),
g AS (SELECT m.month, p.plan FROM m, (SELECT DISTINCT plan FROM subscriptions) p)
SELECT g.month, g.plan,
  (SELECT count(*) FROM v WHERE v.plan IS NOT DISTINCT FROM g.plan AND v.st < g.month + INTERVAL 1 MONTH
      AND (v.open_end OR v.en > g.month)) AS live,
  (SELECT count(*) FROM v WHERE v.plan IS NOT DISTINCT FROM g.plan AND v.st >= g.month AND v.st < g.month + INTERVAL 1 MONTH) AS started,
  (SELECT count(*) FROM v WHERE v.plan IS NOT DISTINCT FROM g.plan AND v.en >= g.month AND v.en < g.month + INTERVAL 1 MONTH) AS ended
FROM g
"""


def accounts_without_subscription(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Accounts that appear in no subscription, with tier and region."""
    return accounts.select("account_id", "tier", "region").join(
        subscriptions.select("account_id"), "account_id", "left_anti"
    )


ACCOUNTS_WITHOUT_SUBSCRIPTION_SQL = """
SELECT account_id, tier, region FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.account_id = a.account_id)
"""


def latest_subscription_per_account(subscriptions: DataFrame) -> DataFrame:
    """Each account's most recently started subscription (ties: larger id;
    unparseable starts rank lowest) and its number of subscriptions.

    A max over a struct is a partial aggregate, so a hot account is combined
    map-side instead of being sorted in one task.
    """
    e = isotime.iso_epoch("start_at")
    best = F.max(
        F.struct(
            e.isNotNull().alias("has_start"),
            F.coalesce(e, F.lit(0)).alias("start_epoch"),
            F.col("subscription_id"),
            F.col("plan"),
            F.col("status"),
        )
    )
    agg = subscriptions.groupBy("account_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("subscriptions"))
    return agg.select(
        "account_id",
        F.col("_b.subscription_id").alias("subscription_id"),
        F.col("_b.plan").alias("plan"),
        F.col("_b.status").alias("status"),
        F.when(F.col("_b.has_start"), isotime.epoch_to_ts(F.col("_b.start_epoch"))).alias("start_at"),
        "subscriptions",
    )


LATEST_SUBSCRIPTION_PER_ACCOUNT_SQL = """
WITH s AS (SELECT *, try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ') AS st,
                  count(*) OVER (PARTITION BY account_id) AS n,
                  row_number() OVER (PARTITION BY account_id
                      ORDER BY try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ') DESC NULLS LAST, subscription_id DESC) AS rn
           FROM subscriptions)
SELECT account_id, subscription_id, plan, status, st AS start_at, n AS subscriptions FROM s WHERE rn = 1
"""


def _lifetimes(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.select(
        "account_id", "subscription_id",
        isotime.iso_epoch("start_at").alias("_s"),
        isotime.iso_epoch("end_at").alias("_e"),
    ).where(F.col("_s").isNotNull())


def overlapping_subscriptions(subscriptions: DataFrame, bucket_seconds: int = 30 * 86400) -> DataFrame:
    """Pairs of subscriptions of one account whose lifetimes overlap.

    Interval join by time bucket: the later-starting subscription b is keyed
    by the bucket of its start; the earlier one a is listed for every bucket
    from its start to its end (open ends up to the latest start). Each
    candidate pair meets in exactly one bucket, and the candidates are close
    to the true overlaps instead of all pairs of an account.
    """
    life = _lifetimes(subscriptions)
    max_bucket = life.agg(F.floor(F.max("_s") / bucket_seconds)).scalar()
    a_last = F.least(F.floor(F.coalesce(F.col("_e"), F.col("_s")) / bucket_seconds), max_bucket)
    a_side = life.select(
        F.col("account_id"),
        F.col("subscription_id").alias("id_a"),
        F.col("_s").alias("s_a"),
        F.col("_e").alias("e_a"),
        F.explode(
            F.sequence(
                F.floor(F.col("_s") / bucket_seconds).cast("bigint"),
                F.greatest(
                    F.when(F.col("_e").isNull(), max_bucket).otherwise(a_last),
                    F.floor(F.col("_s") / bucket_seconds),
                ).cast("bigint"),
            )
        ).alias("_bucket"),
    )
    b_side = life.select(
        "account_id",
        F.col("subscription_id").alias("id_b"),
        F.col("_s").alias("s_b"),
        F.col("_e").alias("e_b"),
        F.floor(F.col("_s") / bucket_seconds).cast("bigint").alias("_bucket"),
    )
    later = (F.col("s_a") < F.col("s_b")) | ((F.col("s_a") == F.col("s_b")) & (F.col("id_a") < F.col("id_b")))
    overlap = (F.col("e_a").isNull() | (F.col("s_b") < F.col("e_a"))) & (
        F.col("e_b").isNull() | (F.col("s_a") < F.col("e_b"))
    )
    pairs = a_side.join(b_side, ["account_id", "_bucket"]).where(later & overlap)
    return pairs.select(
        "account_id",
        F.least("id_a", "id_b").alias("subscription_id_a"),
        F.greatest("id_a", "id_b").alias("subscription_id_b"),
        isotime.epoch_to_ts(F.col("s_b")).alias("overlap_start"),
        isotime.epoch_to_ts(F.least("e_a", "e_b")).alias("overlap_end"),
    )


OVERLAPPING_SUBSCRIPTIONS_SQL = """
WITH s AS (SELECT account_id, subscription_id,
                  try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ') AS st,
                  try_strptime(end_at, '%Y-%m-%dT%H:%M:%SZ') AS en FROM subscriptions),
v AS (SELECT * FROM s WHERE st IS NOT NULL)
SELECT a.account_id, a.subscription_id AS subscription_id_a, b.subscription_id AS subscription_id_b,
       greatest(a.st, b.st) AS overlap_start,
       CASE WHEN a.en IS NULL THEN b.en WHEN b.en IS NULL THEN a.en ELSE least(a.en, b.en) END AS overlap_end
FROM v a JOIN v b ON a.account_id = b.account_id AND a.subscription_id < b.subscription_id
WHERE (a.en IS NULL OR b.st < a.en) AND (b.en IS NULL OR a.st < b.en)
"""


def renewal_gaps(subscriptions: DataFrame) -> DataFrame:
    """For each canceled subscription followed by another of its account (by
    start, ties by id): the next one and the gap in days from end to next start.

    The successor is found without ordering a whole account in one task: the
    next start after each subscription is the minimum (start, id) among later
    ones, computed as an aggregation over (account, time bucket) plus a
    running minimum over the account's much smaller bucket table.
    """
    life = _lifetimes(subscriptions)
    bucket_seconds = 86400
    keyed = life.withColumn("_ord", F.struct(F.col("_s").alias("s"), F.col("subscription_id").alias("id")))
    keyed = keyed.withColumn("_bucket", F.floor(F.col("_s") / bucket_seconds).cast("bigint"))
    # Next subscription inside the same bucket (buckets of one account-day are small).
    w_in = Window.partitionBy("account_id", "_bucket").orderBy("_s", "subscription_id")
    keyed = keyed.withColumn("_next_in", F.lead("_ord").over(w_in))
    # First subscription of each later bucket.
    firsts = keyed.groupBy("account_id", "_bucket").agg(F.min("_ord").alias("_first"))
    w_b = Window.partitionBy("account_id").orderBy("_bucket").rowsBetween(1, 1)
    firsts = firsts.withColumn("_next_bucket_first", F.first("_first").over(w_b)).drop("_first")
    joined = keyed.join(firsts, ["account_id", "_bucket"], "left")
    nxt = F.coalesce(F.col("_next_in"), F.col("_next_bucket_first"))
    out = joined.where(F.col("_e").isNotNull() & nxt.isNotNull())
    return out.select(
        "account_id", "subscription_id",
        nxt.getField("id").alias("next_subscription_id"),
        isotime.epoch_to_ts(F.col("_e")).alias("ended_at"),
        isotime.epoch_to_ts(nxt.getField("s")).alias("next_started_at"),
        ((nxt.getField("s") - F.col("_e")) / 86400.0).alias("gap_days"),
    )


RENEWAL_GAPS_SQL = """
WITH s AS (SELECT account_id, subscription_id,
                  try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ') AS st,
                  try_strptime(end_at, '%Y-%m-%dT%H:%M:%SZ') AS en FROM subscriptions),
v AS (SELECT *, lead(subscription_id) OVER w AS nid, lead(st) OVER w AS nst
      FROM s WHERE st IS NOT NULL
      WINDOW w AS (PARTITION BY account_id ORDER BY st, subscription_id))
SELECT account_id, subscription_id, nid AS next_subscription_id, en AS ended_at, nst AS next_started_at,
       (epoch(nst) - epoch(en)) / 86400.0 AS gap_days
FROM v WHERE en IS NOT NULL AND nid IS NOT NULL
"""


def _held_plans(subscriptions: DataFrame, last_second: int | None = None) -> DataFrame:
    """Which subscription and plan each account holds from when on (see ``held_intervals``)."""
    start, end = isotime.iso_epoch("start_at"), isotime.iso_epoch("end_at")
    return held_intervals(
        subscriptions.where(F.col("account_id").isNotNull() & (F.col("end_at").isNull() | end.isNotNull())).select(
            F.col("account_id").alias("key"),
            F.col("subscription_id").alias("id"),
            F.col("plan").alias("value"),
            start.alias("start"),
            end.alias("end"),
        ),
        last_second,
    )


def plan_at_event(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each distinct event with the subscription and plan its account held at that moment.

    An account holds the live subscription that started last (of several the one
    with the largest id); one with a malformed time is never live. Without one, or
    without a valid event time, both are null.
    """
    timed = distinct_events(events.select("event_id", "account_id", "event_type", "occurred_at")).select(
        "event_id", "event_type", F.col("account_id").alias("key"), isotime.iso_epoch("occurred_at").alias("at")
    )
    last = events.agg(F.max(isotime.iso_epoch("occurred_at"))).first()[0]
    return held_at(timed, _held_plans(subscriptions, last or 0)).select(
        "event_id",
        F.col("key").alias("account_id"),
        "event_type",
        isotime.epoch_to_ts("at").alias("occurred_at"),
        F.col("id").alias("subscription_id"),
        F.col("value").alias("plan"),
    )


PLAN_AT_EVENT_SQL = """
WITH s AS (SELECT account_id, subscription_id, plan, end_at,
                  try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ') AS st,
                  try_strptime(end_at, '%Y-%m-%dT%H:%M:%SZ') AS en FROM subscriptions),
e AS (SELECT DISTINCT event_id, account_id, event_type,
                      try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM usage_events),
h AS (SELECT e.event_id, max((s.st, s.subscription_id, s.plan)) AS held
      FROM e JOIN s ON s.account_id = e.account_id AND s.st <= e.ts AND (s.end_at IS NULL OR e.ts < s.en)
      GROUP BY e.event_id)
SELECT event_id, account_id, event_type, ts AS occurred_at, held[2] AS subscription_id, held[3] AS plan
FROM e LEFT JOIN h USING (event_id)
"""


def plan_periods(subscriptions: DataFrame) -> DataFrame:
    """The longest periods in which each account holds the same plan.

    They begin with the first plan and leave no gaps: plan is null while an account
    holds none, and valid_to is null for the last period. See ``plan_at_event`` for
    what an account holds.
    """
    return held_periods(_held_plans(subscriptions)).select(
        F.col("key").alias("account_id"),
        isotime.epoch_to_ts("valid_from").alias("valid_from"),
        isotime.epoch_to_ts("valid_to").alias("valid_to"),
        F.col("value").alias("plan"),
    )


ACCOUNT_HISTORY_SQL = """
WITH s AS (SELECT account_id, subscription_id, plan, end_at,
                  try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ') AS st,
                  try_strptime(end_at, '%Y-%m-%dT%H:%M:%SZ') AS en FROM subscriptions),
v AS (SELECT * FROM s WHERE st IS NOT NULL AND (end_at IS NULL OR st < en)),
t AS (SELECT account_id, st AS ts FROM v UNION SELECT account_id, en FROM v WHERE en IS NOT NULL),
h AS (SELECT t.account_id, t.ts, max((v.st, v.subscription_id, v.plan)) AS held
      FROM t LEFT JOIN v ON v.account_id = t.account_id AND v.st <= t.ts AND (v.en IS NULL OR t.ts < v.en)
      GROUP BY t.account_id, t.ts),
c AS (SELECT account_id, ts, held[3] AS plan, lag(held[3]) OVER (PARTITION BY account_id ORDER BY ts) AS before FROM h)
SELECT account_id, ts AS valid_from, lead(ts) OVER (PARTITION BY account_id ORDER BY ts) AS valid_to, plan
FROM c WHERE plan IS DISTINCT FROM before
"""


def merge_account_history(spark: SparkSession, root: str, delivery: DataFrame) -> DataFrame:
    """Merge a ``delivery`` of subscriptions into the plan history kept at ``root``.

    The folder holds every distinct subscription row delivered so far and the
    history in versions. Only accounts with new rows are worked out again; the
    others are taken over, and a repeated delivery writes nothing. Of different rows
    for one subscription the one with the latest end counts, whatever their order:
    a canceled subscription doesn't become active again.
    """
    rows = ["subscription_id", "account_id", "plan", "start_at", "end_at"]
    history = read_dimension(spark, f"{root}/history")
    known = try_read(spark, f"{root}/subscriptions")
    fresh = delivery.select(*rows).distinct()
    if known is not None:
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in rows]
        fresh = fresh.alias("new").join(known.alias("old"), same, "left_anti")
    fresh = materialize(fresh)
    if history is not None and fresh.isEmpty():
        return history
    everything = fresh if known is None else known.union(fresh)
    # A correction can move a subscription to another account: both are touched.
    moved = everything.join(fresh.select("subscription_id").distinct(), "subscription_id", "left_semi")
    touched = materialize(moved.select("account_id").distinct())
    newest = everything.groupBy("subscription_id").agg(F.max(F.struct("end_at", "start_at", "account_id", "plan")).alias("row"))
    current = newest.select("subscription_id", "row.*").join(touched, "account_id", "left_semi")
    periods = plan_periods(current)
    if history is not None:
        periods = history.join(touched, "account_id", "left_anti").unionByName(periods)
    result = write_version(spark, f"{root}/history", periods)
    # Stored last: if this run breaks off before, the next one merges the delivery again.
    fresh.write.mode("append").parquet(f"{root}/subscriptions")
    return result


def churn_by_plan_job(spark: SparkSession, root: str) -> DataFrame:
    return churn_by_plan(RawTables(spark, root).subscriptions)


def active_subscriptions_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return active_subscriptions_by_month(RawTables(spark, root).subscriptions)


def accounts_without_subscription_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return accounts_without_subscription(raw.accounts, raw.subscriptions)


def latest_subscription_per_account_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_subscription_per_account(RawTables(spark, root).subscriptions)


def overlapping_subscriptions_job(spark: SparkSession, root: str) -> DataFrame:
    return overlapping_subscriptions(RawTables(spark, root).subscriptions)


def renewal_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return renewal_gaps(RawTables(spark, root).subscriptions)


def plan_at_event_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return plan_at_event(raw.usage_events, raw.subscriptions)


def account_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the plan history from a late first half, the whole table and the first half again."""
    subscriptions = RawTables(spark, root).subscriptions
    half = subscriptions.where(F.xxhash64("subscription_id") % 2 == 0)
    path = new_work_dir(spark, "account-history")
    for delivery in (half, subscriptions, half):
        history = merge_account_history(spark, path, delivery)
    return history
