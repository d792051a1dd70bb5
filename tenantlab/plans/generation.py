"""Generator steps applied to the stored tables' own keys.

Each job takes the keys of a stored raw table (one row per distinct key) and
applies one generator step to them: a keyed draw, a defect, a time
conversion, a key sampler or a whole table generator sized by the stored
table. Seeds default to 42 and each job draws under its own tag.

The reference SQL beside a job restates the same keyed draw in DuckDB:
``u = (('0x' || substr(md5(concat_ws(':', seed, tag, key)), 1, 13))::BIGINT + 0.5) / 2^52``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.functions import draws, isotime, text
from tenantlab.operators import defects, relations
from tenantlab.plans.raw_layer import audit_written
from tenantlab.session import new_work_dir
from tenantlab.sources import files, generators
from tenantlab.sources.raw import TABLE_NAMES, RawTables, distinct_events
from tenantlab.sources.twin import write_twin

SEED = 42
WINDOW_START_EPOCH = isotime.to_epoch_seconds("2024-01-01")
WINDOW_END_EPOCH = isotime.to_epoch_seconds("2025-12-31")


def _keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def weighted_category_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """A plan label per subscription, drawn in proportion to the plan weights."""
    subs = _keys(RawTables(spark, root).subscriptions, "subscription_id")
    return subs.select("subscription_id",
                       draws.weighted_choice(seed, "weighted_category", "subscription_id", *generators.PLANS).alias("label"))


WEIGHTED_CATEGORY_SQL = """
WITH k AS (SELECT DISTINCT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL),
u AS (SELECT subscription_id, ((('0x' || substr(md5(concat_ws(':', '42', 'weighted_category', CAST(subscription_id AS VARCHAR))), 1, 13))::BIGINT + 0.5e0) / 4503599627370496.0e0) * 100.0e0 AS x FROM k)
SELECT subscription_id, CASE WHEN x < 10.0e0 THEN 'Free' WHEN x < 45.0e0 THEN 'Starter' WHEN x < 80.0e0 THEN 'Pro'
                             WHEN x < 95.0e0 THEN 'Business' ELSE 'Enterprise' END AS label
FROM u
"""


def random_timestamp_job(spark: SparkSession, root: str, seed: int = SEED, start="2024-01-01",
                         end="2025-12-31") -> DataFrame:
    """A uniform whole-second sign-up time per user in [start, end) as UTC text."""
    lo, hi = isotime.to_epoch_seconds(start), isotime.to_epoch_seconds(end)
    if lo >= hi:
        raise ValueError("start must precede end")
    users = _keys(RawTables(spark, root).app_users, "user_id")
    return users.select("user_id", draws.random_timestamp(seed, "random_timestamp", "user_id", lo, hi).alias("ts"))


RANDOM_TIMESTAMP_SQL = """
WITH k AS (SELECT DISTINCT user_id FROM app_users WHERE user_id IS NOT NULL)
SELECT user_id, strftime(make_timestamp((1704067200 + CAST(floor(((('0x' || substr(md5(concat_ws(':', '42', 'random_timestamp', CAST(user_id AS VARCHAR))), 1, 13))::BIGINT + 0.5e0) / 4503599627370496.0e0) * 63072000.0e0) AS BIGINT)) * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS ts
FROM k
"""


def lognormal_amount_job(spark: SparkSession, root: str, seed: int = SEED, mu: float = 4.2,
                         sigma: float = 0.6) -> DataFrame:
    """A lognormal amount in cents per payment."""
    pays = _keys(RawTables(spark, root).payments, "payment_id")
    return pays.select("payment_id", draws.lognormal_cents(seed, "lognormal_amount", "payment_id", mu, sigma).alias("amount"))


def bernoulli_flag_job(spark: SparkSession, root: str, p: float = 0.002, seed: int = SEED) -> DataFrame:
    """A keyed true/false flag per event with probability ``p``."""
    ev = _keys(RawTables(spark, root).usage_events, "event_id")
    return ev.select("event_id", draws.bernoulli(seed, "bernoulli_flag", "event_id", p).alias("flag"))


BERNOULLI_FLAG_SQL = """
WITH k AS (SELECT DISTINCT event_id FROM usage_events WHERE event_id IS NOT NULL)
SELECT event_id, ((('0x' || substr(md5(concat_ws(':', '42', 'bernoulli_flag', CAST(event_id AS VARCHAR))), 1, 13))::BIGINT + 0.5e0) / 4503599627370496.0e0) < 0.002e0 AS flag
FROM k
"""


def inject_nulls_job(spark: SparkSession, root: str, rate: float = 0.03, seed: int = SEED) -> DataFrame:
    """Accounts with ``rate`` of industries blanked by keyed draws."""
    return defects.inject_nulls(RawTables(spark, root).accounts, "industry", rate, seed, "inject_nulls", "account_id")


INJECT_NULLS_SQL = """
SELECT account_id, account_name,
       CASE WHEN ((('0x' || substr(md5(concat_ws(':', '42', 'inject_nulls', CAST(account_id AS VARCHAR))), 1, 13))::BIGINT + 0.5e0) / 4503599627370496.0e0) < 0.03e0 THEN NULL ELSE industry END AS industry,
       region, tier, created_at
FROM accounts
"""


def inject_sentinel_job(spark: SparkSession, root: str, rate: float = 0.01, seed: int = SEED) -> DataFrame:
    """Users with ``rate`` of emails overwritten by 'bad_email'."""
    return defects.inject_sentinel(RawTables(spark, root).app_users, "email", "bad_email", rate, seed,
                                   "inject_sentinel", "user_id")


INJECT_SENTINEL_SQL = """
SELECT user_id, account_id,
       CASE WHEN ((('0x' || substr(md5(concat_ws(':', '42', 'inject_sentinel', CAST(user_id AS VARCHAR))), 1, 13))::BIGINT + 0.5e0) / 4503599627370496.0e0) < 0.01e0 THEN 'bad_email' ELSE email END AS email,
       role, created_at
FROM app_users
"""


def assign_churn_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Churn per subscription: 30% canceled with an end 30..364 days after the start."""
    subs = RawTables(spark, root).subscriptions.select("subscription_id", "start_at").dropDuplicates(["subscription_id"])
    out = defects.assign_churn(subs, "subscription_id", "start_at", seed, "assign_churn")
    return out.select("subscription_id", "start_at", "end_at", "status")


ASSIGN_CHURN_SQL = """
WITH s AS (SELECT subscription_id, start_at,
                  ((('0x' || substr(md5(concat_ws(':', '42', 'assign_churn.churn', CAST(subscription_id AS VARCHAR))), 1, 13))::BIGINT + 0.5e0) / 4503599627370496.0e0) < 0.3e0 AS churned,
                  30 + CAST(floor(((('0x' || substr(md5(concat_ws(':', '42', 'assign_churn.days', CAST(subscription_id AS VARCHAR))), 1, 13))::BIGINT + 0.5e0) / 4503599627370496.0e0) * 335.0e0) AS BIGINT) AS d,
                  epoch(try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ')) AS e
           FROM subscriptions)
SELECT subscription_id, start_at,
       CASE WHEN churned AND e IS NOT NULL THEN strftime(make_timestamp(CAST(e + d * 86400 AS BIGINT) * 1000000), '%Y-%m-%dT%H:%M:%SZ') END AS end_at,
       CASE WHEN churned THEN 'canceled' ELSE 'active' END AS status
FROM s
"""


def company_name_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """An invented company name per account."""
    acc = _keys(RawTables(spark, root).accounts, "account_id")
    return acc.select("account_id", text.company_name(seed, "company_name", "account_id").alias("name"))


def email_address_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """An invented address on a reserved example domain per user."""
    users = _keys(RawTables(spark, root).app_users, "user_id")
    return users.select("user_id", text.email_address(seed, "email_address", "user_id").alias("email"))


def uniform_int_job(spark: SparkSession, root: str, lo: int = 30, hi: int = 365, seed: int = SEED) -> DataFrame:
    """A uniform integer in [lo, hi) per subscription."""
    subs = _keys(RawTables(spark, root).subscriptions, "subscription_id")
    return subs.select("subscription_id", draws.uniform_int(seed, "uniform_int", "subscription_id", lo, hi).alias("value"))


UNIFORM_INT_SQL = """
WITH k AS (SELECT DISTINCT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)
SELECT subscription_id, 30 + CAST(floor(((('0x' || substr(md5(concat_ws(':', '42', 'uniform_int', CAST(subscription_id AS VARCHAR))), 1, 13))::BIGINT + 0.5e0) / 4503599627370496.0e0) * 335.0e0) AS BIGINT) AS value
FROM k
"""


def format_iso_job(spark: SparkSession, root: str) -> DataFrame:
    """Start epoch of each subscription and that epoch formatted back as UTC text."""
    subs = RawTables(spark, root).subscriptions.select("subscription_id", isotime.iso_epoch("start_at").alias("start_epoch"))
    return subs.select("subscription_id", "start_epoch", isotime.format_iso("start_epoch").alias("start_text"))


FORMAT_ISO_SQL = """
WITH s AS (SELECT subscription_id, CAST(epoch(try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ')) AS BIGINT) AS start_epoch FROM subscriptions)
SELECT subscription_id, start_epoch, strftime(make_timestamp(start_epoch * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS start_text FROM s
"""


def parse_iso_job(spark: SparkSession, root: str) -> DataFrame:
    """Epoch seconds and instant of each distinct event's time text."""
    ev = distinct_events(RawTables(spark, root).usage_events.select("event_id", "occurred_at"))
    return ev.select("event_id", isotime.iso_epoch("occurred_at").alias("occurred_epoch"),
                     isotime.parse_iso("occurred_at").alias("occurred_ts"))


PARSE_ISO_SQL = """
WITH e AS (SELECT DISTINCT event_id, try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM usage_events)
SELECT event_id, CAST(epoch(ts) AS BIGINT) AS occurred_epoch, ts AS occurred_ts FROM e
"""


def add_days_job(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Each subscription's start shifted by whole 24-hour days, as UTC text."""
    subs = RawTables(spark, root).subscriptions
    return subs.select("subscription_id", "start_at",
                       isotime.format_iso(isotime.add_days_epoch(isotime.iso_epoch("start_at"), F.lit(int(days))))
                       .alias("shifted_at"))


ADD_DAYS_SQL = """
SELECT subscription_id, start_at,
       strftime(make_timestamp(CAST(epoch(try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ')) + 30 * 86400 AS BIGINT) * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS shifted_at
FROM subscriptions
"""


def assign_epoch_job(spark: SparkSession, root: str, epoch_rows: int = 250_000) -> DataFrame:
    """Epoch (block of ``epoch_rows`` deliveries) of each distinct event."""
    return relations.assign_epoch(RawTables(spark, root).usage_events, "event_id", epoch_rows)


ASSIGN_EPOCH_SQL = """
WITH e AS (SELECT DISTINCT event_id FROM usage_events WHERE event_id IS NOT NULL)
SELECT event_id, CAST((row_number() OVER (ORDER BY event_id) - 1) // 250000 AS BIGINT) AS epoch FROM e
"""


def sample_fk_uniform_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """A uniformly drawn subscription per distinct payment."""
    raw = RawTables(spark, root)
    kids = _keys(raw.payments, "payment_id")
    return relations.sample_fk_uniform(kids, "payment_id", raw.subscriptions, "subscription_id", seed,
                                       "sample_fk_uniform").select("payment_id", "subscription_id")


def sample_fk_weighted_job(spark: SparkSession, root: str, seed: int = SEED, sigma: float = 1.0) -> DataFrame:
    """An account per distinct user, drawn with lognormal account weights."""
    raw = RawTables(spark, root)
    kids = _keys(raw.app_users, "user_id")
    return relations.sample_fk_weighted(kids, "user_id", raw.accounts, "account_id", seed, "sample_fk_weighted",
                                        sigma=sigma).select("user_id", "account_id")


def sample_fk_by_epoch_job(spark: SparkSession, root: str, seed: int = SEED, epoch_rows: int = 250_000,
                           sigma: float = 1.2) -> DataFrame:
    """A user per distinct event, drawn with lognormal weights redrawn per epoch."""
    raw = RawTables(spark, root)
    kids = relations.assign_epoch(raw.usage_events, "event_id", epoch_rows)
    return relations.sample_fk_by_epoch(kids, "event_id", "epoch", raw.app_users, "user_id", seed,
                                        "sample_fk_by_epoch", sigma=sigma).select("event_id", "epoch", "user_id")


def lookup_parent_job(spark: SparkSession, root: str) -> DataFrame:
    """Each event row with its user's account and role (lenient: unknown users get nulls)."""
    raw = RawTables(spark, root)
    ev = raw.usage_events.select("event_id", "user_id")
    return relations.lookup_parent(ev, raw.app_users, "user_id", "user_id", ["account_id", "role"],
                                   {"account_id": "user_account_id"}, strict=False)


LOOKUP_PARENT_SQL = """
SELECT e.event_id, e.user_id, u.account_id AS user_account_id, u.role
FROM usage_events e LEFT JOIN app_users u ON e.user_id = u.user_id
"""


def normalize_weights_job(spark: SparkSession, root: str) -> DataFrame:
    """Accounts weighted by their number of distinct users, as shares and
    cumulative intervals in account order."""
    raw = RawTables(spark, root)
    users = raw.app_users.select("account_id", "user_id").where(F.col("user_id").isNotNull()).distinct()
    weights = users.groupBy("account_id").agg(F.count(F.lit(1)).alias("weight"))
    parents = _keys(raw.accounts, "account_id").join(weights, "account_id", "inner")
    return relations.normalize_weights(parents, "account_id", "weight")


NORMALIZE_WEIGHTS_SQL = """
WITH w AS (SELECT a.account_id, count(DISTINCT u.user_id) AS weight
           FROM (SELECT DISTINCT account_id FROM accounts) a JOIN app_users u ON u.account_id = a.account_id
           GROUP BY 1)
SELECT account_id, weight, weight / sum(weight) OVER () AS share,
       CAST(coalesce(sum(weight) OVER (ORDER BY account_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS lo,
       CAST(sum(weight) OVER (ORDER BY account_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS hi
FROM w WHERE weight > 0
"""


def gen_accounts_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Generate as many accounts as the stored accounts table holds."""
    n = RawTables(spark, root).accounts.count()
    return generators.gen_accounts(spark, n, seed)


def gen_users_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Generate as many users as stored, spread over the stored accounts."""
    raw = RawTables(spark, root)
    return generators.gen_users(raw.accounts, raw.app_users.count(), seed)


def gen_subscriptions_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Generate as many subscriptions as stored, on the stored accounts."""
    raw = RawTables(spark, root)
    return generators.gen_subscriptions(raw.accounts, raw.subscriptions.count(), seed)


def gen_payments_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Generate as many payments as stored, on the stored subscriptions."""
    raw = RawTables(spark, root)
    return generators.gen_payments(raw.subscriptions, raw.payments.count(), seed)


def gen_events_job(spark: SparkSession, root: str, seed: int = SEED, epoch_rows: int = 250_000) -> DataFrame:
    """Generate as many usage events as stored, acted by the stored users,
    write them as zstd Parquet and return the stored table."""
    raw = RawTables(spark, root)
    events = generators.gen_events(raw.app_users, raw.usage_events.count(), seed, epoch_rows=epoch_rows)
    path = f"{new_work_dir(spark, 'gen_events')}/usage_events"
    files.write_parquet(events, path, "usage_events")
    return spark.read.parquet(path)


def gen_dataset_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Generate and write all five tables with the row counts of the stored
    ones; returns each written table's path and row count."""
    raw = RawTables(spark, root)
    counts = generators.DatasetSize(*[raw[name].count() for name in TABLE_NAMES])
    return generators.gen_dataset(spark, new_work_dir(spark, "gen_dataset"), counts, seed)


def gen_dataset_audit_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Generate and write all five tables with the row counts of the stored ones,
    then report row count and schema of what the written files give back."""
    raw = RawTables(spark, root)
    out = new_work_dir(spark, "gen_dataset_audit")
    generators.gen_dataset(spark, out, generators.DatasetSize(*[raw[name].count() for name in TABLE_NAMES]), seed)
    return audit_written(spark, out)


def next_delivery_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Generate the month after the stored two years at the stored pace."""
    raw = {name: RawTables(spark, root)[name] for name in TABLE_NAMES}
    # 31 days at the pace of the 730 stored ones.
    return generators.next_delivery(
        raw, new_work_dir(spark, "next-delivery"), "2025-12-31", "2026-01-31", Fraction(31, 730), seed
    )


def synthetic_twin_job(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Write an invented twin of the stored tables and compare the shares of both."""
    raw = {name: RawTables(spark, root)[name] for name in TABLE_NAMES}
    return write_twin(spark, raw, new_work_dir(spark, "twin"), seed)
