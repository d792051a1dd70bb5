"""Staging: typed, cleaned and de-duplicated copies of the raw tables, the
quarantine of defective rows, and keyed merges into staged tables.

Each ``stage_*`` core returns a lazy DataFrame; the ``*_job`` forms write the
staged table under the session's shared checkpoint folder and return the
table as stored (which also cuts the lineage for later readers).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tenantlab.functions import isotime, text
from tenantlab.operators.merge import insert_new_rows, upsert_dimension
from tenantlab.session import new_work_dir, spread, store, tasks_for
from tenantlab.sources.raw import KEYS, TABLE_NAMES, USAGE_EVENTS, RawTables, distinct_payments

log = logging.getLogger(__name__)

# Event types a valid staged event may carry.
VALID_EVENT_TYPES = ["login", "page_view", "click", "export", "api_call", "error"]

QUARANTINE_SCHEMA = "table_name string, row_key bigint, reason string"


def stage_accounts(accounts: DataFrame) -> DataFrame:
    """Trimmed names, parsed creation time, flagged missing industry; region
    'NA' stays text."""
    return accounts.select(
        "account_id",
        text.strip_blanks("account_name").alias("account_name"),
        "industry",
        (F.col("industry").isNull() | (text.strip_blanks("industry") == "")).alias("industry_missing"),
        "region",
        "tier",
        isotime.parse_iso("created_at").alias("created_at"),
    )


STAGE_ACCOUNTS_SQL = """
SELECT account_id, regexp_replace(account_name, '^\\s+|\\s+$', '', 'g') AS account_name, industry,
       industry IS NULL OR regexp_replace(industry, '^\\s+|\\s+$', '', 'g') = '' AS industry_missing,
       region, tier, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at
FROM accounts
"""


def stage_users(app_users: DataFrame) -> DataFrame:
    """Normalised email with a validity flag, parsed sign-up time."""
    norm = text.email_norm("email")
    return app_users.select(
        "user_id", "account_id",
        norm.alias("email_norm"),
        text.email_valid(norm).alias("email_valid"),
        "role",
        isotime.parse_iso("created_at").alias("created_at"),
    )


STAGE_USERS_SQL = """
WITH u AS (SELECT *, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm FROM app_users)
SELECT user_id, account_id, email_norm,
       coalesce(regexp_full_match(email_norm, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'), false) AS email_valid,
       role, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at
FROM u
"""


def stage_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Parsed times, whole-day duration and a flag for the churn rule."""
    s = subscriptions.select(
        "subscription_id", "account_id", "plan", "status",
        isotime.iso_epoch("start_at").alias("_s"),
        isotime.iso_epoch("end_at").alias("_e"),
    )
    consistent = ((F.col("status") == "canceled") & F.col("_e").isNotNull() & (F.col("_e") > F.col("_s"))) | (
        (F.col("status") == "active") & F.col("_e").isNull()
    )
    return s.select(
        "subscription_id", "account_id", "plan",
        isotime.epoch_to_ts(F.col("_s")).alias("start_at"),
        isotime.epoch_to_ts(F.col("_e")).alias("end_at"),
        "status",
        F.floor((F.col("_e") - F.col("_s")) / 86400).cast("bigint").alias("duration_days"),
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )


STAGE_SUBSCRIPTIONS_SQL = """
WITH s AS (SELECT *, try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ') AS st,
                  try_strptime(end_at, '%Y-%m-%dT%H:%M:%SZ') AS en FROM subscriptions)
SELECT subscription_id, account_id, plan, st AS start_at, en AS end_at, status,
       CAST(floor((epoch(en) - epoch(st)) / 86400) AS BIGINT) AS duration_days,
       coalesce((status = 'canceled' AND en IS NOT NULL AND en > st) OR (status = 'active' AND en IS NULL), false)
           AS consistent
FROM s
"""


def stage_payments(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One row per payment_id with parsed time, a missing-amount flag and the
    plan and account of its subscription (null when it does not exist)."""
    p = distinct_payments(payments)
    subs = subscriptions.select(F.col("subscription_id").alias("_sid"), "account_id", "plan").dropDuplicates(["_sid"])
    j = p.join(subs, p["subscription_id"] == subs["_sid"], "left")
    return j.select(
        "payment_id", "subscription_id", "account_id", "plan",
        isotime.parse_iso("paid_at").alias("paid_at"),
        "amount", "currency", "status",
        F.col("amount").isNull().alias("amount_missing"),
    )


STAGE_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT p.payment_id, p.subscription_id, s.account_id, s.plan,
       try_strptime(p.paid_at, '%Y-%m-%dT%H:%M:%SZ') AS paid_at, p.amount, p.currency, p.status,
       p.amount IS NULL AS amount_missing
FROM p LEFT JOIN subscriptions s ON p.subscription_id = s.subscription_id
"""

STAGED_EVENT_COLUMNS = ["event_id", "account_id", "user_id", "event_type", "occurred_at", "event_date",
                        "device", "os", "user_known"]


def _event_checks(events: DataFrame) -> DataFrame:
    ev = events.withColumn("_e", isotime.iso_epoch("occurred_at"))
    return ev.withColumn("_time_ok", F.col("_e").isNotNull()).withColumn(
        "_type_ok", F.coalesce(F.col("event_type").isin(VALID_EVENT_TYPES), F.lit(False))
    )


def stage_events(events: DataFrame, app_users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into (staged valid events, quarantine rows).

    An event is valid when its time parses and its type is a known one.
    Quarantine rows are (table_name, row_key, reason) with reason
    'missing_time' or 'unknown_event_type'; each is there once. Staged copies of an
    event are left for the writer, whose shuffle brings them together anyway.
    """
    ev = _event_checks(events)
    # Nearly all users are known. The few others are found first, so that the log needn't be shuffled by user.
    users = app_users.select("user_id")
    unknown = store(events.select("user_id").distinct().join(users, "user_id", "left_anti")).withColumnRenamed("user_id", "_uid")
    valid = ev.where(F.col("_time_ok") & F.col("_type_ok")).join(unknown, F.col("user_id") == F.col("_uid"), "left")
    staged = valid.select(
        "event_id", "account_id", "user_id", "event_type",
        isotime.epoch_to_ts(F.col("_e")).alias("occurred_at"),
        isotime.utc_date("_e").alias("event_date"),
        "device", "os",
        (F.col("user_id").isNotNull() & F.col("_uid").isNull()).alias("user_known"),
    )
    bad = ev.where(~(F.col("_time_ok") & F.col("_type_ok")))
    quarantine = bad.select(
        F.lit("usage_events").alias("table_name"),
        F.col("event_id").alias("row_key"),
        F.explode(F.array_compact(F.array(
            F.when(~F.col("_time_ok"), F.lit("missing_time")),
            F.when(~F.col("_type_ok"), F.lit("unknown_event_type")),
        ))).alias("reason"),
    ).distinct()
    return staged, quarantine


STAGE_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM usage_events),
v AS (SELECT *, try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM e)
SELECT event_id, account_id, user_id, event_type, ts AS occurred_at, CAST(ts AS DATE) AS event_date, device, os,
       EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = v.user_id) AS user_known
FROM v WHERE ts IS NOT NULL AND event_type IN ('login', 'page_view', 'click', 'export', 'api_call', 'error')
"""


def quarantine_bad_rows(app_users: DataFrame, payments: DataFrame, events: DataFrame) -> DataFrame:
    """Every raw row with a known defect as (table_name, row_key, reason);
    a row with two defects appears twice, repeated rows once."""
    users = stage_users(app_users).where(~F.col("email_valid")).select(
        F.lit("app_users").alias("table_name"), F.col("user_id").alias("row_key"), F.lit("invalid_email").alias("reason")
    )
    pays = payments.where(F.col("amount").isNull()).select(
        F.lit("payments").alias("table_name"), F.col("payment_id").alias("row_key"), F.lit("missing_amount").alias("reason")
    )
    ev = _event_checks(events.select("event_id", "user_id", "event_type", "occurred_at"))
    known = app_users.select(F.col("user_id").alias("_uid")).where(F.col("_uid").isNotNull()).distinct()
    ev = ev.join(known, F.col("user_id") == F.col("_uid"), "left")
    ev_bad = ev.select(
        F.lit("usage_events").alias("table_name"),
        F.col("event_id").alias("row_key"),
        F.explode(F.array_compact(F.array(
            F.when(~F.col("_time_ok"), F.lit("missing_time")),
            F.when(~F.col("_type_ok"), F.lit("unknown_event_type")),
            F.when(F.col("_uid").isNull(), F.lit("unknown_user")),
        ))).alias("reason"),
    )
    return users.unionByName(pays).unionByName(ev_bad).distinct()


QUARANTINE_BAD_ROWS_SQL = """
WITH u AS (SELECT user_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS n FROM app_users),
e AS (SELECT DISTINCT event_id, user_id, event_type, try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM usage_events)
SELECT DISTINCT 'app_users' AS table_name, user_id AS row_key, 'invalid_email' AS reason FROM u
  WHERE NOT coalesce(regexp_full_match(n, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'), false)
UNION SELECT DISTINCT 'payments', payment_id, 'missing_amount' FROM payments WHERE amount IS NULL
UNION SELECT 'usage_events', event_id, 'missing_time' FROM e WHERE ts IS NULL
UNION SELECT 'usage_events', event_id, 'unknown_event_type' FROM e
  WHERE event_type IS NULL OR event_type NOT IN ('login', 'page_view', 'click', 'export', 'api_call', 'error')
UNION SELECT 'usage_events', event_id, 'unknown_user' FROM e
  WHERE NOT EXISTS (SELECT 1 FROM app_users a WHERE a.user_id = e.user_id)
"""


def _write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stage_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(stage_accounts(RawTables(spark, root).accounts), new_work_dir(spark, "stage_accounts"))


def write_staged_users(app_users: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write staged users to ``path``; returns the stored table and the number
    of invalid emails, counted during the write."""
    staged = stage_users(app_users)
    obs = Observation("stage_users")
    observed = staged.observe(obs, F.count_if(~F.col("email_valid")).alias("invalid_emails"))
    stored = _write_and_read(observed, path)
    return stored, int(obs.get["invalid_emails"])


def stage_users_job(spark: SparkSession, root: str) -> DataFrame:
    stored, invalid = write_staged_users(RawTables(spark, root).app_users, new_work_dir(spark, "stage_users"))
    log.info("staged users with an invalid email: %d", invalid)
    return stored


def stage_subscriptions_job(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(stage_subscriptions(RawTables(spark, root).subscriptions),
                           new_work_dir(spark, "stage_subscriptions"))


def stage_payments_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return _write_and_read(stage_payments(raw.payments, raw.subscriptions), new_work_dir(spark, "stage_payments"))


def write_staged_events(events: DataFrame, app_users: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the usage log to ``out``, staged by event date, and its quarantine;
    returns both as stored.

    Both are written in overwrite mode, so a rerun replaces them and leaves no
    duplicates.
    """
    staged, quarantine = stage_events(events, app_users)
    quarantine = _write_and_read(quarantine, f"{out}/quarantine")
    # By ranges of date and id each task writes a few contiguous dates instead of one
    # small file per date, and a large date is still split over several tasks. Copies of
    # an event lie in one range, so dropping them needs no other shuffle.
    order = ["event_date", "event_id"]
    staged = staged.repartitionByRange(tasks_for(events), *order).dropDuplicates(order)
    return _write_and_read(staged, f"{out}/events", ["event_date"]), quarantine


def stage_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage the usage log and return the valid events."""
    raw = RawTables(spark, root)
    return write_staged_events(raw.usage_events, raw.app_users, new_work_dir(spark, "stage_events"))[0]


def stage_events_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage the usage log and return the rejected events, one row per reason."""
    raw = RawTables(spark, root)
    return write_staged_events(raw.usage_events, raw.app_users, new_work_dir(spark, "stage_events"))[1]


STAGE_EVENTS_QUARANTINE_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_type, try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM usage_events)
SELECT 'usage_events' AS table_name, event_id AS row_key, 'missing_time' AS reason FROM e WHERE ts IS NULL
UNION ALL
SELECT 'usage_events', event_id, 'unknown_event_type' FROM e
WHERE event_type IS NULL OR event_type NOT IN ('login', 'page_view', 'click', 'export', 'api_call', 'error')
"""


def load_warehouse(raw: RawTables, out: str) -> DataFrame:
    """Write all five staged tables under ``out`` and account for every raw row.

    Returns table_name, raw_rows, repeated_rows (beyond the first of their key;
    only payments and events are exported more than once), quarantined_rows and
    loaded_rows. Raises when a table's counts don't add up.
    """
    events, quarantine = write_staged_events(raw.usage_events, raw.app_users, f"{out}/usage_events")
    staged = {
        "accounts": _write_and_read(stage_accounts(raw.accounts), f"{out}/accounts"),
        "app_users": write_staged_users(raw.app_users, f"{out}/app_users")[0],
        "subscriptions": _write_and_read(stage_subscriptions(raw.subscriptions), f"{out}/subscriptions"),
        "payments": _write_and_read(stage_payments(raw.payments, raw.subscriptions), f"{out}/payments"),
        "usage_events": events,
    }
    rows = []
    for name in TABLE_NAMES:
        stored, repeated, rejected = raw[name].count(), 0, 0
        if name in ("payments", "usage_events"):
            repeated = stored - spread(raw[name].select(KEYS[name]), KEYS[name]).distinct().count()
        if name == "usage_events":
            rejected = quarantine.select("row_key").distinct().count()
        loaded = staged[name].count()
        if stored != repeated + rejected + loaded:
            raise RuntimeError(f"{name}: {stored} rows, but {repeated} repeated, {rejected} quarantined, {loaded} loaded")
        rows.append((name, stored, repeated, rejected, loaded))
    return raw.spark.createDataFrame(
        rows,
        "table_name string, raw_rows bigint, repeated_rows bigint, quarantined_rows bigint, loaded_rows bigint",
    )


def load_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the stored raw tables into a new warehouse folder."""
    return load_warehouse(RawTables(spark, root), new_work_dir(spark, "warehouse"))


LOAD_WAREHOUSE_SQL = """
WITH bad AS (
  SELECT DISTINCT event_id FROM usage_events
  WHERE try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ') IS NULL OR event_type IS NULL
     OR event_type NOT IN ('login', 'page_view', 'click', 'export', 'api_call', 'error')),
t AS (
  SELECT 'accounts' AS table_name, count(*) AS raw_rows, 0 AS repeated_rows, 0 AS quarantined_rows FROM accounts
  UNION ALL SELECT 'app_users', count(*), 0, 0 FROM app_users
  UNION ALL SELECT 'subscriptions', count(*), 0, 0 FROM subscriptions
  UNION ALL SELECT 'payments', count(*), count(*) - count(DISTINCT payment_id), 0 FROM payments
  UNION ALL SELECT 'usage_events', count(*), count(*) - count(DISTINCT event_id), (SELECT count(*) FROM bad) FROM usage_events)
SELECT *, raw_rows - repeated_rows - quarantined_rows AS loaded_rows FROM t
"""


def quarantine_bad_rows_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return _write_and_read(quarantine_bad_rows(raw.app_users, raw.payments, raw.usage_events),
                           new_work_dir(spark, "quarantine"))


def merge_events_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the raw usage log into an empty keyed event table, then merge it
    again; the second application inserts nothing."""
    target = f"{new_work_dir(spark, 'merge_events')}/events"
    batch = RawTables(spark, root).usage_events
    for _ in range(2):
        insert_new_rows(spark, target, batch, "event_id")
    return spark.read.schema(USAGE_EVENTS).parquet(target)


def upsert_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the cleaned accounts snapshot into an empty dimension twice; the
    second application updates nothing."""
    dim = new_work_dir(spark, "account_dimension")
    snapshot = stage_accounts(RawTables(spark, root).accounts).drop("industry_missing")
    result = None
    for _ in range(2):
        result = upsert_dimension(spark, dim, snapshot, "account_id")
    return result.select("account_id", "account_name", "industry", "region", "tier", "created_at", "updated")
