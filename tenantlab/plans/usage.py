"""Product-usage jobs over the usage log (and the accounts and users it names).

Re-delivered copies of an event are exact copies, so jobs that count events
first keep one row per event_id; jobs that only ask which (account, month)
or (user, day) pairs occur skip that shuffle, since copies cannot change a
set of distinct values. Event times are read as UTC text; events without a
valid time are left out wherever a time is needed.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlab.functions import draws, isotime
from tenantlab.operators.ordered import ordered_prefix
from tenantlab.operators.sessions import assign_sessions
from tenantlab.session import spread, store
from tenantlab.sources.raw import RawTables, distinct_events

LAST_MONTH = _dt.date(2025, 12, 1)


def _timed(events: DataFrame, *cols: str, dedupe: bool = True) -> DataFrame:
    ev = events.select("event_id", *cols, "occurred_at")
    if dedupe:
        ev = distinct_events(ev)
    return ev.withColumn("_e", isotime.iso_epoch("occurred_at")).where(F.col("_e").isNotNull()).drop("occurred_at")


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC date of occurrence: distinct events, active users and accounts."""
    ev = _timed(events, "user_id", "account_id")
    return ev.groupBy(isotime.utc_date("_e").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("account_id").alias("active_accounts"),
    )


DAILY_ACTIVE_USERS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, account_id,
                  try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM usage_events)
SELECT CAST(ts AS DATE) AS event_date, count(*) AS events,
       count(DISTINCT user_id) AS active_users, count(DISTINCT account_id) AS active_accounts
FROM e WHERE ts IS NOT NULL GROUP BY 1
"""


def monthly_active_accounts(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per UTC month and account tier: active accounts, active users, events.

    Events are reduced to (month, account, user) counts before the join to
    accounts, so the join sees one row per active account-user-month.
    """
    ev = _timed(events, "user_id", "account_id")
    per = ev.groupBy(isotime.utc_month("_e").alias("month"), "account_id", "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    tiers = accounts.select(F.col("account_id").alias("_aid"), "tier").dropDuplicates(["_aid"])
    joined = per.join(tiers, per["account_id"] == tiers["_aid"], "left")
    return joined.groupBy("month", "tier").agg(
        F.count_distinct("account_id").alias("active_accounts"),
        F.count_distinct("user_id").alias("active_users"),
        F.sum("n").alias("events"),
    )


MONTHLY_ACTIVE_ACCOUNTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, account_id,
                  try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM usage_events)
SELECT CAST(date_trunc('month', e.ts) AS DATE) AS month, a.tier,
       count(DISTINCT e.account_id) AS active_accounts, count(DISTINCT e.user_id) AS active_users,
       count(*) AS events
FROM e LEFT JOIN accounts a ON e.account_id = a.account_id
WHERE e.ts IS NOT NULL GROUP BY 1, 2
"""


def event_mix_by_device(events: DataFrame) -> DataFrame:
    """Per (device, event_type): distinct events and share within the device."""
    ev = distinct_events(events.select("event_id", "device", "event_type"))
    counts = ev.groupBy("device", "event_type").agg(F.count(F.lit(1)).alias("events"))
    # The window runs over the aggregated (device, type) table, which is tiny.
    per_device = F.sum("events").over(Window.partitionBy("device"))
    return counts.select("device", "event_type", "events", (F.col("events") / per_device).alias("share_in_device"))


EVENT_MIX_BY_DEVICE_SQL = """
WITH e AS (SELECT DISTINCT event_id, device, event_type FROM usage_events),
c AS (SELECT device, event_type, count(*) AS events FROM e GROUP BY 1, 2)
SELECT device, event_type, events, events / sum(events) OVER (PARTITION BY device) AS share_in_device FROM c
"""


def top_accounts_by_events(events: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the most distinct events and their share of all events."""
    ev = distinct_events(events.select("event_id", "account_id"))
    counts = ev.groupBy("account_id").agg(F.count(F.lit(1)).alias("events"))
    total = ev.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("events").desc(), F.col("account_id").asc_nulls_last()).limit(k)
    # Ranking runs over the k rows kept by the top-k, not over the table.
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("account_id").asc_nulls_last()))
    return top.select(rank.cast("int").alias("rank"), "account_id", "events", (F.col("events") / total).alias("share"))


TOP_ACCOUNTS_BY_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, account_id FROM usage_events),
c AS (SELECT account_id, count(*) AS events FROM e GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY events DESC, account_id ASC) AS INTEGER) AS rank,
             account_id, events, events / (SELECT count(*) FROM e) AS share FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def account_seat_mix(accounts: DataFrame, app_users: DataFrame) -> DataFrame:
    """Per account (zeros included): users and users per role."""
    seats = app_users.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("role") == "admin").alias("admins"),
        F.count_if(F.col("role") == "member").alias("members"),
        F.count_if(F.col("role") == "viewer").alias("viewers"),
    )
    out = accounts.select("account_id").join(seats, "account_id", "left")
    return out.select("account_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                      for c in ("users", "admins", "members", "viewers")])


ACCOUNT_SEAT_MIX_SQL = """
SELECT a.account_id, count(u.user_id) AS users,
       count(u.user_id) FILTER (WHERE u.role = 'admin') AS admins,
       count(u.user_id) FILTER (WHERE u.role = 'member') AS members,
       count(u.user_id) FILTER (WHERE u.role = 'viewer') AS viewers
FROM accounts a LEFT JOIN app_users u ON u.account_id = a.account_id
GROUP BY a.account_id
"""


def events_per_user_by_epoch(events: DataFrame, app_users: DataFrame, epoch_rows: int = 250_000) -> DataFrame:
    """Per block of ``epoch_rows`` deliveries (distinct event_id order): events,
    active users, the busiest user's share and the coefficient of variation of
    events per user over all users of app_users (zeros included)."""
    ev = distinct_events(events.select("event_id", "user_id"))
    ev = ordered_prefix(ev, "event_id", F.lit(1).cast("bigint"), "_ord")
    ev = ev.withColumn("epoch", F.floor(F.col("_ord") / F.lit(int(epoch_rows))).cast("bigint"))
    per_user = ev.groupBy("epoch", "user_id").agg(F.count(F.lit(1)).alias("c"))
    known_users = app_users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    per_user = per_user.join(known_users.withColumn("_known", F.lit(True)), "user_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    n_users = known_users.agg(F.count(F.lit(1))).scalar().cast("double")
    agg = per_user.groupBy("epoch").agg(
        F.sum("c").alias("events"),
        F.count(F.lit(1)).alias("active_users"),
        F.max("c").alias("_top"),
        F.sum(F.when(known, F.col("c"))).alias("_s1"),
        F.sum(F.when(known, F.col("c") * F.col("c"))).alias("_s2"),
    )
    mean = F.coalesce(F.col("_s1"), F.lit(0)) / n_users
    var = F.greatest(F.coalesce(F.col("_s2"), F.lit(0)) / n_users - mean * mean, F.lit(0.0))
    return agg.select(
        "epoch", "events", "active_users",
        (F.col("_top") / F.col("events")).alias("top_user_share"),
        F.when(mean > 0, F.sqrt(var) / mean).alias("cv"),
    )


EVENTS_PER_USER_BY_EPOCH_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id FROM usage_events),
r AS (SELECT *, (row_number() OVER (ORDER BY event_id) - 1) // 250000 AS epoch FROM e),
c AS (SELECT epoch, user_id, count(*) AS n FROM r GROUP BY 1, 2),
u AS (SELECT DISTINCT user_id FROM app_users),
ep AS (SELECT DISTINCT epoch FROM r),
k AS (SELECT ep.epoch, coalesce(c.n, 0) AS n FROM ep CROSS JOIN u
      LEFT JOIN c ON c.epoch = ep.epoch AND c.user_id = u.user_id),
cv AS (SELECT epoch, stddev_pop(n) / avg(n) AS cv FROM k GROUP BY 1),
s AS (SELECT epoch, sum(n) AS events, count(*) AS active_users, max(n) / sum(n) AS top_user_share FROM c GROUP BY 1)
SELECT CAST(s.epoch AS BIGINT) AS epoch, s.events, s.active_users, s.top_user_share, cv.cv
FROM s JOIN cv ON s.epoch = cv.epoch
"""


# A user with more events than this is shared by several tasks.
BUSY_EVENTS = 1_000_000


def user_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per user, split where the gap between consecutive events (by
    occurrence time, ties by event_id) exceeds ``gap_seconds``."""
    timed = events.select("event_id", "user_id", "event_type", isotime.iso_epoch("occurred_at").alias("epoch"))
    return find_sessions(timed.where("epoch IS NOT NULL"), gap_seconds)


def find_sessions(timed: DataFrame, gap_seconds: int) -> DataFrame:
    """``user_sessions`` of events (event_id, user_id, event_type, epoch), copies included.

    One shuffle by user serves every step. Users with more than BUSY_EVENTS events
    would fill a task; they are few, and their events are shared out by day.
    """
    busy = timed.groupBy("user_id").count().where(F.col("count") > BUSY_EVENTS).select("user_id").collect()
    is_busy = reduce(or_, [F.col("user_id").eqNullSafe(F.lit(r.user_id)) for r in busy], F.lit(False))
    sessions = _sessions(spread(timed.where(~is_busy), "user_id").distinct(), gap_seconds, None)
    if busy:
        sessions = sessions.unionByName(_sessions(distinct_events(timed.where(is_busy)), gap_seconds, isotime.SECONDS_PER_DAY))
    return sessions


def _sessions(ev: DataFrame, gap_seconds: int, bucket_seconds: int | None) -> DataFrame:
    ev = assign_sessions(ev, "user_id", "epoch", "event_id", gap_seconds, bucket_seconds)
    agg = ev.groupBy("user_id", "session_seq").agg(
        F.min("epoch").alias("_s"),
        F.max("epoch").alias("_t"),
        F.count(F.lit(1)).alias("events"),
        F.array_sort(F.collect_set("event_type")).alias("event_types"),
    )
    return agg.select(
        "user_id", "session_seq",
        isotime.epoch_to_ts(F.col("_s")).alias("session_start"),
        isotime.epoch_to_ts(F.col("_t")).alias("session_end"),
        "events", "event_types",
    )


USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, event_type,
                  try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM usage_events),
v AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev FROM e WHERE ts IS NOT NULL),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch(ts) - epoch(prev) > 1800 THEN 1 ELSE 0 END AS st FROM v),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS seq FROM f)
SELECT user_id, CAST(seq AS INTEGER) AS session_seq, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS events, list_sort(list_distinct(list(event_type))) AS event_types
FROM g GROUP BY user_id, seq
"""


def account_usage_summary(events: DataFrame) -> DataFrame:
    """Per account in the log: events, distinct users, first and last event
    time, exports, API calls, errors and error rate.

    Distinct users come from a two-step aggregation (account, user) ->
    account instead of a distinct aggregate, which keeps partial aggregation.
    """
    ev = distinct_events(events.select("event_id", "account_id", "user_id", "event_type", "occurred_at"))
    ts = isotime.iso_epoch("occurred_at")
    per_user = ev.groupBy("account_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.count_if(F.col("event_type") == "export").alias("x"),
        F.count_if(F.col("event_type") == "api_call").alias("a"),
        F.count_if(F.col("event_type") == "error").alias("r"),
    )
    agg = per_user.groupBy("account_id").agg(
        F.sum("n").alias("events"),
        F.count("user_id").alias("users"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum("x").alias("exports"),
        F.sum("a").alias("api_calls"),
        F.sum("r").alias("errors"),
    )
    return agg.select(
        "account_id", "events", "users",
        isotime.epoch_to_ts(F.col("_first")).alias("first_event_at"),
        isotime.epoch_to_ts(F.col("_last")).alias("last_event_at"),
        "exports", "api_calls", "errors",
        (F.col("errors") / F.col("events")).alias("error_rate"),
    )


ACCOUNT_USAGE_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT event_id, account_id, user_id, event_type,
                  try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM usage_events)
SELECT account_id, count(*) AS events, count(DISTINCT user_id) AS users,
       min(ts) AS first_event_at, max(ts) AS last_event_at,
       count(*) FILTER (WHERE event_type = 'export') AS exports,
       count(*) FILTER (WHERE event_type = 'api_call') AS api_calls,
       count(*) FILTER (WHERE event_type = 'error') AS errors,
       count(*) FILTER (WHERE event_type = 'error') / count(*) AS error_rate
FROM e GROUP BY account_id
"""


def account_cohort_retention(accounts: DataFrame, events: DataFrame, last_month: _dt.date = LAST_MONTH) -> DataFrame:
    """Share of accounts created in a UTC month that are active k months later,
    for k = 0 .. the offset of ``last_month`` (zeros included)."""
    cohorts = accounts.select("account_id", isotime.iso_epoch("created_at").alias("_c")).where(
        F.col("_c").isNotNull()
    ).select("account_id", isotime.utc_month("_c").alias("cohort_month"))
    active = _timed(events, "account_id", dedupe=False).select(
        "account_id", isotime.month_index(isotime.utc_month("_e")).alias("_mi")
    ).distinct()
    joined = active.join(cohorts, "account_id").withColumn(
        "month_offset", (F.col("_mi") - isotime.month_index("cohort_month")).cast("int")
    ).where(F.col("month_offset") >= 0)
    counts = joined.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_accounts"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = isotime.month_index(F.lit(last_month)) - isotime.month_index("cohort_month")
    grid = sizes.where(last >= 0).withColumn("month_offset", F.explode(F.sequence(F.lit(0), last.cast("int"))))
    out = grid.join(counts, ["cohort_month", "month_offset"], "left")
    return out.select(
        "cohort_month", "month_offset", "cohort_size",
        F.coalesce(F.col("active_accounts"), F.lit(0)).cast("bigint").alias("active_accounts"),
        (F.coalesce(F.col("active_accounts"), F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


ACCOUNT_COHORT_RETENTION_SQL = """
WITH c AS (SELECT account_id, CAST(date_trunc('month', try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')) AS DATE) AS cm
           FROM accounts WHERE try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL),
s AS (SELECT cm, count(*) AS n FROM c GROUP BY 1),
a AS (SELECT DISTINCT account_id, CAST(date_trunc('month', try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ')) AS DATE) AS am
      FROM usage_events WHERE try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL),
k AS (SELECT c.cm, (year(a.am) * 12 + month(a.am)) - (year(c.cm) * 12 + month(c.cm)) AS k, count(*) AS n
      FROM a JOIN c ON a.account_id = c.account_id GROUP BY 1, 2),
g AS (SELECT s.cm, s.n, CAST(o.k AS INTEGER) AS k FROM s,
      LATERAL (SELECT unnest(range(0, (2025 * 12 + 12) - (year(s.cm) * 12 + month(s.cm)) + 1)) AS k) o)
SELECT g.cm AS cohort_month, g.k AS month_offset, g.n AS cohort_size, coalesce(k.n, 0) AS active_accounts,
       coalesce(k.n, 0) / g.n AS retention
FROM g LEFT JOIN k ON g.cm = k.cm AND g.k = k.k
"""


def account_360(accounts: DataFrame, app_users: DataFrame, subscriptions: DataFrame, payments: DataFrame,
                events: DataFrame) -> DataFrame:
    """One profile row per account: seats, subscriptions (and live ones), paid
    amounts per currency, events and the last event time.

    Every child table is first aggregated to one row per account_id, so the
    final joins are one-to-one on the account key.
    """
    seats = app_users.groupBy("account_id").agg(F.count(F.lit(1)).alias("users"))
    subs = subscriptions.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(F.col("end_at").isNull()).alias("live_subscriptions"),
    )
    paid = _paid_by_subscription(payments)
    sub_accounts = subscriptions.select("subscription_id", "account_id").dropDuplicates(["subscription_id"])
    money = paid.join(sub_accounts, "subscription_id").groupBy("account_id").agg(
        *[F.sum(F.when(F.col("currency") == c, F.col("amt"))).alias(f"_{c}") for c in ("USD", "EUR", "GBP")]
    )
    ev = distinct_events(events.select("event_id", "account_id", "occurred_at"))
    usage = ev.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("events"), F.max(isotime.iso_epoch("occurred_at")).alias("_last")
    )
    out = (
        accounts.select("account_id", "tier", "region", "industry")
        .join(seats, "account_id", "left")
        .join(subs, "account_id", "left")
        .join(money, "account_id", "left")
        .join(usage, "account_id", "left")
    )
    zero = F.lit(0).cast("decimal(38,2)")
    return out.select(
        "account_id", "tier", "region", "industry",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("users", "subscriptions", "live_subscriptions")],
        *[F.coalesce(F.col(f"_{c}"), zero).cast("double").alias(f"paid_{c.lower()}") for c in ("USD", "EUR", "GBP")],
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        isotime.epoch_to_ts(F.col("_last")).alias("last_event_at"),
    )


def _paid_by_subscription(payments: DataFrame) -> DataFrame:
    """Paid amounts per (subscription, currency) over distinct payments."""
    p = payments.select("payment_id", "subscription_id", "amount", "currency", "status").dropDuplicates(["payment_id"])
    p = p.where((F.col("status") == "paid") & F.col("amount").isNotNull())
    return p.groupBy("subscription_id", "currency").agg(F.sum(F.col("amount").cast("decimal(38,2)")).alias("amt"))


ACCOUNT_360_SQL = """
WITH u AS (SELECT account_id, count(*) AS n FROM app_users GROUP BY 1),
s AS (SELECT account_id, count(*) AS n, count(*) FILTER (WHERE end_at IS NULL) AS live FROM subscriptions GROUP BY 1),
p AS (SELECT DISTINCT * FROM payments),
m AS (SELECT s.account_id,
             sum(CAST(p.amount AS DECIMAL(38,2))) FILTER (WHERE p.currency = 'USD') AS usd,
             sum(CAST(p.amount AS DECIMAL(38,2))) FILTER (WHERE p.currency = 'EUR') AS eur,
             sum(CAST(p.amount AS DECIMAL(38,2))) FILTER (WHERE p.currency = 'GBP') AS gbp
      FROM p JOIN subscriptions s ON p.subscription_id = s.subscription_id
      WHERE p.status = 'paid' AND p.amount IS NOT NULL GROUP BY 1),
e AS (SELECT DISTINCT event_id, account_id, occurred_at FROM usage_events),
v AS (SELECT account_id, count(*) AS n, max(try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ')) AS last FROM e GROUP BY 1)
SELECT a.account_id, a.tier, a.region, a.industry,
       coalesce(u.n, 0) AS users, coalesce(s.n, 0) AS subscriptions, coalesce(s.live, 0) AS live_subscriptions,
       CAST(coalesce(m.usd, 0) AS DOUBLE) AS paid_usd, CAST(coalesce(m.eur, 0) AS DOUBLE) AS paid_eur,
       CAST(coalesce(m.gbp, 0) AS DOUBLE) AS paid_gbp,
       coalesce(v.n, 0) AS events, v.last AS last_event_at
FROM accounts a LEFT JOIN u ON u.account_id = a.account_id LEFT JOIN s ON s.account_id = a.account_id
LEFT JOIN m ON m.account_id = a.account_id LEFT JOIN v ON v.account_id = a.account_id
"""


def approx_daily_distinct_users(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC date: exact distinct events and a theta sketch estimate of distinct users.

    Theta sketches merge in partial aggregation, don't depend on the order of
    rows and are exact while a day has fewer than 2^lg_k users; beyond that the
    relative error is about 1 / sqrt(2^lg_k) (under 1% at lg_k = 14).
    """
    ev = _timed(events, "user_id")
    return ev.groupBy(isotime.utc_date("_e").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_k)).alias("approx_users"),
    )


def heavy_hitter_users(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Users producing at least ``share`` of all distinct events.

    Counts come from a partially aggregated group-by, so they are exact (well
    inside the allowed error) and only per-user totals cross the shuffle.
    """
    ev = distinct_events(events.select("event_id", "user_id"))
    total = ev.agg(F.count(F.lit(1))).scalar()
    counts = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("approx_events"))
    return counts.where(F.col("approx_events") >= F.lit(float(share)) * total)


def sample_events_by_type(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable sample of about ``fraction`` of distinct events.

    Each event is kept by a keyed draw on its event_id, so every event type
    is sampled at the same rate, a larger fraction keeps a superset, and the
    filter runs before the de-duplication shuffle.
    """
    keep = draws.bernoulli(seed, "sample_events", "event_id", fraction)
    return events.where(keep).distinct()


def daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_users(RawTables(spark, root).usage_events)


def monthly_active_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return monthly_active_accounts(raw.usage_events, raw.accounts)


def event_mix_by_device_job(spark: SparkSession, root: str) -> DataFrame:
    return event_mix_by_device(RawTables(spark, root).usage_events)


def top_accounts_by_events_job(spark: SparkSession, root: str) -> DataFrame:
    return top_accounts_by_events(RawTables(spark, root).usage_events)


def account_seat_mix_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return account_seat_mix(raw.accounts, raw.app_users)


def events_per_user_by_epoch_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return events_per_user_by_epoch(raw.usage_events, raw.app_users)


def user_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return user_sessions(RawTables(spark, root).usage_events)


def account_usage_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return account_usage_summary(RawTables(spark, root).usage_events)


def account_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return account_cohort_retention(raw.accounts, raw.usage_events)


def account_360_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return account_360(raw.accounts, raw.app_users, raw.subscriptions, raw.payments, raw.usage_events)


def approx_daily_distinct_users_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_distinct_users(RawTables(spark, root).usage_events)


def heavy_hitter_users_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_users(RawTables(spark, root).usage_events)


def sample_events_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_events_by_type(RawTables(spark, root).usage_events)


FUNNEL_STEPS = {"login": "logged_in", "page_view": "viewed", "click": "clicked", "export": "exported"}


def activation_funnel(app_users: DataFrame, events: DataFrame) -> DataFrame:
    """Per sign-up month, the users who reached each of FUNNEL_STEPS in order.

    A step is reached at the first event of its type at or after the time of the
    step before. Each step joins only the distinct times of its own event type,
    so every event is shuffled at most once and a busy user has at most one row
    for each second.
    """
    users = app_users.select("user_id", isotime.iso_epoch("created_at").alias("signed_up")).where("signed_up IS NOT NULL")
    reached = ["signed_up"]
    for event_type, column in FUNNEL_STEPS.items():
        times = (
            events.where(F.col("event_type") == event_type)
            .select("user_id", isotime.iso_epoch("occurred_at").alias("at"))
            .where("at IS NOT NULL")
            .distinct()
        )
        users = (
            users.join(times, "user_id", "left")
            .groupBy("user_id", *reached)
            .agg(F.min(F.when(F.col("at") >= F.col(reached[-1]), F.col("at"))).alias(column))
        )
        reached.append(column)
    return users.groupBy(isotime.utc_month("signed_up").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("users"), *[F.count(c).alias(c) for c in FUNNEL_STEPS.values()]
    )


ACTIVATION_FUNNEL_SQL = """
WITH e AS (SELECT user_id, event_type, try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM usage_events),
u AS (SELECT user_id, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS t0 FROM app_users),
a AS (SELECT u.user_id, t0, min(ts) AS t1 FROM u LEFT JOIN e ON e.user_id = u.user_id AND event_type = 'login' AND ts >= t0
      WHERE t0 IS NOT NULL GROUP BY ALL),
b AS (SELECT a.*, (SELECT min(ts) FROM e WHERE e.user_id = a.user_id AND event_type = 'page_view' AND ts >= t1) AS t2 FROM a),
c AS (SELECT b.*, (SELECT min(ts) FROM e WHERE e.user_id = b.user_id AND event_type = 'click' AND ts >= t2) AS t3 FROM b),
d AS (SELECT c.*, (SELECT min(ts) FROM e WHERE e.user_id = c.user_id AND event_type = 'export' AND ts >= t3) AS t4 FROM c)
SELECT CAST(date_trunc('month', t0) AS DATE) AS signup_month, count(*) AS users, count(t1) AS logged_in,
       count(t2) AS viewed, count(t3) AS clicked, count(t4) AS exported
FROM d GROUP BY 1
"""


def activation_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return activation_funnel(raw.app_users, raw.usage_events)


# How many earlier weeks show what is usual for a day, and how far from it counts.
PATTERN_WEEKS = 8
ANOMALY_FACTOR = 5
# Days of all accounts that one task judges.
DAYS_PER_TASK = 1_000_000


def usage_anomalies(events: DataFrame) -> DataFrame:
    """Days on which an account's number of events is far from that weekday's usual one.

    Usual is the median of the same weekday in the eight weeks before, and far is
    more than five times the median deviation in those weeks, but never less than
    five times the square root of the median, or five events. Judged are all days,
    silent ones included, from eight weeks after the account's first event to the
    last day of the log. Events without a valid time are left out.
    """
    timed = events.select("event_id", "account_id", isotime.utc_date(isotime.iso_epoch("occurred_at")).alias("event_date"))
    timed = distinct_events(timed).where("event_date IS NOT NULL")
    daily = store(timed.groupBy("account_id", "event_date").agg(F.count("*").alias("events")))
    last, days, accounts = daily.agg(
        F.max("event_date"), F.datediff(F.max("event_date"), F.min("event_date")), F.count_distinct("account_id")
    ).first()
    # Silent days follow the active day before them. They are made where they are judged, in
    # as many tasks as there are days for: the small table of active days would fit into one.
    account = Window.partitionBy("account_id").orderBy("event_date")
    until = F.coalesce(F.date_sub(F.lead("event_date").over(account), 1), F.lit(last).cast("date"))
    calendar = (
        daily.repartition(accounts * (days or 0) // DAYS_PER_TASK + 1, "account_id")
        .select("*", F.first("event_date").over(account).alias("first"), until.alias("until"))
        .select("account_id", "first", "events", F.posexplode(F.sequence("event_date", "until")).alias("silent", "event_date"))
        .withColumn("events", F.when(F.col("silent") == 0, F.col("events")).otherwise(0))
    )
    same_weekday = Window.partitionBy("account_id", F.dayofweek("event_date")).orderBy("event_date")
    # The mean of the two values in the middle.
    middle = lambda values: F.slice(F.array_sort(values), PATTERN_WEEKS // 2, 2)
    median = lambda values: F.aggregate(middle(values), F.lit(0.0), lambda total, n: total + n) / 2
    # A generated column is computed once a row; the filter below would repeat a plain one's expression.
    once = lambda name, value: F.inline(F.array(F.struct(value.alias(name))))
    days = (
        calendar.withColumn("earlier", F.array(*[F.lag("events", week).over(same_weekday) for week in range(1, PATTERN_WEEKS + 1)]))
        .where(F.datediff("event_date", "first") >= 7 * PATTERN_WEEKS)
        .select("*", once("baseline", median("earlier")))
        .select("*", once("spread", median(F.transform("earlier", lambda n: F.abs(n - F.col("baseline"))))))
    )
    limit = ANOMALY_FACTOR * F.greatest("spread", F.sqrt("baseline"), F.lit(1.0))
    return days.where(F.abs(F.col("events") - F.col("baseline")) > limit).select(
        "account_id", "event_date", "events", "baseline", "spread"
    )


USAGE_ANOMALIES_SQL = """
WITH e AS (SELECT DISTINCT event_id, account_id, CAST(try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS d
           FROM usage_events),
c AS (SELECT account_id, d, count(*) AS n FROM e WHERE d IS NOT NULL GROUP BY account_id, d),
g AS (SELECT account_id, CAST(unnest(generate_series(min(d) + 56, (SELECT max(d) FROM c), INTERVAL 1 DAY)) AS DATE) AS d
      FROM c GROUP BY account_id),
p AS (SELECT g.account_id, g.d, coalesce(c.n, 0) AS n
      FROM g CROSS JOIN range(1, 9) AS w(k) LEFT JOIN c ON c.account_id = g.account_id AND c.d = g.d - CAST(7 * w.k AS INTEGER)),
b AS (SELECT account_id, d, list(n) AS ns, median(n) AS baseline FROM p GROUP BY account_id, d),
s AS (SELECT account_id, d, baseline, list_median(list_transform(ns, lambda n: abs(n - baseline))) AS spread FROM b)
SELECT s.account_id, s.d AS event_date, coalesce(c.n, 0) AS events, baseline, spread
FROM s LEFT JOIN c ON c.account_id = s.account_id AND c.d = s.d
WHERE abs(coalesce(c.n, 0) - baseline) > 5 * greatest(spread, sqrt(baseline), 1)
"""


def usage_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return usage_anomalies(RawTables(spark, root).usage_events)
