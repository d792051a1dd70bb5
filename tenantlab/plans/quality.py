"""Data-quality jobs: invariants, orphans, defect rates, category shares,
fan-out skew, duplicates and timing anomalies of the raw tables.

Child tables are aggregated per foreign key before they meet their parent,
so orphan and fan-out checks join one row per key, not one row per child.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.functions import isotime, text
from tenantlab.operators.near_text import near_pairs
from tenantlab.session import materialize, spread
from tenantlab.sources import generators
from tenantlab.sources.raw import RawTables, distinct_events, distinct_payments

log = logging.getLogger(__name__)

WINDOW_START = "2024-01-01T00:00:00Z"
WINDOW_END = "2025-12-31T00:00:00Z"

# Expected category shares in percent: the generator's reference weights.
EXPECTED_SHARES = {
    column: dict(zip(*weights))
    for column, weights in {
        "accounts.industry": generators.INDUSTRIES,
        "accounts.region": generators.REGIONS,
        "accounts.tier": generators.TIERS,
        "app_users.role": generators.ROLES,
        "subscriptions.plan": generators.PLANS,
        "payments.currency": generators.CURRENCIES,
        "payments.status": generators.PAYMENT_STATUSES,
        "usage_events.event_type": generators.EVENT_TYPES,
        "usage_events.device": generators.DEVICES,
        "usage_events.os": generators.OPERATING_SYSTEMS,
    }.items()
}

# Share of checked rows that may violate an invariant before it is reported; none for the rest.
# Events can name a user whose sign-up hasn't been delivered yet.
TOLERATED_SHARES = {"event_user_exists": 0.001}


def _orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row: child_rows, orphan_rows, orphan_keys for child.fk -> parent.pk."""
    per_key = child.groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    j = per_key.join(keys, per_key[fk] == keys["_pk"], "left")
    orphan = F.col("_pk").isNull()
    return j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan & F.col(fk).isNotNull()).alias("orphan_keys"),
    )


def check_referential_integrity(raw: RawTables) -> DataFrame:
    """Orphan counts for every parent-child relation of the raw tables."""
    events = distinct_events(raw.usage_events.select("event_id", "user_id", "account_id"))
    payments = distinct_payments(raw.payments.select("payment_id", "subscription_id"))
    relations = [
        ("app_users.account_id->accounts.account_id", raw.app_users, "account_id", raw.accounts, "account_id"),
        ("subscriptions.account_id->accounts.account_id", raw.subscriptions, "account_id", raw.accounts, "account_id"),
        ("payments.subscription_id->subscriptions.subscription_id", payments, "subscription_id",
         raw.subscriptions, "subscription_id"),
        ("usage_events.user_id->app_users.user_id", events, "user_id", raw.app_users, "user_id"),
        ("usage_events.account_id->accounts.account_id", events, "account_id", raw.accounts, "account_id"),
    ]
    parts = [_orphans(c, fk, p, pk).select(F.lit(name).alias("relation"), "*") for name, c, fk, p, pk in relations]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


CHECK_REFERENTIAL_INTEGRITY_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, account_id FROM usage_events),
p AS (SELECT DISTINCT payment_id, subscription_id FROM payments)
SELECT 'app_users.account_id->accounts.account_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = c.account_id)) AS orphan_rows,
       count(DISTINCT c.account_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = c.account_id)) AS orphan_keys
FROM app_users c
UNION ALL
SELECT 'subscriptions.account_id->accounts.account_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = c.account_id)),
       count(DISTINCT c.account_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = c.account_id))
FROM subscriptions c
UNION ALL
SELECT 'payments.subscription_id->subscriptions.subscription_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = c.subscription_id)),
       count(DISTINCT c.subscription_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = c.subscription_id))
FROM p c
UNION ALL
SELECT 'usage_events.user_id->app_users.user_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = c.user_id)),
       count(DISTINCT c.user_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = c.user_id))
FROM e c
UNION ALL
SELECT 'usage_events.account_id->accounts.account_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = c.account_id)),
       count(DISTINCT c.account_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = c.account_id))
FROM e c
"""


def _in_window(epoch) -> F.Column:
    lo = isotime.to_epoch_seconds(WINDOW_START)
    hi = isotime.to_epoch_seconds(WINDOW_END)
    return (epoch >= F.lit(lo)) & (epoch < F.lit(hi))


def check_invariants(raw: RawTables) -> DataFrame:
    """Rows examined and rows violating each of the generator's invariants."""
    events = distinct_events(raw.usage_events.select("event_id", "user_id", "account_id", "occurred_at"))
    payments = distinct_payments(raw.payments.select("payment_id", "subscription_id", "paid_at"))
    users = raw.app_users.select("user_id", F.col("account_id").alias("_user_account")).dropDuplicates(["user_id"])
    account_keys = raw.accounts.select(F.col("account_id").alias("_k")).distinct()
    sub_keys = raw.subscriptions.select(F.col("subscription_id").alias("_k")).distinct()

    def exists(child: DataFrame, fk: str, keys: DataFrame, name: str) -> DataFrame:
        per_key = child.groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
        j = per_key.join(keys, per_key[fk] == keys["_k"], "left")
        return j.agg(
            F.lit(name).alias("invariant"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("violations"),
        )

    ev_users = events.join(users, "user_id", "left")
    event_user = ev_users.agg(
        F.lit("event_user_exists").alias("invariant"),
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("_user_account").isNull()).alias("violations"),
    )
    known = F.col("_user_account").isNotNull()
    event_account = ev_users.agg(
        F.lit("event_account_matches_user").alias("invariant"),
        F.count_if(known).alias("checked"),
        F.count_if(known & ~F.col("account_id").eqNullSafe(F.col("_user_account"))).alias("violations"),
    )
    subs = raw.subscriptions.select(
        "status", "end_at",
        (isotime.iso_epoch("end_at") - isotime.iso_epoch("start_at")).alias("_len"),
    )
    canceled = F.coalesce(F.col("status") == "canceled", F.lit(False))
    canceled_iff_end = subs.agg(
        F.lit("canceled_iff_end").alias("invariant"),
        F.count(F.lit(1)).alias("checked"),
        F.count_if(canceled != F.col("end_at").isNotNull()).alias("violations"),
    )
    valid_len = (F.pmod(F.col("_len"), F.lit(86400)) == 0) & (F.col("_len") >= 30 * 86400) & (
        F.col("_len") <= 364 * 86400
    )
    churn_length = subs.agg(
        F.lit("churn_length").alias("invariant"),
        F.count_if(canceled).alias("checked"),
        F.count_if(canceled & F.col("_len").isNotNull() & ~valid_len).alias("violations"),
    )
    times = (
        raw.accounts.select(isotime.iso_epoch("created_at").alias("_t"))
        .unionByName(raw.app_users.select(isotime.iso_epoch("created_at").alias("_t")))
        .unionByName(raw.subscriptions.select(isotime.iso_epoch("start_at").alias("_t")))
        .unionByName(payments.select(isotime.iso_epoch("paid_at").alias("_t")))
        .unionByName(events.select(isotime.iso_epoch("occurred_at").alias("_t")))
    )
    in_window = times.agg(
        F.lit("times_in_window").alias("invariant"),
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("_t").isNotNull() & ~_in_window(F.col("_t"))).alias("violations"),
    )
    parts = [
        exists(raw.app_users, "account_id", account_keys, "user_account_exists"),
        exists(raw.subscriptions, "account_id", account_keys, "subscription_account_exists"),
        exists(payments, "subscription_id", sub_keys, "payment_subscription_exists"),
        event_user, event_account, canceled_iff_end, churn_length, in_window,
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("invariant", F.col("checked").cast("bigint"), F.col("violations").cast("bigint"))


def assert_invariants(report: DataFrame, max_violations: dict[str, int] | int = 0) -> DataFrame:
    """Gate: fail the job when an invariant's violations exceed its threshold.

    ``max_violations`` is one threshold for all invariants or a mapping by
    name (missing names allow none). The check is evaluated with the report,
    so an action on the returned frame raises on a breach.
    """
    if isinstance(max_violations, int):
        limit = F.lit(max_violations)
    else:
        limit = F.lit(0)
        for name, value in max_violations.items():
            limit = F.when(F.col("invariant") == name, F.lit(int(value))).otherwise(limit)
    breach = F.col("violations") > limit
    message = F.concat(F.lit("invariant "), F.col("invariant"), F.lit(" has "), F.col("violations").cast("string"),
                       F.lit(" violations"))
    return report.where(F.when(breach, F.raise_error(message)).otherwise(F.lit(True)))


CHECK_INVARIANTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, account_id, occurred_at FROM usage_events),
p AS (SELECT DISTINCT payment_id, subscription_id, paid_at FROM payments),
s AS (SELECT status, end_at, epoch(try_strptime(end_at, '%Y-%m-%dT%H:%M:%SZ'))
             - epoch(try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ')) AS len FROM subscriptions),
t AS (SELECT try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM accounts
      UNION ALL SELECT try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') FROM app_users
      UNION ALL SELECT try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ') FROM subscriptions
      UNION ALL SELECT try_strptime(paid_at, '%Y-%m-%dT%H:%M:%SZ') FROM p
      UNION ALL SELECT try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ') FROM e),
eu AS (SELECT e.*, u.account_id AS ua, u.user_id AS uid FROM e LEFT JOIN app_users u ON u.user_id = e.user_id)
SELECT 'user_account_exists' AS invariant, count(*) AS checked,
       count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) OR account_id IS NULL) AS violations
FROM app_users
UNION ALL SELECT 'subscription_account_exists', count(*),
       count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) OR account_id IS NULL)
FROM subscriptions
UNION ALL SELECT 'payment_subscription_exists', count(*),
       count(*) FILTER (WHERE subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL) OR subscription_id IS NULL)
FROM p
UNION ALL SELECT 'event_user_exists', count(*), count(*) FILTER (WHERE uid IS NULL) FROM eu
UNION ALL SELECT 'event_account_matches_user', count(*) FILTER (WHERE uid IS NOT NULL),
       count(*) FILTER (WHERE uid IS NOT NULL AND account_id IS DISTINCT FROM ua) FROM eu
UNION ALL SELECT 'canceled_iff_end', count(*),
       count(*) FILTER (WHERE coalesce(status = 'canceled', false) <> (end_at IS NOT NULL)) FROM s
UNION ALL SELECT 'churn_length', count(*) FILTER (WHERE status = 'canceled'),
       count(*) FILTER (WHERE status = 'canceled' AND len IS NOT NULL
                        AND NOT (len % 86400 = 0 AND len BETWEEN 30 * 86400 AND 364 * 86400)) FROM s
UNION ALL SELECT 'times_in_window', count(*),
       count(*) FILTER (WHERE ts IS NOT NULL AND (ts < TIMESTAMP '2024-01-01 00:00:00' OR ts >= TIMESTAMP '2025-12-31 00:00:00'))
FROM t
"""


def profile_defects(raw: RawTables) -> DataFrame:
    """Rates of the known raw defects: missing values, sentinels and repeats."""
    events = raw.usage_events.select("event_id", "occurred_at", "event_type")
    payments = raw.payments.select("payment_id", "amount")
    dev = distinct_events(events)
    dpay = distinct_payments(payments)

    def value_defect(df: DataFrame, table: str, column: str, defect: str, cond: F.Column) -> DataFrame:
        return df.agg(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(defect).alias("defect"),
            F.count(F.lit(1)).alias("rows"), F.count_if(cond).alias("defect_rows"),
        )

    def repeat_defect(df: DataFrame, table: str, key: str) -> DataFrame:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        return per_key.agg(
            F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit("repeat").alias("defect"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("defect_rows"),
        )

    parts = [
        value_defect(raw.accounts, "accounts", "industry", "null", F.col("industry").isNull()),
        value_defect(raw.app_users, "app_users", "email", "bad_email", F.col("email") == "bad_email"),
        value_defect(dpay, "payments", "amount", "null", F.col("amount").isNull()),
        value_defect(dev, "usage_events", "occurred_at", "null", F.col("occurred_at").isNull()),
        value_defect(dev, "usage_events", "event_type", "unknown_event", F.col("event_type") == "unknown_event"),
        repeat_defect(payments, "payments", "payment_id"),
        repeat_defect(events, "usage_events", "event_id"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "table_name", "column_name", "defect", F.col("rows").cast("bigint"), F.col("defect_rows").cast("bigint"),
        F.when(F.col("rows") > 0, F.col("defect_rows") / F.col("rows")).alias("defect_share"),
    )


PROFILE_DEFECTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, occurred_at, event_type FROM usage_events),
p AS (SELECT DISTINCT payment_id, amount FROM payments),
r AS (
  SELECT 'accounts' AS table_name, 'industry' AS column_name, 'null' AS defect, count(*) AS rows,
         count(*) FILTER (WHERE industry IS NULL) AS defect_rows FROM accounts
  UNION ALL SELECT 'app_users', 'email', 'bad_email', count(*), count(*) FILTER (WHERE email = 'bad_email') FROM app_users
  UNION ALL SELECT 'payments', 'amount', 'null', count(*), count(*) FILTER (WHERE amount IS NULL) FROM p
  UNION ALL SELECT 'usage_events', 'occurred_at', 'null', count(*), count(*) FILTER (WHERE occurred_at IS NULL) FROM e
  UNION ALL SELECT 'usage_events', 'event_type', 'unknown_event', count(*),
                   count(*) FILTER (WHERE event_type = 'unknown_event') FROM e
  UNION ALL SELECT 'payments', 'payment_id', 'repeat', count(*), count(*) - count(DISTINCT payment_id) FROM payments
  UNION ALL SELECT 'usage_events', 'event_id', 'repeat', count(*), count(*) - count(DISTINCT event_id) FROM usage_events)
SELECT *, CASE WHEN rows > 0 THEN defect_rows / rows END AS defect_share FROM r
"""


def check_category_shares(raw: RawTables, expected: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Observed share of every category value against the expected weights,
    with a z-score and a five-standard-error flag.

    Each table is scanned once: its categorical columns are unpivoted into
    (column_name, value) pairs and counted with partial aggregation.
    """
    expected = expected or EXPECTED_SHARES
    tables = {
        "accounts": raw.accounts,
        "app_users": raw.app_users,
        "subscriptions": raw.subscriptions,
        "payments": distinct_payments(raw.payments.select("payment_id", "currency", "status")),
        "usage_events": distinct_events(raw.usage_events.select("event_id", "event_type", "device", "os")),
    }
    counts = None
    for table, df in tables.items():
        cols = [c.split(".", 1)[1] for c in expected if c.split(".", 1)[0] == table]
        if not cols:
            continue
        pairs = df.select(
            F.explode(F.array(*[F.struct(F.lit(f"{table}.{c}").alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in cols])).alias("_p")
        ).select("_p.column_name", "_p.value").where(F.col("value").isNotNull())
        part = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("observed"))
        counts = part if counts is None else counts.unionByName(part)
    spark = raw.spark
    exp_rows = [(col, value, float(w) / sum(ws.values())) for col, ws in expected.items() for value, w in ws.items()]
    exp = spark.createDataFrame(exp_rows, "column_name string, value string, expected double")
    totals = counts.groupBy("column_name").agg(F.sum("observed").alias("n"))
    full = exp.join(counts, ["column_name", "value"], "full_outer").join(totals, "column_name", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    observed = F.coalesce(F.col("observed"), F.lit(0)).cast("bigint")
    share = F.when(n > 0, observed / n)
    exp_share = F.coalesce(F.col("expected"), F.lit(0.0))
    z = F.when((exp_share > 0) & (n > 0), (share - exp_share) / F.sqrt(exp_share * (1 - exp_share) / n))
    within = F.when(F.col("expected").isNull(), F.lit(False)).otherwise(F.coalesce(F.abs(z) <= 5, F.lit(False)))
    return full.select(
        "column_name", "value", n.alias("n"), observed.alias("observed"), share.alias("share"),
        exp_share.alias("expected"), z.alias("z"), within.alias("within"),
    )


def check_skew_cv(raw: RawTables) -> DataFrame:
    """Fan-out per parent (zeros included): parents, mean, population stddev,
    coefficient of variation and the largest child count."""
    events = raw.usage_events.select("event_id", "user_id")
    payments = raw.payments.select("payment_id", "subscription_id")
    specs = [
        ("users_per_account", raw.accounts, "account_id", raw.app_users, "account_id", "user_id"),
        ("subscriptions_per_account", raw.accounts, "account_id", raw.subscriptions, "account_id", "subscription_id"),
        ("payments_per_subscription", raw.subscriptions, "subscription_id", payments, "subscription_id", "payment_id"),
        ("events_per_user", raw.app_users, "user_id", events, "user_id", "event_id"),
    ]
    parts = []
    for metric, parent, pk, child, fk, ck in specs:
        # Distinct child keys per parent, counted in two partially aggregated steps.
        per_parent = child.select(fk, ck).distinct().groupBy(fk).agg(F.count(F.lit(1)).alias("_c"))
        keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
        fan = keys.join(per_parent, fk, "left").select(F.coalesce(F.col("_c"), F.lit(0)).alias("c"))
        parts.append(fan.agg(
            F.lit(metric).alias("metric"),
            F.count(F.lit(1)).alias("parents"),
            F.avg("c").alias("mean"),
            F.stddev_pop("c").alias("stddev"),
            F.max("c").cast("bigint").alias("max_children"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("metric", "parents", "mean", "stddev",
                      F.when(F.col("mean") != 0, F.col("stddev") / F.col("mean")).alias("cv"), "max_children")


CHECK_SKEW_CV_SQL = """
WITH f AS (
  SELECT 'users_per_account' AS metric, a.account_id AS k,
         (SELECT count(DISTINCT u.user_id) FROM app_users u WHERE u.account_id = a.account_id) AS c FROM accounts a
  UNION ALL SELECT 'subscriptions_per_account', a.account_id,
         (SELECT count(DISTINCT s.subscription_id) FROM subscriptions s WHERE s.account_id = a.account_id) FROM accounts a
  UNION ALL SELECT 'payments_per_subscription', s.subscription_id,
         (SELECT count(DISTINCT p.payment_id) FROM payments p WHERE p.subscription_id = s.subscription_id) FROM subscriptions s
  UNION ALL SELECT 'events_per_user', u.user_id,
         (SELECT count(DISTINCT e.event_id) FROM usage_events e WHERE e.user_id = u.user_id) FROM app_users u)
SELECT metric, count(*) AS parents, avg(c) AS mean, stddev_pop(c) AS stddev,
       CASE WHEN avg(c) <> 0 THEN stddev_pop(c) / avg(c) END AS cv, max(c) AS max_children
FROM f GROUP BY metric
"""


def duplicate_events_report(events: DataFrame) -> DataFrame:
    """Event ids stored in several rows, with the copy count and whether all
    copies agree in every column (nulls equal).

    Copies agree if the smallest and the largest row are the same. Few events have
    copies, so counting them before the shuffle would only fill the tasks' memory.
    """
    row = F.struct(*[c for c in events.columns if c != "event_id"])
    per_id = spread(events, "event_id").groupBy("event_id").agg(
        F.count("*").alias("copies"), F.min(row).eqNullSafe(F.max(row)).alias("identical")
    )
    return per_id.where("copies > 1")


DUPLICATE_EVENTS_REPORT_SQL = """
SELECT event_id, count(*) AS copies,
       count(DISTINCT (account_id, user_id, event_type, occurred_at, device, os)) = 1 AS identical
FROM usage_events GROUP BY event_id HAVING count(*) > 1
"""


def duplicate_emails(app_users: DataFrame) -> DataFrame:
    """Valid normalised addresses held by two or more users."""
    u = app_users.select("user_id", "account_id", text.email_norm("email").alias("email_norm"))
    u = u.where(text.email_valid("email_norm"))
    agg = u.groupBy("email_norm").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("account_id").alias("accounts"),
        F.array_sort(F.collect_set("user_id")).alias("user_ids"),
    )
    return agg.where(F.col("users") >= 2)


DUPLICATE_EMAILS_SQL = """
WITH u AS (SELECT user_id, account_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm FROM app_users),
v AS (SELECT * FROM u WHERE regexp_full_match(email_norm, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'))
SELECT email_norm, count(DISTINCT user_id) AS users, count(DISTINCT account_id) AS accounts,
       list_sort(list_distinct(list(user_id))) AS user_ids
FROM v GROUP BY email_norm HAVING count(DISTINCT user_id) >= 2
"""


def users_before_account(app_users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Users whose sign-up precedes their account's creation."""
    u = app_users.select("user_id", "account_id", isotime.iso_epoch("created_at").alias("_u"))
    a = accounts.select(F.col("account_id").alias("_aid"), isotime.iso_epoch("created_at").alias("_a"))
    j = u.join(a, u["account_id"] == a["_aid"]).where(F.col("_u") < F.col("_a"))
    return j.select(
        "user_id", "account_id",
        isotime.epoch_to_ts(F.col("_u")).alias("user_created_at"),
        isotime.epoch_to_ts(F.col("_a")).alias("account_created_at"),
        (F.col("_a") - F.col("_u")).cast("bigint").alias("lead_seconds"),
    )


USERS_BEFORE_ACCOUNT_SQL = """
WITH u AS (SELECT user_id, account_id, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM app_users),
a AS (SELECT account_id, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM accounts)
SELECT u.user_id, u.account_id, u.ts AS user_created_at, a.ts AS account_created_at,
       CAST(epoch(a.ts) - epoch(u.ts) AS BIGINT) AS lead_seconds
FROM u JOIN a ON u.account_id = a.account_id WHERE u.ts < a.ts
"""


def events_before_user_signup(events: DataFrame, app_users: DataFrame) -> DataFrame:
    """Per user with events before their sign-up: the count of such events and
    the time of the user's first event.

    Events are first reduced to (user, second) counts, which keeps the join to
    users small even for very active users.
    """
    ev = distinct_events(events.select("event_id", "user_id", "occurred_at"))
    ev = ev.select("user_id", isotime.iso_epoch("occurred_at").alias("_e")).where(F.col("_e").isNotNull())
    per_second = ev.groupBy("user_id", "_e").agg(F.count(F.lit(1)).alias("_n"))
    users = app_users.select(F.col("user_id").alias("_uid"), F.col("account_id"),
                             isotime.iso_epoch("created_at").alias("_c")).dropDuplicates(["_uid"])
    j = per_second.join(users, per_second["user_id"] == users["_uid"])
    agg = j.groupBy("user_id", "account_id").agg(
        F.sum(F.when(F.col("_e") < F.col("_c"), F.col("_n"))).alias("early_events"),
        F.min("_e").alias("_first"),
    )
    return agg.where(F.col("early_events") > 0).select(
        "user_id", "account_id", F.col("early_events").cast("bigint"),
        isotime.epoch_to_ts(F.col("_first")).alias("first_event_at"),
    )


EVENTS_BEFORE_USER_SIGNUP_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM usage_events),
u AS (SELECT user_id, account_id, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS c FROM app_users)
SELECT u.user_id, u.account_id, count(*) FILTER (WHERE e.ts < u.c) AS early_events, min(e.ts) AS first_event_at
FROM e JOIN u ON e.user_id = u.user_id WHERE e.ts IS NOT NULL
GROUP BY u.user_id, u.account_id HAVING count(*) FILTER (WHERE e.ts < u.c) > 0
"""


def device_os_conflicts(events: DataFrame) -> DataFrame:
    """Distinct events per (device, os), their share and whether the pair
    contradicts itself (an ios or android device on another system, web on a
    mobile system, or any value outside those lists)."""
    ev = distinct_events(events.select("event_id", "device", "os"))
    counts = ev.groupBy("device", "os").agg(F.count(F.lit(1)).alias("events"))
    total = ev.agg(F.count(F.lit(1))).scalar()
    d, o = F.col("device"), F.col("os")
    consistent = (
        ((d == "ios") & (o == "ios"))
        | ((d == "android") & (o == "android"))
        | ((d == "web") & o.isin("windows", "mac", "linux"))
    )
    return counts.select("device", "os", "events", (F.col("events") / total).alias("share"),
                         (~F.coalesce(consistent, F.lit(False))).alias("conflict"))


DEVICE_OS_CONFLICTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, device, os FROM usage_events)
SELECT device, os, count(*) AS events, count(*) / (SELECT count(*) FROM e) AS share,
       NOT coalesce((device = 'ios' AND os = 'ios') OR (device = 'android' AND os = 'android')
                    OR (device = 'web' AND os IN ('windows', 'mac', 'linux')), false) AS conflict
FROM e GROUP BY device, os
"""


def check_referential_integrity_job(spark: SparkSession, root: str) -> DataFrame:
    return check_referential_integrity(RawTables(spark, root))


def report_violations(report: DataFrame) -> list[str]:
    """Log a warning for each invariant with more violations than TOLERATED_SHARES
    allows, and return their names. ``report`` has a row for each invariant."""
    broken = []
    for r in report.where("violations > 0").collect():
        if r.violations > TOLERATED_SHARES.get(r.invariant, 0) * r.checked:
            log.warning("invariant %s: %d violations in %d checked rows", r.invariant, r.violations, r.checked)
            broken.append(r.invariant)
    return broken


def check_invariants_job(spark: SparkSession, root: str) -> DataFrame:
    """Check the stored tables and warn about broken invariants."""
    report = materialize(check_invariants(RawTables(spark, root)))
    report_violations(report)
    return report


def profile_defects_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_defects(RawTables(spark, root))


def check_category_shares_job(spark: SparkSession, root: str) -> DataFrame:
    return check_category_shares(RawTables(spark, root))


def check_skew_cv_job(spark: SparkSession, root: str) -> DataFrame:
    return check_skew_cv(RawTables(spark, root))


def duplicate_events_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_events_report(RawTables(spark, root).usage_events)


def duplicate_emails_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_emails(RawTables(spark, root).app_users)


def users_before_account_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return users_before_account(raw.app_users, raw.accounts)


def events_before_user_signup_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return events_before_user_signup(raw.usage_events, raw.app_users)


def device_os_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return device_os_conflicts(RawTables(spark, root).usage_events)


def matching_companies(accounts: DataFrame) -> DataFrame:
    """Pairs of company names at most two edits apart, with the accounts that bear them.

    Names are compared in lower case with single blanks between words; empty ones
    are left out. name_a is the first of a pair in code-point order.
    """
    name = F.lower(F.btrim(F.regexp_replace("account_name", r"(?U)\s+", " ")))
    named = accounts.select("account_id", name.alias("text")).where(F.length("text") > 0)
    pairs = near_pairs(named.select("text")).hint("merge")
    bearers = named.groupBy("text").agg(F.array_sort(F.collect_set("account_id")).alias("ids"))
    side = lambda s: bearers.select(F.col("text").alias(f"text_{s}"), F.col("ids").alias(f"accounts_{s}"))
    return (
        pairs.join(side("a"), "text_a")
        .join(side("b"), "text_b")
        .select(F.col("text_a").alias("name_a"), F.col("text_b").alias("name_b"), "edits", "accounts_a", "accounts_b")
    )


def matching_companies_job(spark: SparkSession, root: str) -> DataFrame:
    return matching_companies(RawTables(spark, root).accounts)
