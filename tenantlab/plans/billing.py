"""Billing jobs over payments (and the subscriptions and accounts they bill).

Payments may hold exact re-exported copies of a row; every job counts each
payment_id once. Amounts are summed as DECIMAL(38, 2), which is exact for
two-decimal values and independent of summation order, then returned as
DOUBLE. Joins to subscriptions and accounts happen after payments are
pre-aggregated to one row per (subscription, currency), so a hot subscription
or account never meets a row-level join.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlab.functions import isotime
from tenantlab.operators.ordered import ordered_prefix
from tenantlab.session import materialize
from tenantlab.sources.raw import RawTables, distinct_payments

CENTS = "decimal(38,2)"


def _money(c) -> F.Column:
    return F.col(c).cast(CENTS) if isinstance(c, str) else c.cast(CENTS)


def _sum_money(cond, amount="amount") -> F.Column:
    return F.coalesce(F.sum(F.when(cond, _money(amount))), F.lit(0).cast(CENTS))


def revenue_by_month(payments: DataFrame) -> DataFrame:
    """Per UTC month of paid_at and currency: attempts, paid, refunded and
    failed counts, paid and refunded amounts and net = paid - refunded."""
    p = distinct_payments(payments.select("payment_id", "paid_at", "amount", "currency", "status"))
    p = p.withColumn("_e", isotime.iso_epoch("paid_at")).where(F.col("_e").isNotNull())
    paid = F.col("status") == "paid"
    refunded = F.col("status") == "refunded"
    agg = p.groupBy(isotime.utc_month("_e").alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(paid).alias("paid_count"),
        _sum_money(paid).alias("_paid"),
        F.count_if(refunded).alias("refunded_count"),
        _sum_money(refunded).alias("_refunded"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
    )
    return agg.select(
        "month", "currency", "attempts", "paid_count",
        F.col("_paid").cast("double").alias("paid_amount"),
        "refunded_count",
        F.col("_refunded").cast("double").alias("refunded_amount"),
        "failed_count",
        (F.col("_paid") - F.col("_refunded")).cast("double").alias("net_amount"),
    )


REVENUE_BY_MONTH_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
t AS (SELECT *, try_strptime(paid_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM p)
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, currency,
       count(*) AS attempts,
       count(*) FILTER (WHERE status = 'paid') AS paid_count,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,2))) FILTER (WHERE status = 'paid'), 0) AS DOUBLE) AS paid_amount,
       count(*) FILTER (WHERE status = 'refunded') AS refunded_count,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,2))) FILTER (WHERE status = 'refunded'), 0) AS DOUBLE) AS refunded_amount,
       count(*) FILTER (WHERE status = 'failed') AS failed_count,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,2))) FILTER (WHERE status = 'paid'), 0)
            - coalesce(sum(CAST(amount AS DECIMAL(38,2))) FILTER (WHERE status = 'refunded'), 0) AS DOUBLE) AS net_amount
FROM t WHERE ts IS NOT NULL
GROUP BY 1, 2
"""


def _per_subscription(payments: DataFrame) -> DataFrame:
    """Distinct payments pre-aggregated to (subscription_id, currency)."""
    p = distinct_payments(payments.select("payment_id", "subscription_id", "amount", "currency", "status"))
    paid = F.col("status") == "paid"
    return p.groupBy("subscription_id", "currency").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(paid).alias("paid_count"),
        F.count_if(paid & F.col("amount").isNotNull()).alias("paid_with_amount"),
        _sum_money(paid).alias("paid_amount"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "refunded").alias("refunded"),
    )


def _plans(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.select("subscription_id", "plan", "account_id").dropDuplicates(["subscription_id"])


def revenue_by_plan(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per plan of the billed subscription (null when it is missing) and
    currency: attempts, paid count, paid amount and mean paid amount."""
    per_sub = _per_subscription(payments).join(_plans(subscriptions), "subscription_id", "left")
    agg = per_sub.groupBy("plan", "currency").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("paid_count").alias("paid_count"),
        F.sum("paid_amount").alias("_paid"),
        F.sum("paid_with_amount").alias("_n"),
    )
    return agg.select(
        "plan", "currency", "attempts", "paid_count",
        F.col("_paid").cast("double").alias("paid_amount"),
        F.when(F.col("_n") > 0, F.col("_paid").cast("double") / F.col("_n")).alias("avg_paid_amount"),
    )


REVENUE_BY_PLAN_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT s.plan, p.currency, count(*) AS attempts,
       count(*) FILTER (WHERE p.status = 'paid') AS paid_count,
       CAST(coalesce(sum(CAST(p.amount AS DECIMAL(38,2))) FILTER (WHERE p.status = 'paid'), 0) AS DOUBLE) AS paid_amount,
       CAST(sum(CAST(p.amount AS DECIMAL(38,2))) FILTER (WHERE p.status = 'paid') AS DOUBLE)
            / nullif(count(p.amount) FILTER (WHERE p.status = 'paid'), 0) AS avg_paid_amount
FROM p LEFT JOIN subscriptions s ON p.subscription_id = s.subscription_id
GROUP BY 1, 2
"""


def payment_status_mix(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per plan: attempts, paid / failed / refunded counts and failure and refund rates."""
    per_sub = _per_subscription(payments).join(_plans(subscriptions), "subscription_id", "left")
    agg = per_sub.groupBy("plan").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("paid_count").alias("paid"),
        F.sum("failed").alias("failed"),
        F.sum("refunded").alias("refunded"),
    )
    return agg.select(
        "plan", "attempts", "paid", "failed", "refunded",
        (F.col("failed") / F.col("attempts")).alias("failure_rate"),
        (F.col("refunded") / F.col("attempts")).alias("refund_rate"),
    )


PAYMENT_STATUS_MIX_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT s.plan, count(*) AS attempts,
       count(*) FILTER (WHERE p.status = 'paid') AS paid,
       count(*) FILTER (WHERE p.status = 'failed') AS failed,
       count(*) FILTER (WHERE p.status = 'refunded') AS refunded,
       count(*) FILTER (WHERE p.status = 'failed') / count(*) AS failure_rate,
       count(*) FILTER (WHERE p.status = 'refunded') / count(*) AS refund_rate
FROM p LEFT JOIN subscriptions s ON p.subscription_id = s.subscription_id
GROUP BY 1
"""


def revenue_by_tier_region(payments: DataFrame, subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Paid amount per account tier, region and currency, with paying accounts."""
    per_sub = _per_subscription(payments).where(F.col("paid_count") > 0)
    per_account = (
        per_sub.join(_plans(subscriptions), "subscription_id", "left")
        .groupBy("account_id", "currency")
        .agg(F.sum("paid_count").alias("paid_count"), F.sum("paid_amount").alias("paid_amount"))
    )
    dims = accounts.select("account_id", "tier", "region").dropDuplicates(["account_id"])
    joined = per_account.join(dims.withColumnRenamed("account_id", "_aid"), F.col("account_id") == F.col("_aid"), "left")
    agg = joined.groupBy("tier", "region", "currency").agg(
        F.count("account_id").alias("paying_accounts"),
        F.sum("paid_count").alias("paid_count"),
        F.sum("paid_amount").alias("_paid"),
    )
    return agg.select("tier", "region", "currency", "paying_accounts", "paid_count",
                      F.col("_paid").cast("double").alias("paid_amount"))


REVENUE_BY_TIER_REGION_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT a.tier, a.region, p.currency,
       count(DISTINCT s.account_id) AS paying_accounts,
       count(*) AS paid_count,
       CAST(coalesce(sum(CAST(p.amount AS DECIMAL(38,2))), 0) AS DOUBLE) AS paid_amount
FROM p LEFT JOIN subscriptions s ON p.subscription_id = s.subscription_id
       LEFT JOIN accounts a ON s.account_id = a.account_id
WHERE p.status = 'paid'
GROUP BY 1, 2, 3
"""


CUBE_COLUMNS = ("tier", "region", "plan", "month")


def revenue_cube(payments: DataFrame, subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Paid amounts per currency for every combination of tier, region, plan and month.

    One row for each group of each of the 16 combinations. ``totals_over`` names the
    columns that a row adds up, joined by commas; they are null there, while a null in
    another column is a missing value. Amounts of different currencies aren't added.
    Payments are reduced to the finest groups before they are added up 16 ways.
    """
    paid = distinct_payments(payments.where("status = 'paid'")).select(
        "subscription_id", "currency", "amount", isotime.utc_month(isotime.iso_epoch("paid_at")).alias("month")
    )
    finest = (
        paid.groupBy("subscription_id", "currency", "month")
        .agg(F.count("*").alias("paid_count"), F.sum(F.col("amount").cast("decimal(38,2)")).alias("paid_amount"))
        .join(subscriptions.select("subscription_id", "account_id", "plan").dropDuplicates(["subscription_id"]), "subscription_id", "left")
        .join(accounts.select("account_id", "tier", "region").dropDuplicates(["account_id"]), "account_id", "left")
        .groupBy("currency", *CUBE_COLUMNS)
        .agg(F.sum("paid_count").alias("paid_count"), F.sum("paid_amount").alias("paid_amount"))
    )
    sets = [["currency", *kept] for n in range(len(CUBE_COLUMNS) + 1) for kept in combinations(CUBE_COLUMNS, n)]
    summed = [F.when(F.grouping(c) == 1, F.lit(c)) for c in CUBE_COLUMNS]
    return (
        finest.groupingSets([[F.col(c) for c in kept] for kept in sets], "currency", *CUBE_COLUMNS)
        .agg(
            F.concat_ws(",", *summed).alias("totals_over"),
            F.sum("paid_count").alias("paid_count"),
            F.coalesce(F.sum("paid_amount"), F.lit(0)).cast("double").alias("paid_amount"),
        )
        .select("totals_over", *CUBE_COLUMNS, "currency", "paid_count", "paid_amount")
    )


REVENUE_CUBE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE status = 'paid'),
r AS (SELECT a.tier, a.region, s.plan, p.currency, p.amount,
             CAST(date_trunc('month', try_strptime(p.paid_at, '%Y-%m-%dT%H:%M:%SZ')) AS DATE) AS month
      FROM p LEFT JOIN subscriptions s ON p.subscription_id = s.subscription_id
             LEFT JOIN accounts a ON s.account_id = a.account_id)
SELECT concat_ws(',', CASE WHEN grouping(tier) = 1 THEN 'tier' END, CASE WHEN grouping(region) = 1 THEN 'region' END,
                 CASE WHEN grouping(plan) = 1 THEN 'plan' END, CASE WHEN grouping(month) = 1 THEN 'month' END) AS totals_over,
       tier, region, plan, month, currency, count(*) AS paid_count,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,2))), 0) AS DOUBLE) AS paid_amount
FROM r GROUP BY currency, CUBE (tier, region, plan, month)
"""


def revenue_cube_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return revenue_cube(raw.payments, raw.subscriptions, raw.accounts)


def amount_lognormal_fit(payments: DataFrame) -> DataFrame:
    """Fit of the log-normal amount shape: n, mean and sample standard
    deviation of ln(amount), exact median and mean amount.

    The median is exact and distributed: amounts are counted per distinct
    value, a running count in value order (ordered_prefix) locates the middle
    rank(s), and only the one or two middle values are averaged.
    """
    p = distinct_payments(payments.select("payment_id", "amount")).where(
        F.col("amount").isNotNull() & (F.col("amount") > 0)
    )
    moments = p.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.ln("amount")).alias("mean_ln"),
        F.stddev_samp(F.ln("amount")).alias("sd_ln"),
        F.avg("amount").alias("mean_amount"),
    )
    counts = p.groupBy("amount").agg(F.count(F.lit(1)).alias("c"))
    ranked = ordered_prefix(counts, "amount", F.col("c"), "below", "sum")
    n = p.agg(F.count(F.lit(1))).scalar()
    lo_rank = F.floor((n + 1) / 2)
    hi_rank = F.floor(n / 2) + 1

    def covers(rank):
        return (F.col("below") < rank) & (F.col("below") + F.col("c") >= rank)

    middle = ranked.where(covers(lo_rank) | covers(hi_rank)).agg(
        (F.max(F.when(covers(lo_rank), F.col("amount"))) + F.max(F.when(covers(hi_rank), F.col("amount")))) / 2
    )
    return moments.withColumn("median_amount", middle.scalar()).select(
        "n", "mean_ln", "sd_ln", "median_amount", "mean_amount"
    )


AMOUNT_LOGNORMAL_FIT_SQL = """
WITH p AS (SELECT DISTINCT payment_id, amount FROM payments WHERE amount IS NOT NULL AND amount > 0)
SELECT count(*) AS n, avg(ln(amount)) AS mean_ln, stddev_samp(ln(amount)) AS sd_ln,
       median(amount) AS median_amount, avg(amount) AS mean_amount
FROM p
"""


def approx_amount_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of paid amounts per currency.

    ``percentile_approx`` merges mergeable quantile summaries (partial
    aggregation), returns actual amounts, and keeps rank error below
    1 / accuracy of n.
    """
    p = distinct_payments(payments.select("payment_id", "amount", "currency", "status")).where(
        (F.col("status") == "paid") & F.col("amount").isNotNull()
    )
    qs = [0.5, 0.9, 0.99]
    agg = p.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", qs, accuracy).alias("_vals"),
    )
    return agg.select(
        "currency",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_vals").alias("amount_q"))),
        "n",
    ).select("currency", "q", "n", "amount_q")


def payments_outside_subscription(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Payments dated before their subscription's start ('before_start') or at
    or after its end ('after_end'); payments inside the lifetime are omitted."""
    p = distinct_payments(payments.select("payment_id", "subscription_id", "status", "paid_at"))
    s = subscriptions.select(
        F.col("subscription_id").alias("_sid"),
        isotime.parse_iso("start_at").alias("start_at"),
        isotime.parse_iso("end_at").alias("end_at"),
    )
    j = p.withColumn("paid_at", isotime.parse_iso("paid_at")).join(s, F.col("subscription_id") == F.col("_sid"), "inner")
    position = F.when(F.col("paid_at") < F.col("start_at"), F.lit("before_start")).when(
        F.col("end_at").isNotNull() & (F.col("paid_at") >= F.col("end_at")), F.lit("after_end")
    )
    return j.select("payment_id", "subscription_id", "status", "paid_at", "start_at", "end_at",
                    position.alias("position")).where(F.col("position").isNotNull())


PAYMENTS_OUTSIDE_SUBSCRIPTION_SQL = """
WITH p AS (SELECT DISTINCT payment_id, subscription_id, status,
                  try_strptime(paid_at, '%Y-%m-%dT%H:%M:%SZ') AS paid_at FROM payments),
s AS (SELECT subscription_id, try_strptime(start_at, '%Y-%m-%dT%H:%M:%SZ') AS start_at,
             try_strptime(end_at, '%Y-%m-%dT%H:%M:%SZ') AS end_at FROM subscriptions),
j AS (SELECT p.payment_id, p.subscription_id, p.status, p.paid_at, s.start_at, s.end_at,
             CASE WHEN p.paid_at < s.start_at THEN 'before_start'
                  WHEN s.end_at IS NOT NULL AND p.paid_at >= s.end_at THEN 'after_end' END AS position
      FROM p JOIN s ON p.subscription_id = s.subscription_id)
SELECT * FROM j WHERE position IS NOT NULL
"""


def revenue_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_month(RawTables(spark, root).payments)


def revenue_by_plan_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return revenue_by_plan(raw.payments, raw.subscriptions)


def payment_status_mix_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return payment_status_mix(raw.payments, raw.subscriptions)


def revenue_by_tier_region_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return revenue_by_tier_region(raw.payments, raw.subscriptions, raw.accounts)


def amount_lognormal_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return amount_lognormal_fit(RawTables(spark, root).payments)


def approx_amount_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_amount_quantiles(RawTables(spark, root).payments)


def payments_outside_subscription_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return payments_outside_subscription(raw.payments, raw.subscriptions)


def revenue_movements(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Explain each month's change in paid revenue per currency.

    Every paid month of an account counts in two result months: in its own as
    new, returning, expansion or contraction, and in the next as opening revenue,
    which is lost if the account doesn't pay then. Months without any payment
    between a currency's first and last are filled in.
    """
    p = distinct_payments(
        payments.where("status = 'paid' AND amount IS NOT NULL").select(
            "payment_id", "subscription_id", "paid_at", "amount", "currency"
        )
    )
    month = isotime.utc_month(isotime.iso_epoch("paid_at"))
    per_sub = p.groupBy("subscription_id", "currency", month.alias("month")).agg(F.sum(_money("amount")).alias("amount"))
    per_account = (
        per_sub.where("month IS NOT NULL")
        .join(_plans(subscriptions), "subscription_id")
        .groupBy("account_id", "currency", "month")
        .agg(F.sum("amount").cast(CENTS).alias("amount"))
    )
    w = Window.partitionBy("account_id", "currency").orderBy("month")
    paid = per_account.select(
        "currency", "month", "amount",
        F.add_months("month", 1).alias("next"),
        F.lag("month").over(w).alias("before"),
        F.lag("amount").over(w).alias("amount_before"),
        F.lead("month").over(w).alias("after"),
    )
    none = F.lit(0).cast(CENTS)
    amount, rise = F.col("amount"), F.col("amount") - F.col("amount_before")
    stays = F.coalesce(F.add_months("before", 1) == F.col("month"), F.lit(False))
    own = {
        "opening": none,
        "new": F.when(F.col("before").isNull(), amount).otherwise(none),
        "returning": F.when(F.col("before").isNotNull() & ~stays, amount).otherwise(none),
        "expansion": F.when(stays & (rise > 0), rise).otherwise(none),
        "contraction": F.when(stays & (rise < 0), -rise).otherwise(none),
        "lost": none,
        "closing": amount,
    }
    lost = F.when(F.col("after") == F.col("next"), none).otherwise(amount)
    later = dict.fromkeys(own, none) | {"opening": amount, "lost": lost}
    entry = lambda at, pays, parts: F.struct(
        F.col(at).alias("month"), F.lit(pays).alias("pays"), *[v.cast(CENTS).alias(k) for k, v in parts.items()]
    )
    sums = (
        paid.select("currency", F.inline(F.array(entry("month", True, own), entry("next", False, later))))
        .groupBy("currency", "month")
        .agg(F.max("pays").alias("pays"), *[F.sum(k).alias(k) for k in own])
    )
    following = F.lead("month").over(Window.partitionBy("currency").orderBy("month"))
    filled = (
        sums.withColumn("following", following)
        .where("pays OR following IS NOT NULL")
        .withColumn("start", F.col("month"))
        .withColumn("last", F.coalesce(F.add_months("following", -1), "month"))
        .withColumn("month", F.explode(F.sequence("start", "last", F.expr("INTERVAL 1 MONTH"))))
    )
    value = lambda k: F.when(F.col("month") == F.col("start"), F.col(k)).otherwise(F.lit(0)).cast("double")
    return filled.select("month", "currency", *[value(k).alias(f"{k}_amount") for k in own])


REVENUE_MOVEMENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE status = 'paid' AND amount IS NOT NULL),
r AS (SELECT s.account_id, p.currency,
             CAST(date_trunc('month', try_strptime(p.paid_at, '%Y-%m-%dT%H:%M:%SZ')) AS DATE) AS month,
             sum(CAST(p.amount AS DECIMAL(38,2))) AS amount
      FROM p JOIN subscriptions s USING (subscription_id)
      WHERE try_strptime(p.paid_at, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL GROUP BY ALL),
months AS (SELECT currency, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM r GROUP BY currency),
firsts AS (SELECT account_id, currency, min(month) AS first FROM r GROUP BY ALL),
-- Every account in every month of its currency, paying or not.
g AS (SELECT m.month, m.currency, f.first, coalesce(now.amount, 0) AS now, coalesce(old.amount, 0) AS old,
             now.amount IS NOT NULL AS pays, old.amount IS NOT NULL AS paid
      FROM months m JOIN firsts f USING (currency)
      LEFT JOIN r now ON now.account_id = f.account_id AND now.currency = m.currency AND now.month = m.month
      LEFT JOIN r old ON old.account_id = f.account_id AND old.currency = m.currency
                     AND old.month = m.month - INTERVAL 1 MONTH)
SELECT month, currency,
       CAST(sum(old) AS DOUBLE) AS opening_amount,
       CAST(sum(CASE WHEN pays AND first = month THEN now ELSE 0 END) AS DOUBLE) AS new_amount,
       CAST(sum(CASE WHEN pays AND NOT paid AND first < month THEN now ELSE 0 END) AS DOUBLE) AS returning_amount,
       CAST(sum(CASE WHEN pays AND paid AND now > old THEN now - old ELSE 0 END) AS DOUBLE) AS expansion_amount,
       CAST(sum(CASE WHEN pays AND paid AND now < old THEN old - now ELSE 0 END) AS DOUBLE) AS contraction_amount,
       CAST(sum(CASE WHEN NOT pays THEN old ELSE 0 END) AS DOUBLE) AS lost_amount,
       CAST(sum(now) AS DOUBLE) AS closing_amount
FROM g GROUP BY month, currency
"""


def revenue_movements_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return revenue_movements(raw.payments, raw.subscriptions)


def payment_recovery(payments: DataFrame) -> DataFrame:
    """Streaks of failed payments per subscription and the payment that ended each.

    Attempts are numbered by the paid ones before them, so that a streak and the
    paid attempt right after it share a number. The numbering runs over ranges of
    attempts, so one subscription with very many of them is spread over many tasks.
    """
    p = distinct_payments(
        payments.where("status IN ('paid', 'failed')").select("payment_id", "subscription_id", "paid_at", "status")
    ).withColumn("at", isotime.parse_iso("paid_at"))
    paid, attempt = F.col("status") == "paid", F.struct("at", "payment_id")
    timed = materialize(p.where("at IS NOT NULL").withColumn("attempt", attempt))
    streaks = (
        ordered_prefix(timed, "attempt", paid.cast("long"), "streak", group_cols=["subscription_id"])
        .groupBy("subscription_id", "streak")
        .agg(
            F.count_if(~paid).alias("failed_attempts"),
            F.min(F.when(~paid, attempt)).alias("first"),
            F.min(F.when(paid, attempt)).alias("end"),
        )
    )
    return streaks.where("failed_attempts > 0").select(
        F.col("first.payment_id").alias("first_payment_id"),
        "subscription_id",
        "failed_attempts",
        F.col("first.at").alias("failed_at"),
        F.col("end.payment_id").alias("recovered_payment_id"),
        F.col("end.at").alias("recovered_at"),
    )


PAYMENT_RECOVERY_SQL = """
WITH p AS (SELECT DISTINCT payment_id, subscription_id, status, try_strptime(paid_at, '%Y-%m-%dT%H:%M:%SZ') AS ts
           FROM payments WHERE status IN ('paid', 'failed')),
f AS (SELECT f.payment_id, f.subscription_id, f.ts,
             (SELECT min((q.ts, q.payment_id)) FROM p q
              WHERE q.subscription_id = f.subscription_id AND q.status = 'paid' AND q.ts IS NOT NULL
                AND (q.ts, q.payment_id) > (f.ts, f.payment_id)) AS ending
      FROM p f WHERE f.status = 'failed' AND f.ts IS NOT NULL)
SELECT arg_min(payment_id, (ts, payment_id)) AS first_payment_id, subscription_id, count(*) AS failed_attempts,
       min(ts) AS failed_at, ending[2] AS recovered_payment_id, ending[1] AS recovered_at
FROM f GROUP BY subscription_id, ending
"""


def payment_recovery_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_recovery(RawTables(spark, root).payments)
