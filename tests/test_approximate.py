"""Approximate and sampling queries stay inside their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tenantlab.functions import isotime
from tenantlab.plans import billing, usage
from tenantlab.sources import raw


def test_daily_distinct_users_within_error(spark, mid_root):
    events = raw.read_table(spark, mid_root, "usage_events")
    approx = {r.event_date: (r.events, r.approx_users) for r in usage.approx_daily_distinct_users(events).collect()}
    exact = events.withColumn("_e", isotime.iso_epoch("occurred_at")).where("_e is not null").groupBy(
        isotime.utc_date("_e").alias("d")).agg(F.count_distinct("event_id").alias("ev"),
                                               F.count_distinct("user_id").alias("u")).collect()
    assert len(approx) == len(exact)
    for r in exact:
        events_n, est = approx[r.d]
        assert events_n == r.ev
        assert est == r.u if r.u <= 100 else abs(est - r.u) <= 0.05 * r.u


def test_amount_quantiles_within_rank_error(spark, mid_root):
    payments = raw.read_table(spark, mid_root, "payments")
    got = billing.approx_amount_quantiles(payments).collect()
    paid = raw.distinct_payments(payments).where("status = 'paid' and amount is not null")
    for r in got:
        values = sorted(x.amount for x in paid.where(F.col("currency") == r.currency).select("amount").collect())
        n = len(values)
        assert r.n == n
        lo = values[max(1, math.floor((r.q - 0.01) * n)) - 1]
        hi = values[min(n, math.ceil((r.q + 0.01) * n)) - 1]
        assert lo <= r.amount_q <= hi and r.amount_q in values


def test_heavy_hitters_and_sample(spark, mid_root):
    events = raw.read_table(spark, mid_root, "usage_events")
    distinct = raw.distinct_events(events)
    n = distinct.count()
    counts = {r.user_id: r["count"] for r in distinct.groupBy("user_id").count().collect()}
    reported = {r.user_id: r.approx_events for r in usage.heavy_hitter_users(events, 0.001).collect()}
    for user, c in counts.items():
        if c >= 0.001 * n:
            assert user in reported
        if c < 0.0005 * n:
            assert user not in reported
    for user, est in reported.items():
        assert abs(est - counts[user]) <= 0.001 * n
    small = {r.event_id for r in usage.sample_events_by_type(events, 0.01).collect()}
    large = usage.sample_events_by_type(events, 0.05)
    assert small <= {r.event_id for r in large.collect()}
    assert large.count() == large.select("event_id").distinct().count()
    per_type = usage.sample_events_by_type(events, 0.05).groupBy("event_type").count().collect()
    totals = {r.event_type: r["count"] for r in distinct.groupBy("event_type").count().collect()}
    for r in per_type:
        m = totals[r.event_type]
        assert abs(r["count"] - 0.05 * m) <= 5 * math.sqrt(m * 0.05 * 0.95) + 1
