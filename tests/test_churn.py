"""The churn model on subscriptions it hasn't seen."""

from __future__ import annotations

import os

from tenantlab.plans import churn
from tenantlab.sources.raw import SCHEMAS


def log_loss(rows, value):
    from math import log

    clipped = [(r.canceled, min(max(value(r), 1e-3), 1 - 1e-3)) for r in rows]
    return -sum(log(p if y else 1 - p) for y, p in clipped) / len(clipped)


def test_scores_beat_the_churn_rate_of_the_plan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = churn.churn_propensity_job(spark, root).collect()
    assert len(rows) == len({r.subscription_id for r in rows}) == spark.read.parquet(f"{root}/subscriptions.parquet").count()
    unseen = [r for r in rows if r.held_out]
    assert len(unseen) > 80
    assert log_loss(unseen, lambda r: r.score) < 0.95 * log_loss(unseen, lambda r: r.plan_rate)
    pairs = [(a.score, b.score) for a in unseen if a.canceled for b in unseen if not b.canceled]
    assert sum(a > b for a, b in pairs) > 0.65 * len(pairs)


def test_no_subscriptions(spark):
    class Empty:
        def __getattr__(self, name):
            return spark.createDataFrame([], SCHEMAS[name])

    assert churn.churn_propensity(Empty(), spark.createDataFrame([], churn.CHECKINS)).count() == 0
