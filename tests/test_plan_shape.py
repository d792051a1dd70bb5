"""Physical plans stay JVM-side and join children to parents by keys."""

from __future__ import annotations

import contextlib
import io

import pytest

from tenantlab.plans import billing, generation, quality, subscriptions, usage

JOBS = {
    "revenue_by_tier_region": billing.revenue_by_tier_region_job,
    "payments_outside_subscription": billing.payments_outside_subscription_job,
    "amount_lognormal_fit": billing.amount_lognormal_fit_job,
    "active_subscriptions_by_month": subscriptions.active_subscriptions_by_month_job,
    "overlapping_subscriptions": subscriptions.overlapping_subscriptions_job,
    "renewal_gaps": subscriptions.renewal_gaps_job,
    "account_360": usage.account_360_job,
    "user_sessions": usage.user_sessions_job,
    "account_cohort_retention": usage.account_cohort_retention_job,
    "events_per_user_by_epoch": usage.events_per_user_by_epoch_job,
    "top_accounts_by_events": usage.top_accounts_by_events_job,
    "check_invariants": quality.check_invariants_job,
    "check_skew_cv": quality.check_skew_cv_job,
    "events_before_user_signup": quality.events_before_user_signup_job,
    "assign_epoch": generation.assign_epoch_job,
    "sample_fk_uniform": generation.sample_fk_uniform_job,
    "sample_fk_weighted": generation.sample_fk_weighted_job,
    "sample_fk_by_epoch": generation.sample_fk_by_epoch_job,
    "lookup_parent": generation.lookup_parent_job,
    "normalize_weights": generation.normalize_weights_job,
}

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_loop_joins_or_python(spark, small_root, name):
    plan = _plan(JOBS[name](spark, small_root))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans a {op}"


def test_scans_read_only_needed_columns(spark, small_root):
    plan = _plan(usage.daily_active_users_job(spark, small_root))
    assert "ReadSchema: struct<event_id:bigint,account_id:bigint,user_id:bigint,occurred_at:string>" in plan
    plan = _plan(billing.revenue_by_month_job(spark, small_root))
    assert "device" not in plan and "ReadSchema: struct<payment_id:bigint,paid_at:string,amount:double" in plan
