"""Each analytics job equals its DuckDB reference SQL on the raw tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from tenantlab.plans import billing, quality, staging, subscriptions, usage

CASES = {
    "revenue_by_month": (billing.revenue_by_month_job, billing.REVENUE_BY_MONTH_SQL),
    "revenue_by_plan": (billing.revenue_by_plan_job, billing.REVENUE_BY_PLAN_SQL),
    "payment_status_mix": (billing.payment_status_mix_job, billing.PAYMENT_STATUS_MIX_SQL),
    "revenue_by_tier_region": (billing.revenue_by_tier_region_job, billing.REVENUE_BY_TIER_REGION_SQL),
    "revenue_cube": (billing.revenue_cube_job, billing.REVENUE_CUBE_SQL),
    "amount_lognormal_fit": (billing.amount_lognormal_fit_job, billing.AMOUNT_LOGNORMAL_FIT_SQL),
    "payments_outside_subscription": (billing.payments_outside_subscription_job,
                                      billing.PAYMENTS_OUTSIDE_SUBSCRIPTION_SQL),
    "revenue_movements": (billing.revenue_movements_job, billing.REVENUE_MOVEMENTS_SQL),
    "payment_recovery": (billing.payment_recovery_job, billing.PAYMENT_RECOVERY_SQL),
    "churn_by_plan": (subscriptions.churn_by_plan_job, subscriptions.CHURN_BY_PLAN_SQL),
    "active_subscriptions_by_month": (subscriptions.active_subscriptions_by_month_job,
                                      subscriptions.ACTIVE_SUBSCRIPTIONS_BY_MONTH_SQL),
    "accounts_without_subscription": (subscriptions.accounts_without_subscription_job,
                                      subscriptions.ACCOUNTS_WITHOUT_SUBSCRIPTION_SQL),
    "latest_subscription_per_account": (subscriptions.latest_subscription_per_account_job,
                                        subscriptions.LATEST_SUBSCRIPTION_PER_ACCOUNT_SQL),
    "overlapping_subscriptions": (subscriptions.overlapping_subscriptions_job,
                                  subscriptions.OVERLAPPING_SUBSCRIPTIONS_SQL),
    "renewal_gaps": (subscriptions.renewal_gaps_job, subscriptions.RENEWAL_GAPS_SQL),
    "plan_at_event": (subscriptions.plan_at_event_job, subscriptions.PLAN_AT_EVENT_SQL),
    "account_history": (subscriptions.account_history_job, subscriptions.ACCOUNT_HISTORY_SQL),
    "usage_anomalies": (usage.usage_anomalies_job, usage.USAGE_ANOMALIES_SQL),
    "daily_active_users": (usage.daily_active_users_job, usage.DAILY_ACTIVE_USERS_SQL),
    "monthly_active_accounts": (usage.monthly_active_accounts_job, usage.MONTHLY_ACTIVE_ACCOUNTS_SQL),
    "event_mix_by_device": (usage.event_mix_by_device_job, usage.EVENT_MIX_BY_DEVICE_SQL),
    "top_accounts_by_events": (usage.top_accounts_by_events_job, usage.TOP_ACCOUNTS_BY_EVENTS_SQL),
    "account_seat_mix": (usage.account_seat_mix_job, usage.ACCOUNT_SEAT_MIX_SQL),
    "events_per_user_by_epoch": (usage.events_per_user_by_epoch_job, usage.EVENTS_PER_USER_BY_EPOCH_SQL),
    "user_sessions": (usage.user_sessions_job, usage.USER_SESSIONS_SQL),
    "account_usage_summary": (usage.account_usage_summary_job, usage.ACCOUNT_USAGE_SUMMARY_SQL),
    "account_cohort_retention": (usage.account_cohort_retention_job, usage.ACCOUNT_COHORT_RETENTION_SQL),
    "activation_funnel": (usage.activation_funnel_job, usage.ACTIVATION_FUNNEL_SQL),
    "account_360": (usage.account_360_job, usage.ACCOUNT_360_SQL),
    "check_referential_integrity": (quality.check_referential_integrity_job,
                                    quality.CHECK_REFERENTIAL_INTEGRITY_SQL),
    "check_invariants": (quality.check_invariants_job, quality.CHECK_INVARIANTS_SQL),
    "profile_defects": (quality.profile_defects_job, quality.PROFILE_DEFECTS_SQL),
    "check_skew_cv": (quality.check_skew_cv_job, quality.CHECK_SKEW_CV_SQL),
    "duplicate_events_report": (quality.duplicate_events_report_job, quality.DUPLICATE_EVENTS_REPORT_SQL),
    "duplicate_emails": (quality.duplicate_emails_job, quality.DUPLICATE_EMAILS_SQL),
    "users_before_account": (quality.users_before_account_job, quality.USERS_BEFORE_ACCOUNT_SQL),
    "events_before_user_signup": (quality.events_before_user_signup_job, quality.EVENTS_BEFORE_USER_SIGNUP_SQL),
    "device_os_conflicts": (quality.device_os_conflicts_job, quality.DEVICE_OS_CONFLICTS_SQL),
    "stage_accounts": (staging.stage_accounts_job, staging.STAGE_ACCOUNTS_SQL),
    "stage_users": (staging.stage_users_job, staging.STAGE_USERS_SQL),
    "stage_subscriptions": (staging.stage_subscriptions_job, staging.STAGE_SUBSCRIPTIONS_SQL),
    "stage_payments": (staging.stage_payments_job, staging.STAGE_PAYMENTS_SQL),
    "stage_events": (staging.stage_events_job, staging.STAGE_EVENTS_SQL),
    "stage_events_quarantine": (staging.stage_events_quarantine_job, staging.STAGE_EVENTS_QUARANTINE_SQL),
    "load_warehouse": (staging.load_warehouse_job, staging.LOAD_WAREHOUSE_SQL),
    "quarantine_bad_rows": (staging.quarantine_bad_rows_job, staging.QUARANTINE_BAD_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), sql, root)
