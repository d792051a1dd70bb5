"""Billing, funnel and data-set jobs against rows worked out by hand.

All companies, payments, users and events here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tenantlab.plans import billing, generation, quality, subscriptions, usage
from tenantlab.sources.files import schema_ddl
from tenantlab.sources.raw import ACCOUNTS, APP_USERS, PAYMENTS, SCHEMAS, SUBSCRIPTIONS, USAGE_EVENTS, RawTables


def _payments(spark, rows):
    return spark.createDataFrame([(i, s, t, a, "EUR", status) for i, s, t, a, status in rows], PAYMENTS)


def test_revenue_movements_over_an_empty_month(spark):
    contracts = spark.createDataFrame(
        [(s, account, "Pro", "2024-01-01T00:00:00Z", None, "active") for s, account in ((1, 1), (2, 1), (3, 2))],
        SUBSCRIPTIONS,
    )
    payments = _payments(
        spark,
        [
            (1, 1, "2024-01-31T23:59:59Z", 10.0, "paid"),
            (1, 1, "2024-01-31T23:59:59Z", 10.0, "paid"),
            (2, 2, "2024-01-02T00:00:00Z", 5.0, "paid"),
            (3, 3, "2024-01-02T00:00:00Z", 7.0, "paid"),
            (4, 1, "2024-02-01T00:00:00Z", 20.0, "paid"),
            (5, 3, "2024-02-01T00:00:00Z", 4.5, "paid"),
            (6, 3, "2024-05-01T00:00:00Z", 1.0, "paid"),
            (7, 3, "2024-06-01T00:00:00Z", 9.0, "failed"),
            (8, 99, "2024-06-01T00:00:00Z", 9.0, "paid"),
            (9, 3, "2024-06-01", 9.0, "paid"),
        ],
    )
    rows = {r.month.month: tuple(r)[2:] for r in billing.revenue_movements(payments, contracts).collect()}
    # opening, new, returning, expansion, contraction, lost, closing
    assert rows == {
        1: (0, 22, 0, 0, 0, 0, 22),
        2: (22, 0, 0, 5, 2.5, 0, 24.5),
        3: (24.5, 0, 0, 0, 0, 24.5, 0),
        4: (0, 0, 0, 0, 0, 0, 0),
        5: (0, 0, 1, 0, 0, 0, 1),
    }
    assert billing.revenue_movements(payments.limit(0), contracts).count() == 0


def test_failed_streaks_end_at_the_next_paid_attempt(spark):
    payments = _payments(
        spark,
        [
            (1, 1, "2024-01-01T00:00:00Z", 1.0, "failed"),
            (2, 1, "2024-01-02T00:00:00Z", 1.0, "refunded"),
            (3, 1, "2024-01-03T00:00:00Z", None, "failed"),
            (5, 1, "2024-01-04T00:00:00Z", 1.0, "paid"),
            (4, 1, "2024-01-04T00:00:00Z", 1.0, "failed"),
            (6, 1, "2024-01-05T00:00:00Z", 1.0, "paid"),
            (7, 1, "2024-01-06T00:00:00Z", 1.0, "failed"),
            (8, 2, "2024-01-07T00:00:00Z", 1.0, "paid"),
            (9, 2, None, 1.0, "failed"),
        ],
    )
    rows = {tuple(r)[:3] + (r.recovered_payment_id,) for r in billing.payment_recovery(payments).collect()}
    assert rows == {(1, 1, 3, 5), (7, 1, 1, None)}


def test_funnel_steps_may_share_a_second_but_not_run_backwards(spark):
    users = [(1, "2024-01-31T00:00:00Z"), (2, "2024-01-01T00:00:00Z"), (3, "2024-02-01T00:00:00Z"), (4, None)]
    users = spark.createDataFrame([(u, 1, "a@example.com", "member", t) for u, t in users], APP_USERS)
    events = [
        (1, "login", "2024-01-30T00:00:00Z"),
        (1, "login", "2024-01-31T00:00:00Z"),
        (1, "page_view", "2024-01-31T00:00:00Z"),
        (1, "click", "2024-01-30T00:00:00Z"),
        (1, "export", "2024-03-01T00:00:00Z"),
        (2, "login", "2024-01-02T00:00:00Z"),
        (2, "page_view", "2024-01-03T00:00:00Z"),
        (2, "click", "2024-01-04T00:00:00Z"),
        (2, "export", "2024-01-05T00:00:00Z"),
        (3, "page_view", "2024-02-03T00:00:00Z"),
        (9, "login", "2024-02-03T00:00:00Z"),
    ]
    events = spark.createDataFrame([(i, 1, u, e, t, "web", "mac") for i, (u, e, t) in enumerate(events)], USAGE_EVENTS)
    rows = {tuple(r) for r in usage.activation_funnel(users, events).collect()}
    assert rows == {(date(2024, 1, 1), 2, 2, 2, 1, 1), (date(2024, 2, 1), 1, 0, 0, 0, 0)}


def test_company_names_match_whatever_their_case_and_blanks(spark):
    names = ["Nordic  Tools", " nordic tools ", "Nordic Tool", "ordic Tols", "Ærø", "ærx", "  ", None, "Nordic Mills"]
    accounts = spark.createDataFrame([(9 - i, n, None, "NA", "SMB", None) for i, n in enumerate(names)], ACCOUNTS)
    assert {tuple(r) for r in quality.matching_companies(accounts).select("name_a", "name_b", "edits").collect()} == {
        ("nordic tool", "nordic tools", 1),
        ("nordic tools", "ordic tols", 2),
        ("ærx", "ærø", 1),
    }
    row = quality.matching_companies(accounts).where("name_a = 'nordic tool'").first()
    assert (row.accounts_a, row.accounts_b) == ([7], [8, 9])


def test_history_is_the_same_in_any_order_of_deliveries(spark, tmp_path):
    rows = [
        (1, 1, "Pro", "2024-01-01T00:00:00Z", None, "active"),
        (1, 1, "Pro", "2024-01-01T00:00:00Z", "2024-06-01T00:00:00Z", "canceled"),
        (2, 1, "Free", "2024-02-01T00:00:00Z", "2024-03-01T00:00:00Z", "canceled"),
        (3, 1, "Pro", "2024-03-01T00:00:00Z", "2024-04-01T00:00:00Z", "canceled"),
        (4, 1, "Pro", "2024-08-01T00:00:00Z", None, "active"),
        (5, 2, "Free", "2024-08-01T00:00:00Z", None, "active"),
        (6, 3, "Free", "2024-08-01", None, "active"),
    ]
    expected = [(1, 1, 2, "Pro"), (1, 2, 3, "Free"), (1, 3, 6, "Pro"), (1, 6, 8, None), (1, 8, None, "Pro"), (2, 8, None, "Free")]
    for n, order in enumerate([[rows], [rows[3:], rows[:3], rows[3:]], [[r] for r in reversed(rows)]]):
        for delivery in order:
            delivered = spark.createDataFrame(delivery, SUBSCRIPTIONS)
            history = subscriptions.merge_account_history(spark, f"{tmp_path}/{n}", delivered)
        got = [(r.account_id, r.valid_from.month, r.valid_to and r.valid_to.month, r.plan) for r in history.collect()]
        assert sorted(got, key=lambda r: r[:2]) == expected


def test_only_jumps_and_collapses_of_usage_are_told(spark):
    start = date(2024, 1, 1)
    counts = {1: [40] * 100, 2: [40] * 100, 3: [0 if d % 7 else 40 for d in range(100)]}
    counts[1][80], counts[1][90], counts[3][94] = 100, 0, 6
    events, number = [], 0
    for account, days in counts.items():
        for day, n in enumerate(days):
            for _ in range(n):
                number += 1
                at = f"{start + timedelta(day)}T10:00:00Z"
                events.append((number, account, 1, "login", at, "web", "mac"))
    events = spark.createDataFrame(events + events[:500] + [(0, 1, 1, "login", None, "web", "mac")], USAGE_EVENTS)
    got = {(r.account_id, (r.event_date - start).days, r.events, r.baseline) for r in usage.usage_anomalies(events).collect()}
    assert got == {(1, 80, 100, 40.0), (1, 90, 0, 40.0), (3, 94, 6, 0.0)}


def test_broken_invariants_are_reported(spark, caplog):
    rows = [("event_user_exists", 10_000, 10), ("churn_length", 50, 1), ("canceled_iff_end", 50, 0)]
    report = spark.createDataFrame(rows, "invariant string, checked long, violations long")
    assert quality.report_violations(report) == ["churn_length"]
    assert "churn_length: 1 violations in 50" in caplog.text
    assert quality.report_violations(spark.createDataFrame([("event_user_exists", 10_000, 11)], report.schema))
    assert quality.assert_invariants(report, {"event_user_exists": 10, "churn_length": 1}).count() == 3
    with pytest.raises(Exception, match="invariant churn_length has 1 violations"):
        quality.assert_invariants(report, {"event_user_exists": 10}).collect()


def test_generated_files_mirror_counts_and_schemas(spark, small_root):
    raw = RawTables(spark, small_root)
    rows = {r.table_name: (r.row_count, r.schema_ddl) for r in generation.gen_dataset_audit_job(spark, small_root).collect()}
    assert rows == {name: (raw[name].count(), schema_ddl(schema)) for name, schema in SCHEMAS.items()}
