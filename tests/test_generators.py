"""Generated tables: invariants, shares, skew and the written dataset."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from tenantlab.plans import raw_layer
from tenantlab.sources import generators

SIZE = generators.DatasetSize(accounts=400, users=4000, subscriptions=500, payments=6000, events=60_000)
EPOCH_ROWS = 20_000
WINDOW = (1704067200, 1767139200)


@pytest.fixture(scope="module")
def tables(spark):
    out = generators.gen_tables(spark, SIZE, seed=42, epoch_rows=EPOCH_ROWS)
    return {name: df.cache() for name, df in out.items()}


def _keys_dense(df, key, n):
    r = df.agg(F.count(key), F.count_distinct(key), F.min(key), F.max(key)).first()
    assert tuple(r) == (n, n, 1, n)


def test_keys_and_foreign_keys(tables):
    _keys_dense(tables["accounts"], "account_id", SIZE.accounts)
    _keys_dense(tables["app_users"], "user_id", SIZE.users)
    _keys_dense(tables["subscriptions"], "subscription_id", SIZE.subscriptions)
    _keys_dense(tables["payments"], "payment_id", SIZE.payments)
    _keys_dense(tables["usage_events"], "event_id", SIZE.events)
    acc = tables["accounts"].select("account_id")
    assert tables["app_users"].join(acc, "account_id", "left_anti").count() == 0
    assert tables["subscriptions"].join(acc, "account_id", "left_anti").count() == 0
    subs = tables["subscriptions"].select("subscription_id")
    assert tables["payments"].join(subs, "subscription_id", "left_anti").count() == 0
    users = tables["app_users"].select("user_id", F.col("account_id").alias("ua"))
    ev = tables["usage_events"].join(users, "user_id", "left")
    assert ev.where(F.col("ua").isNull() | (F.col("ua") != F.col("account_id"))).count() == 0


def test_churn_rule_and_time_bounds(tables):
    s = tables["subscriptions"].select(
        "status", "end_at",
        (F.unix_timestamp(F.to_timestamp("end_at", "yyyy-MM-dd'T'HH:mm:ssX"))
         - F.unix_timestamp(F.to_timestamp("start_at", "yyyy-MM-dd'T'HH:mm:ssX"))).alias("len"))
    assert s.where((F.col("status") == "canceled") != F.col("end_at").isNotNull()).count() == 0
    bad_len = s.where(F.col("len").isNotNull() & ((F.col("len") % 86400 != 0) | (F.col("len") < 30 * 86400)
                                                    | (F.col("len") > 364 * 86400)))
    assert bad_len.count() == 0
    for name, col in [("accounts", "created_at"), ("app_users", "created_at"), ("subscriptions", "start_at"),
                      ("payments", "paid_at"), ("usage_events", "occurred_at")]:
        e = F.unix_timestamp(F.to_timestamp(col, "yyyy-MM-dd'T'HH:mm:ssX"))
        out = tables[name].where(F.col(col).isNotNull() & ((e < WINDOW[0]) | (e >= WINDOW[1])))
        assert out.count() == 0, name


def _share_ok(df, col, values, weights, n=None):
    total = sum(weights)
    counts = {r[col]: r["count"] for r in df.where(F.col(col).isNotNull()).groupBy(col).count().collect()}
    n = n or sum(counts.values())
    for v, w in zip(values, weights):
        p = w / total
        assert abs(counts.get(v, 0) / n - p) <= 5 * math.sqrt(p * (1 - p) / n), (col, v)


def test_category_shares_and_defects(tables):
    _share_ok(tables["usage_events"].where("event_type != 'unknown_event'"), "event_type", *generators.EVENT_TYPES)
    _share_ok(tables["usage_events"], "device", *generators.DEVICES)
    _share_ok(tables["usage_events"], "os", *generators.OPERATING_SYSTEMS)
    _share_ok(tables["payments"], "currency", *generators.CURRENCIES)
    _share_ok(tables["app_users"], "role", *generators.ROLES)
    ev = tables["usage_events"].agg(F.avg(F.col("occurred_at").isNull().cast("double")),
                                    F.avg((F.col("event_type") == "unknown_event").cast("double"))).first()
    for share in ev:
        assert abs(share - 0.002) <= 5 * math.sqrt(0.002 * 0.998 / SIZE.events)
    bad = tables["app_users"].agg(F.avg((F.col("email") == "bad_email").cast("double"))).first()[0]
    assert abs(bad - 0.01) <= 5 * math.sqrt(0.0099 / SIZE.users)
    amounts = tables["payments"].where("amount is not null").agg(F.avg(F.ln("amount")), F.stddev(F.ln("amount")),
                                                                 F.count("amount")).first()
    assert abs(amounts[0] - 4.2) <= 5 * 0.6 / math.sqrt(amounts[2])
    assert abs(amounts[1] / 0.6 - 1) < 0.05


def test_user_skew_follows_lognormal_weights(tables):
    fan = tables["accounts"].select("account_id").join(tables["app_users"].groupBy("account_id").count(),
                                                       "account_id", "left")
    cv = fan.select(F.coalesce("count", F.lit(0)).alias("c")).agg(F.stddev_pop("c") / F.avg("c")).first()[0]
    expected = math.sqrt(math.e - 1 + SIZE.accounts / SIZE.users)
    assert abs(cv / expected - 1) < 0.3
    per_user = tables["app_users"].select("user_id").join(tables["usage_events"].groupBy("user_id").count(),
                                                          "user_id", "left")
    cv_e = per_user.select(F.coalesce("count", F.lit(0)).alias("c")).agg(F.stddev_pop("c") / F.avg("c")).first()[0]
    k = SIZE.events / EPOCH_ROWS
    expected_e = math.sqrt((math.exp(1.44) - 1) / k + SIZE.users / SIZE.events)
    assert abs(cv_e / expected_e - 1) < 0.2


def test_names_and_emails_are_well_formed(tables):
    names = tables["accounts"].select("account_name")
    assert names.where(~F.col("account_name").rlike(r"^[A-Za-z0-9][A-Za-z0-9 ,.&'\-]{0,78}[A-Za-z0-9.]$")).count() == 0
    assert names.where(~F.col("account_name").rlike("[A-Z]")).count() == 0
    emails = tables["app_users"].where("email != 'bad_email'").select("email")
    pattern = r"^[a-z0-9_]([a-z0-9_.]*[a-z0-9_])?@([a-z0-9.]*\.)?(example\.(com|org|net)|[a-z]+\.example)$"
    assert emails.where(~F.col("email").rlike(pattern)).count() == 0
    assert names.distinct().count() >= SIZE.accounts / 2


def test_presets_and_arguments():
    assert generators.dataset_size("SMALL") == generators.PRESETS["small"]
    with pytest.raises(ValueError):
        generators.dataset_size("huge")
    with pytest.raises(ValueError):
        generators._window("2025-01-01", "2024-01-01")


def test_dataset_written_and_audited(spark):
    out = tempfile.mkdtemp(prefix="tenantlab-gen-")
    size = generators.DatasetSize(20, 200, 25, 300, 2000)
    summary = {r.table_name: r.row_count for r in generators.gen_dataset(spark, out, size, epoch_rows=700).collect()}
    assert summary == {"accounts": 20, "app_users": 200, "subscriptions": 25, "payments": 300, "usage_events": 2000}
    audit = {r.table_name: (r.row_count, r.schema_ddl) for r in raw_layer.audit_written(spark, out).collect()}
    assert audit["usage_events"][0] == 2000
    assert audit["accounts"][1] == ("account_id BIGINT, account_name STRING, industry STRING, region STRING, "
                                    "tier STRING, created_at STRING")
