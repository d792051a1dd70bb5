"""The twin and the next delivery: keys, rules and unevenness of what was written."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

import pytest
from pyspark.sql import functions as F

from tenantlab.operators.merge import try_read
from tenantlab.sources import files, generators, twin
from tenantlab.sources.raw import KEYS, SCHEMAS, TABLE_NAMES, RawTables


def variation(df, key):
    """Spread of rows per key relative to their mean, over keys with rows."""
    return df.groupBy(key).count().agg(F.stddev_pop("count") / F.avg("count")).first()[0]


@pytest.fixture(scope="module")
def raw(spark, mid_root):
    return {name: RawTables(spark, mid_root)[name] for name in TABLE_NAMES}


def test_twin_follows_the_rules_and_copies_nothing(spark, raw, tmp_path):
    report = twin.write_twin(spark, raw, str(tmp_path), seed=7)
    made = {name: RawTables(spark, str(tmp_path))[name] for name in TABLE_NAMES}
    sizes = {name: raw[name].select(key).distinct().count() for name, key in KEYS.items()}
    for name, key in KEYS.items():
        found = made[name].agg(F.count("*"), F.count_distinct(key), F.min(key), F.max(key)).first()
        assert tuple(found) == (sizes[name], sizes[name], 1, sizes[name])
    for child, parent, key in (
        ("app_users", "accounts", "account_id"),
        ("subscriptions", "accounts", "account_id"),
        ("payments", "subscriptions", "subscription_id"),
    ):
        assert made[child].join(made[parent], key, "left_anti").isEmpty()
    assert made["usage_events"].join(made["app_users"], ["user_id", "account_id"], "left_anti").isEmpty()
    assert made["subscriptions"].where("(status = 'canceled') != (end_at IS NOT NULL) OR end_at <= start_at").isEmpty()
    for name, column in (("accounts", "account_name"), ("app_users", "email")):
        assert made[name].join(raw[name], column, "left_semi").isEmpty()
    assert variation(made["app_users"], "account_id") == pytest.approx(variation(raw["app_users"], "account_id"), rel=0.2)
    events = raw["usage_events"].distinct().join(raw["app_users"], "user_id", "left_semi")
    assert variation(made["usage_events"], "user_id") == pytest.approx(variation(events, "user_id"), rel=0.1)
    for r in report.collect():
        n = sizes[r.table_name]
        assert abs(r.twin_rows - r.stored_rows) <= 1 + 5 * (r.stored_rows * (1 - r.stored_rows / n)) ** 0.5, r
    assert twin.write_twin(spark, raw, f"{tmp_path}/again", seed=7).exceptAll(report).isEmpty()


def test_twin_of_empty_tables(spark, tmp_path):
    empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    rows = twin.write_twin(spark, empty, str(tmp_path)).collect()
    assert {(r.column_name, r.value, r.stored_rows, r.twin_rows) for r in rows} == {("amount", None, 0, 0), ("occurred_at", None, 0, 0)}


def test_next_delivery_goes_on_where_the_stored_tables_end(spark, raw, tmp_path):
    growth = Fraction(1, 3)
    rows = generators.next_delivery(raw, str(tmp_path), "2026-01-01", "2026-02-01", growth).collect()
    for r in rows:
        assert r.new_rows == ceil(r.stored_keys * growth)
        assert r.first_key == raw[r.table_name].agg(F.max(KEYS[r.table_name])).first()[0] + 1
        assert r.last_key == r.first_key + r.new_rows - 1
    events = try_read(spark, f"{tmp_path}/usage_events")
    users = files.read_csv(spark, f"{tmp_path}/app_users", "app_users")
    assert events.where("occurred_at NOT BETWEEN '2026-01-01' AND '2026-02-01'").isEmpty()
    both = raw["app_users"].select("user_id", "account_id").union(users.select("user_id", "account_id"))
    assert events.join(both, ["user_id", "account_id"], "left_anti").isEmpty()
    for known in (raw["app_users"], users):
        assert not events.join(known, "user_id", "left_semi").isEmpty()


def test_nothing_follows_an_empty_parent_table(spark, raw, tmp_path):
    some = raw | {"accounts": raw["accounts"].limit(0)}
    rows = generators.next_delivery(some, str(tmp_path), "2026-01-01", "2026-02-01", 0.5).collect()
    assert [r.new_rows > 0 for r in rows] == [False, False, False, True, True]
    assert rows[0].first_key is None
