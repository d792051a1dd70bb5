"""Large logs stay cheap: how often rows are shuffled or stored, and how many tasks share them."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from tenantlab import session
from tenantlab.operators import merge
from tenantlab.plans import quality, staging, usage
from tenantlab.sources import twin
from tenantlab.sources.raw import TABLE_NAMES, RawTables, distinct_events


def _shuffles(df) -> int:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().count("Exchange ")


def test_tasks_hold_a_bounded_number_of_rows(spark, small_root, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    events = RawTables(spark, small_root).usage_events
    assert distinct_events(events).rdd.getNumPartitions() == events.count() // 500 + 1


def test_shuffles_are_written_unsorted_until_tasks_grow_large(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    assert [session.tasks_for(spark.range(n)) for n in (1_995, 2_005, 30_000, 48_000)] == [200, 200, 200, 300]


def test_anomalies_are_judged_by_several_tasks(spark, small_root, monkeypatch):
    monkeypatch.setattr(usage, "DAYS_PER_TASK", 500)
    assert usage.usage_anomalies_job(spark, small_root).rdd.getNumPartitions() > 1


def test_sessions_take_one_shuffle(spark, small_root):
    assert _shuffles(usage.user_sessions_job(spark, small_root)) == 1


def test_duplicate_report_takes_one_shuffle(spark, small_root):
    assert _shuffles(quality.duplicate_events_report_job(spark, small_root)) == 1


def test_repeated_batch_stores_nothing(spark, small_root, tmp_path, monkeypatch):
    stored = []
    monkeypatch.setattr(merge, "store", lambda df: stored.append(session.store(df)) or stored[-1])
    events = RawTables(spark, small_root).usage_events
    for _ in range(2):
        merge.insert_new_rows(spark, f"{tmp_path}/events", events, "event_id")
    assert [df.count() for df in stored] == [0]


def test_null_key_is_inserted_once(spark, tmp_path):
    rows = spark.createDataFrame([(None, "a"), (1, "b")], "k long, v string")
    for _ in range(2):
        merge.insert_new_rows(spark, f"{tmp_path}/rows", rows, "k")
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 2


@pytest.mark.parametrize("result", [0, 1], ids=["events", "quarantine"])
def test_staging_stores_no_copy_of_the_log(spark, small_root, tmp_path, result):
    raw = RawTables(spark, small_root)
    stored = staging.write_staged_events(raw.usage_events, raw.app_users, str(tmp_path))[result]
    assert stored.count() == stored.distinct().count() > 0
    assert sorted(os.listdir(tmp_path)) == ["events", "quarantine"]


def test_staging_sorts_a_bounded_number_of_rows_in_a_task(spark, small_root, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    raw = RawTables(spark, small_root)
    staging.write_staged_events(raw.usage_events, raw.app_users, str(tmp_path))
    rows = spark.read.parquet(f"{tmp_path}/events").groupBy(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).count()
    assert rows.agg(F.max("count")).first()[0] < 1000


def test_warehouse_counts_keys_in_bounded_tasks(spark, small_root, tmp_path, monkeypatch):
    spread = []
    monkeypatch.setattr(staging, "spread", lambda df, *keys: spread.append(keys) or session.spread(df, *keys))
    staging.load_warehouse(RawTables(spark, small_root), str(tmp_path))
    assert spread == [("payment_id",), ("event_id",)]


def test_twin_drops_repeated_rows_once(spark, small_root, tmp_path, monkeypatch):
    spread = []
    monkeypatch.setattr(twin, "spread", lambda df, *keys: spread.append(keys) or session.spread(df, *keys))
    raw = RawTables(spark, small_root)
    report = twin.write_twin(spark, {name: raw[name] for name in TABLE_NAMES}, str(tmp_path))
    of_type = report.where("column_name = 'event_type'").agg(F.sum("stored_rows")).first()[0]
    assert of_type == raw.usage_events.select("event_id").distinct().count() and len(spread) == len(TABLE_NAMES)
