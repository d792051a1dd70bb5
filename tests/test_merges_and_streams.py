"""Idempotent merges, and streaming jobs across batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tenantlab.operators.merge import insert_new_rows, try_read, upsert_dimension
from tenantlab.plans import staging, usage
from tenantlab.sources import raw


def test_try_read_tells_absent_from_stored(spark):
    root = tempfile.mkdtemp(prefix="tenantlab-read-")
    assert try_read(spark, os.path.join(root, "missing")) is None
    os.makedirs(os.path.join(root, "empty"))
    assert try_read(spark, os.path.join(root, "empty")) is None
    spark.range(3).write.parquet(os.path.join(root, "stored"))
    assert try_read(spark, os.path.join(root, "stored")).count() == 3


def test_insert_new_rows_is_idempotent(spark, small_root):
    events = raw.read_table(spark, small_root, "usage_events")
    target = tempfile.mkdtemp(prefix="tenantlab-merge-") + "/events"
    parts = events.randomSplit([0.3, 0.3, 0.4], seed=3)
    for batch in [parts[0], parts[1], parts[0], parts[2], events]:
        insert_new_rows(spark, target, batch, "event_id")
    stored = spark.read.schema(raw.USAGE_EVENTS).parquet(target)
    assert stored.count() == stored.select("event_id").distinct().count() == events.select("event_id").distinct().count()
    assert stored.exceptAll(events.distinct()).count() == 0


def test_upsert_dimension_flags_changes(spark, small_root):
    snapshot = staging.stage_accounts(raw.read_table(spark, small_root, "accounts")).drop("industry_missing")
    root = tempfile.mkdtemp(prefix="tenantlab-dim-") + "/accounts"
    first = upsert_dimension(spark, root, snapshot, "account_id")
    assert first.where("updated").count() == 0
    changed = snapshot.withColumn("tier", F.when(F.col("account_id") == 1, F.lit("Enterprise-X")).otherwise(F.col("tier")))
    second = upsert_dimension(spark, root, changed.where("account_id <= 3"), "account_id")
    assert second.count() == snapshot.count()
    assert {r.account_id for r in second.where("updated").collect()} == {1}
    third = upsert_dimension(spark, root, changed.where("account_id <= 3"), "account_id")
    assert third.where("updated").count() == 0


@pytest.fixture
def landed(spark, small_root):
    """The usage log landed as four files in delivery order, with some copies
    re-delivered in a later file."""
    events = raw.read_table(spark, small_root, "usage_events")
    bounds = events.agg(F.min("event_id"), F.max("event_id")).first()
    edges = [bounds[0] + (bounds[1] - bounds[0] + 1) * i // 4 for i in range(5)]
    pieces = []
    for i in range(4):
        piece = events.where((F.col("event_id") >= edges[i]) & (F.col("event_id") < edges[i + 1]))
        if i > 0:
            previous = events.where((F.col("event_id") >= edges[i - 1]) & (F.col("event_id") < edges[i]))
            piece = piece.unionByName(previous.orderBy(F.col("event_id").desc()).limit(20))
        pieces.append(piece)
    return pieces


def _land(pieces, folder, start):
    """Land each piece as one Parquet file named in delivery order."""
    for i, piece in enumerate(pieces, start=start):
        tmp = tempfile.mkdtemp(prefix="tenantlab-land-")
        piece.coalesce(1).write.mode("overwrite").parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.replace(os.path.join(tmp, name), os.path.join(folder, f"delivery-{i:03d}.parquet"))


def test_busy_and_quiet_users_have_the_same_sessions(spark, small_root, monkeypatch):
    monkeypatch.setattr(usage, "BUSY_EVENTS", 200)
    events = raw.read_table(spark, small_root, "usage_events")
    assert events.groupBy("user_id").count().agg(F.count_if(F.col("count") > 200)).first()[0] > 0
    assert_same_rows(usage.user_sessions(events), usage.USER_SESSIONS_SQL, small_root)
