"""Ordered prefixes, key samplers and lookups against brute force and edge cases."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tenantlab.operators import ordered, relations


def test_ordered_prefix_matches_brute_force(spark):
    rng = random.Random(5)
    # Sparse, negative and clustered keys with a value column that has nulls.
    keys = rng.sample(range(-10**12, 10**12), 3000) + list(range(50, 80))
    rows = [(k, rng.choice([None, rng.randint(0, 9)]), rng.randint(0, 2)) for k in keys]
    df = spark.createDataFrame(rows, "k long, v long, g int")
    for target in (40, 700, 100_000):
        got = ordered.ordered_prefix(df, "k", F.col("v"), "s", "sum", ["g"], target_block_rows=target)
        got_max = ordered.ordered_prefix(df, "k", F.col("v"), "m", "max", ["g"], target_block_rows=target)
        sums = {(r.g, r.k): r.s for r in got.collect()}
        maxes = {(r.g, r.k): r.m for r in got_max.collect()}
        for g in range(3):
            run_s, run_m = 0, None
            for k, v, _ in sorted((r for r in rows if r[2] == g), key=lambda r: r[0]):
                assert sums[(g, k)] == run_s
                assert maxes[(g, k)] == run_m
                if v is not None:
                    run_s += v
                    run_m = v if run_m is None else max(run_m, v)


def test_assign_epoch_blocks(spark):
    df = spark.createDataFrame([(i,) for i in [3, 9, 1, 4, 4, 20, 7, 8, 2, 11, 30]], "event_id long")
    out = relations.assign_epoch(df, "event_id", 4).collect()
    sizes = {}
    for r in out:
        sizes[r.epoch] = sizes.get(r.epoch, 0) + 1
    assert sizes == {0: 4, 1: 4, 2: 2}
    with pytest.raises(ValueError):
        relations.assign_epoch(df, "event_id", 0)


def test_normalize_weights_tiles_total(spark):
    df = spark.createDataFrame([(5, 3), (1, 0), (9, 2), (2, 5)], "k long, w long")
    rows = sorted(relations.normalize_weights(df, "k", "w").collect(), key=lambda r: r.k)
    assert [(r.k, r.lo, r.hi) for r in rows] == [(2, 0, 5), (5, 5, 8), (9, 8, 10)]
    assert abs(sum(r.share for r in rows) - 1) < 1e-12
    bad = spark.createDataFrame([(1, -1)], "k long, w long")
    with pytest.raises(Exception, match="non-negative integers"):
        relations.normalize_weights(bad, "k", "w").collect()
    with pytest.raises(ValueError, match="add up to zero"):
        relations.normalize_weights(df.where("w = 0"), "k", "w")


def test_weighted_sampling_follows_caller_weights(spark):
    parents = spark.createDataFrame([(10, 1), (20, 0), (30, 3), (40, 6)], "pk long, w long")
    kids = spark.range(0, 40_000).withColumnRenamed("id", "ck")
    out = relations.sample_fk_weighted(kids, "ck", parents, "pk", 1, "t", weight_col="w")
    counts = {r.pk: r["count"] for r in out.groupBy("pk").count().collect()}
    assert out.count() == 40_000 and 20 not in counts
    for pk, q in [(10, 0.1), (30, 0.3), (40, 0.6)]:
        assert abs(counts[pk] - 40_000 * q) <= 5 * math.sqrt(40_000 * q) + 2


def test_weighted_lognormal_skew_and_determinism(spark):
    parents = spark.range(1, 2001).select((F.col("id") * 7919).alias("pk"))
    kids = spark.range(0, 20_000).withColumnRenamed("id", "ck")
    a = relations.sample_fk_weighted(kids, "ck", parents, "pk", 3, "t", sigma=1.0)
    b = relations.sample_fk_weighted(kids.repartition(5), "ck", parents.repartition(3), "pk", 3, "t", sigma=1.0)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def fan_out_cv(parents, drawn):
    fan = parents.join(drawn.groupBy("pk").count(), "pk", "left").select(F.coalesce("count", F.lit(0)).alias("c"))
    return fan.agg(F.stddev_pop("c") / F.avg("c")).first()[0]


@pytest.mark.parametrize("n_parents, seed", [(50, 1), (50, 2), (500, 1), (500, 2), (500, 3)])
def test_lognormal_fan_out_has_the_right_spread(spark, n_parents, seed):
    parents = spark.range(n_parents).select((F.col("id") * 7919).alias("pk"))
    kids = spark.range(0, 10 * n_parents).withColumnRenamed("id", "ck")
    drawn = relations.sample_fk_weighted(kids, "ck", parents, "pk", seed, "t", sigma=1.0)
    assert drawn.count() == 10 * n_parents
    expected = math.sqrt(math.e - 1 + 0.1)
    assert abs(fan_out_cv(parents, drawn) / expected - 1) < 0.15


def test_epochs_have_the_same_skew_but_other_heavy_parents(spark):
    parents = spark.range(1, 501).withColumnRenamed("id", "pk")
    kids = spark.range(0, 400_000).withColumnRenamed("id", "ck").withColumn("epoch", F.col("ck").cast("long") % 8)
    drawn = relations.sample_fk_by_epoch(kids, "ck", "epoch", parents, "pk", 3, "t", sigma=1.2)
    assert drawn.count() == 400_000
    one = math.exp(1.44) - 1
    for epoch in range(3):
        cv = fan_out_cv(parents, drawn.where(F.col("epoch") == epoch))
        assert abs(cv / math.sqrt(one + 0.01) - 1) < 0.2
    assert abs(fan_out_cv(parents, drawn) / math.sqrt(one / 8) - 1) < 0.2
    counts = drawn.groupBy("pk").pivot("epoch", list(range(8))).count().fillna(0)
    for epoch in range(7):
        assert abs(counts.agg(F.corr(str(epoch), str(epoch + 1))).first()[0]) < 0.25


def test_blocks_are_balanced_around_a_far_off_key(spark):
    df = spark.range(10_000).union(spark.createDataFrame([(2**60,)], "id long"))
    sizes = [r["count"] for r in ordered.with_key_block(df, "id", target_block_rows=1000).groupBy("_blk").count().collect()]
    assert len(sizes) >= 10 and max(sizes) < 2500


def test_uniform_sampling_sparse_keys(spark):
    parents = spark.createDataFrame([(k,) for k in [2**40, -7, 123456789, 5]], "pk long")
    kids = spark.range(0, 8000).withColumnRenamed("id", "ck")
    out = relations.sample_fk_uniform(kids, "ck", parents, "pk", 9, "u")
    counts = {r.pk: r["count"] for r in out.groupBy("pk").count().collect()}
    assert set(counts) == {2**40, -7, 123456789, 5}
    assert all(abs(c - 2000) <= 5 * math.sqrt(2000) + 2 for c in counts.values())
    empty = spark.createDataFrame([], "pk long")
    with pytest.raises(ValueError, match="no pk"):
        relations.sample_fk_uniform(kids, "ck", empty, "pk", 9, "u").collect()
    none = spark.createDataFrame([], "ck long")
    assert relations.sample_fk_uniform(none, "ck", parents, "pk", 9, "u").count() == 0


def test_lookup_parent_modes(spark):
    child = spark.createDataFrame([(1, 10), (2, 10), (3, 99), (3, 99)], "event_id long, user_id long")
    parent = spark.createDataFrame([(10, 7, "admin")], "user_id long, account_id long, role string")
    lenient = relations.lookup_parent(child, parent, "user_id", "user_id", ["account_id", "role"], strict=False)
    assert lenient.count() == 4
    assert lenient.where("account_id is null").count() == 2
    with pytest.raises(Exception, match="has no parent"):
        relations.lookup_parent(child, parent, "user_id", "user_id", ["account_id"], strict=True).count()
    unused = spark.createDataFrame([(77, 1, "admin"), (77, 2, "admin")], parent.schema)
    with pytest.raises(ValueError, match="not unique"):
        relations.lookup_parent(child, parent.union(unused), "user_id", "user_id", ["account_id"], strict=False).count()
