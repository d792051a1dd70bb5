"""Keyed draws: known values, determinism, distributions and argument checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tenantlab.functions import draws, isotime


def test_known_uniforms(spark):
    rows = spark.range(1, 4).select("id", draws.hash52(42, "t", "id").alias("h"),
                                    draws.uniform(42, "t", "id").alias("u")).orderBy("id").collect()
    assert [r.h for r in rows] == [123520532626323, 2045342595396003, 4338502774032153]
    assert [r.u for r in rows] == [0.02742706786714144, 0.45415728853104376, 0.9633411344261219]


@pytest.mark.parametrize("method", ["md5", "xxhash64"])
def test_same_rows_under_any_partitioning_and_zone(spark, method):
    def draw(parts, zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.range(0, 2000, 1, parts).select(
            "id",
            draws.uniform(7, "a", "id", method).alias("u"),
            draws.random_timestamp(7, "b", "id", 1704067200, 1767139200, method).alias("ts"),
            draws.weighted_choice(7, "c", "id", ["x", "y", "z"], [1, 2, 3], method).alias("c"),
        )
        return sorted(tuple(r) for r in df.collect())

    try:
        assert draw(1, "UTC") == draw(7, "America/New_York") == draw(3, "Asia/Kolkata")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_seed_and_tag_change_draws(spark):
    df = spark.range(0, 500).select(draws.uniform(1, "a", "id").alias("a"), draws.uniform(2, "a", "id").alias("b"),
                                    draws.uniform(1, "b", "id").alias("c"))
    r = df.agg(F.sum((F.col("a") == F.col("b")).cast("int")), F.sum((F.col("a") == F.col("c")).cast("int"))).first()
    assert r[0] == 0 and r[1] == 0


def test_normal_and_lognormal_moments(spark):
    n = 200_000
    df = spark.range(0, n).select(draws.standard_normal(42, "z", "id").alias("z"),
                                  draws.lognormal_cents(42, "amt", "id", 4.2, 0.6).alias("amt"))
    r = df.agg(F.avg("z"), F.stddev("z"), F.avg(F.ln("amt")), F.stddev(F.ln("amt")),
               F.percentile_approx("amt", 0.5, 10000), F.min("amt")).first()
    assert abs(r[0]) < 5 / math.sqrt(n)
    assert abs(r[1] - 1) < 0.01
    assert abs(r[2] - 4.2) < 5 * 0.6 / math.sqrt(n)
    assert abs(r[3] / 0.6 - 1) < 0.05
    assert abs(r[4] / math.exp(4.2) - 1) < 0.03
    assert r[5] >= 0.01


def test_weighted_choice_slots_equal_thresholds(spark):
    values, weights = ["Free", "Starter", "Pro", "Business", "Enterprise"], [10, 35, 35, 15, 5]
    u = draws.uniform(42, "plan", "id") * F.lit(100.0)
    chain = (F.when(u < 10, "Free").when(u < 45, "Starter").when(u < 80, "Pro").when(u < 95, "Business")
             .otherwise("Enterprise"))
    df = spark.range(0, 50_000).select(draws.weighted_choice(42, "plan", "id", values, weights).alias("a"),
                                       chain.alias("b"))
    assert df.where(F.col("a") != F.col("b")).count() == 0
    shares = {r["a"]: r["count"] / 50_000 for r in df.groupBy("a").count().collect()}
    for v, w in zip(values, weights):
        p = w / 100
        assert abs(shares[v] - p) <= 5 * math.sqrt(p * (1 - p) / 50_000)


def test_weighted_choice_non_integer_weights_and_zero(spark):
    df = spark.range(0, 20_000).select(draws.weighted_choice(1, "w", "id", ["a", "b", "c"], [0.5, 0.0, 1.5]).alias("v"))
    counts = {r["v"]: r["count"] for r in df.groupBy("v").count().collect()}
    assert "b" not in counts
    assert abs(counts["a"] / 20_000 - 0.25) < 5 * math.sqrt(0.25 * 0.75 / 20_000)


@pytest.mark.parametrize("weights", [[1, -1], [None, 1], [0, 0]])
def test_bad_weights_fail_before_any_job(weights):
    with pytest.raises(ValueError):
        draws.weighted_choice(1, "w", "id", ["a", "b"], weights)


def test_bernoulli_edges_and_bounds(spark):
    df = spark.range(0, 10_000).select(
        draws.bernoulli(1, "p0", "id", 0.0).alias("never"), draws.bernoulli(1, "p1", "id", 1.0).alias("always"),
        draws.uniform_int(1, "d", "id", 30, 365).alias("d"))
    r = df.agg(F.sum(F.col("never").cast("int")), F.sum(F.col("always").cast("int")), F.min("d"), F.max("d")).first()
    assert r[0] == 0 and r[1] == 10_000 and r[2] >= 30 and r[3] <= 364
    with pytest.raises(ValueError):
        draws.bernoulli(1, "p", "id", 1.5)
    with pytest.raises(ValueError):
        draws.uniform_int(1, "d", "id", 5, 5)


def test_one_second_window(spark):
    df = spark.range(0, 100).select(draws.random_timestamp(1, "t", "id", 1704067200, 1704067201).alias("ts"))
    assert {r.ts for r in df.collect()} == {"2024-01-01T00:00:00Z"}


def test_iso_text_round_trip_in_any_zone(spark):
    texts = ["2024-03-10T02:30:00Z", "2024-11-03T01:30:00Z", "1999-12-31T23:59:59Z", "2024-02-29T12:00:00Z",
             "2024-02-30T00:00:00Z", "2024-03-10 02:30:00", "", None, "2024-3-1T00:00:00Z"]
    bad_texts = texts[4:] + ["2023-02-29T00:00:00Z", "2024-01-01T24:00:00Z", "2024-01-01T23:59:60Z",
                             "2024-01-01T00:00:00.5Z", "2024-01-01T00:00:00+00:00", " 024-01-01T00:00:00Z",
                             "2024-01-01"]
    texts = texts[:4] + bad_texts
    for zone in ["UTC", "America/New_York", "Australia/Lord_Howe"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame([(t,) for t in texts], "t string").select(
            "t", isotime.iso_epoch("t").alias("e"), isotime.format_iso(isotime.iso_epoch("t")).alias("back"),
            isotime.format_iso(isotime.add_days_epoch(isotime.iso_epoch("t"), F.lit(30))).alias("plus30"))
        got = {r.t: (r.e, r.back, r.plus30) for r in df.collect()}
        assert got["2024-03-10T02:30:00Z"] == (1710037800, "2024-03-10T02:30:00Z", "2024-04-09T02:30:00Z")
        assert got["2024-02-29T12:00:00Z"][1] == "2024-02-29T12:00:00Z"
        for bad in bad_texts:
            assert got[bad] == (None, None, None), bad
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert isotime.to_epoch_seconds("2024-03-01") + 30 * 86400 == isotime.to_epoch_seconds("2024-03-31T00:00:00Z")
