"""Foreign-key sampling, interval tables and keyed lookups between tables.

Every sampler returns exactly one row per child row and draws with keyed
uniforms, so results do not depend on partitioning or row order.

Lognormal weights are never written down. Parents stand in a keyed random order
on P slots, and a child drawn in proportion to exp(sigma * Z) over the parents'
quantiles takes slot floor(P * Phi(Z' + sigma)), Z' being its own keyed standard
normal and Phi the normal distribution function. Each epoch reorders the slots by
a keyed permutation, so no table of parents and epochs is needed.

Caller-supplied weights work on integers: each parent owns the half-open interval
[lo, hi) of the running weight total T; a child draws r = floor(u * T) and takes
the parent whose interval holds r. The interval condition is a range join, which
Spark would plan as a nested loop, so the line [0, T) is cut into equal buckets
of width B = T div P + 1 and each parent is listed once per bucket it touches (at
most 2P rows). The join is then an equi-join on the bucket followed by the range
filter. Buckets are equally likely, so a heavy parent spreads over many buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlab.functions import draws
from tenantlab.operators.ordered import dense_ordinal, ordered_prefix
from tenantlab.session import materialize

# Multipliers of the epochs' slot permutations: primes above any number of
# parents, and so coprime to it.
MULTIPLIERS = (2147483659, 2147483693, 2147483713, 2147483743, 2147483777, 2147483783, 2147483813, 2147483857)


def _raise_if(cond: Column, message: str, value: Column) -> Column:
    return F.when(cond, F.raise_error(F.lit(message))).otherwise(value)


def _require_parents(children: DataFrame, parents: DataFrame, parent_key: str) -> None:
    """Fail before any join when children exist but no parent key does.

    Checked eagerly with two one-row probes: an inner join with an empty
    side is pruned by the optimizer, so a lazy check would never run.
    """
    if parents.where(F.col(parent_key).isNotNull()).limit(1).count() == 0 and children.limit(1).count() > 0:
        raise ValueError(f"children exist but the parent table has no {parent_key}")


def assign_epoch(df: DataFrame, key: str, epoch_rows: int, out: str = "epoch") -> DataFrame:
    """Distinct ``key`` values with ``out`` = (rank - 1) div epoch_rows, the rank
    counted from 1 in ascending key order. Every epoch but the last holds
    exactly ``epoch_rows`` keys."""
    epoch_rows = int(epoch_rows)
    if epoch_rows <= 0:
        raise ValueError(f"epoch_rows must be positive, got {epoch_rows}")
    ranked = dense_ordinal(df, key, "_ord")
    return ranked.select(key, F.floor(F.col("_ord") / F.lit(epoch_rows)).cast("bigint").alias(out))


def _require_unique(parents: DataFrame, parent_key: str) -> None:
    """Fail when two rows hold the same non-null parent key."""
    copies = parents.where(F.col(parent_key).isNotNull()).groupBy(parent_key).count()
    if not copies.where("count > 1").isEmpty():
        raise ValueError(f"parent key {parent_key} is not unique")


def _parent_slots(parents: DataFrame, parent_key: str, seed: int, tag: str, out: str, attrs: Sequence[str] = (),
                  method: str = "md5") -> tuple[DataFrame, int]:
    """Distinct parents (and attributes) in keyed random order as _slot, and their number."""
    distinct = parents.select(F.col(parent_key).alias(out), *attrs).where(F.col(out).isNotNull()).distinct()
    hashed = distinct.withColumn("_hash", draws.hash52(seed, f"{tag}.order", out, method))
    slots = materialize(ordered_prefix(hashed, "_hash", F.lit(1).cast("bigint"), "_slot").drop("_hash"))
    if attrs:
        _require_unique(slots, out)
    return slots, slots.count()


def _normal_cdf(x: Column) -> Column:
    """Phi(x) by formula 26.2.17 of Abramowitz and Stegun, to 7.5e-8."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.2316419) * F.abs(x))
    series = F.lit(0.0)
    for c in (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530):
        series = (series + F.lit(c)) * t
    tail = F.exp(-x * x / 2) / F.lit(math.sqrt(2 * math.pi)) * series
    return F.when(x >= 0, F.lit(1.0) - tail).otherwise(tail)


def _join_on_slot(children: DataFrame, slot: Column, slots: DataFrame) -> DataFrame:
    """Give each child the parent in its slot.

    Slots are never null. Saying so spares a null filter, into which the optimizer
    would copy the whole expression many times over.
    """
    return children.withColumn("_slot", F.coalesce(slot, F.lit(0).cast("bigint"))).join(slots, "_slot").drop("_slot")


def _with_lognormal_slot(children: DataFrame, child_key: str, n_parents: int, sigma: float, seed: int, tag: str,
                         method: str) -> DataFrame:
    """Add ``_slot``. The normal draw is a column of its own first, as the distribution
    function names it many times and would hash the key anew each time."""
    place = _normal_cdf(F.col("_z")) * F.lit(float(n_parents))
    drawn = children.withColumn("_z", draws.standard_normal(seed, f"{tag}.pick", child_key, method) + F.lit(float(sigma)))
    return drawn.withColumn("_slot", F.least(F.floor(place), F.lit(n_parents - 1)).cast("bigint")).drop("_z")


def normalize_weights(parents: DataFrame, parent_key: str, weight_col: str = "weight",
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """Per parent: weight, share = weight / T and the interval [lo, hi) of the
    running total in key order (per group). Zero weights are left out; a null,
    negative or non-integral weight, or a zero total, fails the job."""
    groups = list(group_cols)
    w = F.col(weight_col)
    checked = parents.select(
        *groups,
        parent_key,
        _raise_if(
            w.isNull() | (w < 0) | (w != F.floor(w)),
            "weights must be non-negative integers",
            w,
        ).cast("bigint").alias("weight"),
    ).where(F.col("weight") > 0)
    totals = checked.groupBy(*groups).agg(F.sum("weight").alias("_total"))
    if not groups and not totals.first()[0]:
        raise ValueError("the weights add up to zero")
    with_lo = ordered_prefix(checked, parent_key, F.col("weight"), "lo", "sum", groups)
    if groups:
        out = with_lo.join(totals, groups, "inner")
    else:
        out = with_lo.withColumn("_total", F.lit(totals.first()[0]).cast("bigint"))
    return out.select(
        *groups,
        parent_key,
        "weight",
        (F.col("weight") / F.col("_total")).alias("share"),
        F.col("lo").cast("bigint").alias("lo"),
        (F.col("lo") + F.col("weight")).cast("bigint").alias("hi"),
    )


def _interval_buckets(intervals: DataFrame, groups: list[str]) -> tuple[DataFrame, DataFrame]:
    """Bucketed interval rows and the per-group (total, bucket width) table."""
    totals = intervals.groupBy(*groups).agg(
        F.max("hi").alias("_total"), F.count(F.lit(1)).alias("_parents")
    ).withColumn("_width", F.floor(F.col("_total") / F.col("_parents")).cast("bigint") + 1)
    if groups:
        exploded = intervals.join(totals.select(*groups, "_width"), groups, "inner")
    else:
        width = totals.select("_width").first()
        exploded = intervals.withColumn("_width", F.lit(width[0] if width else 1).cast("bigint"))
    exploded = exploded.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                F.floor(F.col("lo") / F.col("_width")).cast("bigint"),
                F.floor((F.col("hi") - 1) / F.col("_width")).cast("bigint"),
            )
        ),
    ).drop("_width")
    return exploded, totals


def _draw_from_intervals(children: DataFrame, child_key: str, intervals: DataFrame, parent_key: str,
                         out: str, seed: int, tag: str, groups: list[str], method: str = "md5") -> DataFrame:
    # The interval table (one row per parent and epoch) is read three times
    # below; it is computed once and stored.
    intervals = materialize(intervals)
    exploded, totals = _interval_buckets(intervals, groups)
    message = "children exist but there are no parents with positive weight"
    if groups:
        kids = children.join(totals.select(*groups, "_total", "_width"), groups, "left")
    else:
        t = totals.first()
        if t is None:
            raise ValueError("children exist but there are no parents with positive weight")
        kids = children.withColumn("_total", F.lit(t["_total"]).cast("bigint")).withColumn(
            "_width", F.lit(t["_width"]).cast("bigint"))
    r = F.floor(draws.uniform(seed, tag, child_key, method) * F.col("_total").cast("double")).cast("bigint")
    kids = kids.withColumn("_r", _raise_if(F.col("_total").isNull(), message, r))
    kids = kids.withColumn("_bucket", F.floor(F.col("_r") / F.col("_width")).cast("bigint")).drop("_total", "_width")
    parent_side = exploded.select(*groups, "_bucket", F.col(parent_key).alias("_pk"), "lo", "hi")
    joined = kids.join(parent_side, [*groups, "_bucket"], "inner").where(
        (F.col("_r") >= F.col("lo")) & (F.col("_r") < F.col("hi"))
    )
    return joined.drop("_r", "_bucket", "lo", "hi").withColumnRenamed("_pk", out)


def sample_fk_weighted(children: DataFrame, child_key: str, parents: DataFrame, parent_key: str,
                       seed: int, tag: str, out: str | None = None, sigma: float = 1.0,
                       weight_col: str | None = None, method: str = "md5") -> DataFrame:
    """Give each child a parent drawn in proportion to its weight.

    Weights are ``weight_col`` of ``parents`` when given (integers; zero is never
    drawn, all zero is an error), else lognormal with ``sigma``. Returns the
    children with column ``out`` (default: ``parent_key``).
    """
    out = out or parent_key
    _require_parents(children, parents, parent_key)
    if weight_col is None:
        slots, n = _parent_slots(parents, parent_key, seed, tag, out, method=method)
        kids = _with_lognormal_slot(children, child_key, n, sigma, seed, tag, method)
        return _join_on_slot(kids, F.col("_slot"), slots)
    weighted = parents.select(parent_key, F.col(weight_col).alias("weight")).where(F.col(parent_key).isNotNull())
    intervals = normalize_weights(weighted, parent_key, "weight")
    return _draw_from_intervals(children, child_key, intervals, parent_key, out, seed, f"{tag}.pick", [], method)


def sample_fk_by_epoch(children: DataFrame, child_key: str, epoch_col: str, parents: DataFrame,
                       parent_key: str, seed: int, tag: str, out: str | None = None,
                       sigma: float = 1.2, attrs: Sequence[str] = (), method: str = "md5") -> DataFrame:
    """Lognormally weighted parent per child, with the weights dealt anew in every epoch.

    ``attrs`` of the parent are carried along; a parent key with two different
    sets of them is an error, and so are 2,147,483,659 parents or more.
    """
    out = out or parent_key
    _require_parents(children, parents, parent_key)
    slots, n = _parent_slots(parents, parent_key, seed, tag, out, attrs, method)
    if n >= MULTIPLIERS[0]:
        raise ValueError(f"more than {MULTIPLIERS[0] - 1} parents")
    pick = draws.uniform_int(seed, f"{tag}.multiplier", epoch_col, 0, len(MULTIPLIERS), method)
    factor = F.element_at(F.array(*[F.lit(m) for m in MULTIPLIERS]), (pick + 1).cast("int"))
    shift = draws.uniform_int(seed, f"{tag}.shift", epoch_col, 0, max(1, n), method)
    kids = _with_lognormal_slot(children, child_key, n, sigma, seed, tag, method)
    return _join_on_slot(kids, F.pmod(F.col("_slot") * factor + shift, F.lit(max(1, n)).cast("bigint")), slots)


def sample_fk_uniform(children: DataFrame, child_key: str, parents: DataFrame, parent_key: str,
                      seed: int, tag: str, out: str | None = None, method: str = "md5") -> DataFrame:
    """Give each child a parent key drawn uniformly with replacement from the
    distinct non-null keys of ``parents`` (need not be dense)."""
    out = out or parent_key
    _require_parents(children, parents, parent_key)
    slots, n = _parent_slots(parents, parent_key, seed, tag, out, method=method)
    slot = F.floor(draws.uniform(seed, tag, child_key, method) * F.lit(float(n))).cast("bigint")
    return _join_on_slot(children, slot, slots)


def lookup_parent(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                  attrs: Sequence[str], rename: dict[str, str] | None = None, strict: bool = True) -> DataFrame:
    """Copy parent attributes onto each child row through a many-to-one key.

    One output row per child row. A parent key held by two rows fails the
    job; in strict mode a child whose key has no parent fails it too, in
    lenient mode it gets nulls.
    """
    rename = rename or {}
    attrs = list(attrs)
    _require_unique(parent, parent_key)
    parent_one = parent.where(F.col(parent_key).isNotNull()).select(
        F.col(parent_key).alias("_lk"), *[F.col(a).alias(f"_a_{a}") for a in attrs]
    )
    joined = child.join(parent_one, child[child_key] == parent_one["_lk"], "left")
    if strict:
        # A filter that never drops a row, so no projection can prune the check.
        joined = joined.where(_raise_if(F.col("_lk").isNull(), f"a child {child_key} has no parent", F.lit(True)))
    cols = [F.col(f"_a_{a}").alias(rename.get(a, a)) for a in attrs]
    return joined.select(*[child[c] for c in child.columns], *cols)
