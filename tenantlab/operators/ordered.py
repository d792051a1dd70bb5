"""Running aggregates in key order without a single-partition window.

A window ordered over a whole table runs in one task. Instead, rows are
range-partitioned by key, which Spark balances by sampling the keys, and stored
once with their partition number. Each partition gets a window of its own, and a
small table of partition totals supplies its offset.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlab.session import materialize

TARGET_BLOCK_ROWS = 200_000
# Small tables get several blocks for each core, too, down to this many rows.
LEAST_BLOCK_ROWS = 10_000

_BLK = "_blk"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_key_block(df: DataFrame, key: str, group_cols: Sequence[str] = (), out: str = _BLK,
                   target_block_rows: int = TARGET_BLOCK_ROWS) -> DataFrame:
    """Store ``df`` in ranges of (groups, key) with at most about ``target_block_rows``
    rows each, however the keys are spread; ``out`` numbers the ranges."""
    rows = df.count()
    for_cores = min(4 * df.sparkSession.sparkContext.defaultParallelism, rows // LEAST_BLOCK_ROWS)
    blocks = max(1, for_cores, math.ceil(rows / target_block_rows))
    ranged = df.repartitionByRange(blocks, *group_cols, key)
    return materialize(ranged.withColumn(out, F.spark_partition_id().cast("bigint")))


def ordered_prefix(df: DataFrame, key: str, value, out: str, how: str = "sum",
                   group_cols: Sequence[str] = (), inclusive: bool = False,
                   target_block_rows: int = TARGET_BLOCK_ROWS) -> DataFrame:
    """Add ``out`` = running ``how`` ("sum" or "max") of ``value`` over rows
    with a smaller ``key`` within ``group_cols`` (plus the row itself when
    ``inclusive``). Keys must be unique within a group. An empty prefix gives
    0 for "sum" and null for "max".
    """
    if how not in ("sum", "max"):
        raise ValueError(f"how must be 'sum' or 'max', got {how!r}")
    agg = F.sum if how == "sum" else F.max
    groups = list(group_cols)
    v = "_pv"
    blocked = with_key_block(df.withColumn(v, _col(value)), key, groups, target_block_rows=target_block_rows)
    end = Window.currentRow if inclusive else -1
    per_block = Window.partitionBy(*groups, _BLK)
    # One shuffle by (group, block) serves the in-block running value and the
    # block totals; only the small table of block totals is ordered per group.
    windowed = blocked.withColumn("_pin", agg(v).over(
        per_block.orderBy(key).rowsBetween(Window.unboundedPreceding, end)
    )).withColumn("_bt", agg(v).over(per_block))
    totals = windowed.select(*groups, _BLK, "_bt").dropDuplicates([*groups, _BLK])
    offsets = totals.select(
        *groups,
        _BLK,
        agg("_bt").over(
            Window.partitionBy(*groups).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_boff"),
    )
    joined = windowed.join(offsets, [*groups, _BLK], "left")
    if how == "sum":
        combined = F.coalesce(F.col("_boff"), F.lit(0)) + F.coalesce(F.col("_pin"), F.lit(0))
    else:
        combined = F.greatest(F.col("_boff"), F.col("_pin"))
    return joined.withColumn(out, combined).drop(_BLK, "_bt", "_boff", "_pin", v)


def dense_ordinal(df: DataFrame, key: str, out: str = "ordinal", group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct ``key`` values (per group) with their 0-based rank in ascending order."""
    # Counting, sampling and dealing out the keys each read them; they're found once.
    distinct = materialize(df.select(*group_cols, key).where(F.col(key).isNotNull()).distinct())
    return ordered_prefix(distinct, key, F.lit(1).cast("bigint"), out, "sum", group_cols)
