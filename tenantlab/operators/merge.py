"""Keyed merges into Parquet tables: insert-only appends and dimension upserts.

Both are idempotent: re-applying a batch or a snapshot changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.session import spread, store


# Error conditions that mean "no table stored here yet": a missing folder, or
# an empty one (a write that has not committed any file).
_ABSENT = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in _ABSENT:
            return None
        raise


def insert_new_rows(spark: SparkSession, target: str, batch: DataFrame, key: str,
                    partition_cols: Sequence[str] = ()) -> None:
    """Append the rows of ``batch`` whose ``key`` is not in the target yet.

    Repeated keys inside the batch are written once; all rows of a key belong to
    one partition. Of the target only the range of keys and partitions between the
    batch's smallest and largest is read: partitions are pruned by folder, keys by
    Parquet statistics.
    """
    on = [*partition_cols, key]
    existing = try_read(spark, target)
    if existing is not None:
        keys = batch.select(*on)
        bounds = keys.agg(*[f(c) for c in on for f in (F.min, F.max)]).first()
        for i, column in enumerate(on):
            low, high = bounds[2 * i : 2 * i + 2]
            if low is not None:
                existing = existing.where(F.col(column).between(F.lit(low), F.lit(high)) | F.col(column).isNull())
        both = keys.withColumn("_old", F.lit(False)).union(existing.select(*on, F.lit(True)))
        # Whole rows move only for new keys, which a repeated batch has none of.
        new = store(spread(both, *on).groupBy(*on).agg(F.max("_old").alias("_old")).where("NOT _old").drop("_old"))
        same = reduce(and_, [batch[c].eqNullSafe(new[c]) for c in on])
        batch = batch.join(new, same, "left_semi")
    # Copies of a key share its range, so the shuffle that orders the files also brings them together.
    fresh = batch.repartitionByRange(*on).dropDuplicates(on)
    writer = fresh.write.mode("append").option("compression", "zstd")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(target)


def _latest_version(spark: SparkSession, root: str) -> int | None:
    log = try_read(spark, f"{root}/_versions")
    if log is None:
        return None
    return log.agg(F.max("version")).first()[0]


def read_dimension(spark: SparkSession, root: str) -> DataFrame | None:
    """Current version of a dimension kept by ``upsert_dimension``."""
    version = _latest_version(spark, root)
    return None if version is None else spark.read.parquet(f"{root}/v{version:08d}")


def write_version(spark: SparkSession, root: str, table: DataFrame) -> DataFrame:
    """Write ``table`` as the next version of the dimension at ``root`` and record it."""
    version = _latest_version(spark, root)
    nxt = 0 if version is None else version + 1
    table.write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/v{nxt:08d}")
    spark.createDataFrame([(nxt,)], "version int").write.mode("append").parquet(f"{root}/_versions")
    return spark.read.parquet(f"{root}/v{nxt:08d}")


def upsert_dimension(spark: SparkSession, root: str, snapshot: DataFrame, key: str) -> DataFrame:
    """Merge ``snapshot`` into the dimension at ``root``.

    New keys are inserted; a present key whose attributes differ (null-safe)
    is overwritten and flagged ``updated``; other rows are kept as they are,
    with ``updated`` false. Nothing is deleted. Each application writes a new
    version folder and then records it in a small version log, so readers
    never see a half-written version and the previous one stays intact.
    """
    attrs = [c for c in snapshot.columns if c != key]
    source = snapshot.dropDuplicates([key])
    version = _latest_version(spark, root)
    current = None if version is None else spark.read.parquet(f"{root}/v{version:08d}")
    if current is None:
        merged = source.withColumn("updated", F.lit(False))
    else:
        old = current.select(key, *[F.col(a).alias(f"_old_{a}") for a in attrs])
        j = source.withColumn("_in_src", F.lit(True)).join(old.withColumn("_in_old", F.lit(True)), key, "full_outer")
        same = F.lit(True)
        for a in attrs:
            same = same & F.col(a).eqNullSafe(F.col(f"_old_{a}"))
        in_src = F.coalesce(F.col("_in_src"), F.lit(False))
        in_old = F.coalesce(F.col("_in_old"), F.lit(False))
        merged = j.select(
            key,
            *[F.when(in_src, F.col(a)).otherwise(F.col(f"_old_{a}")).alias(a) for a in attrs],
            (in_src & in_old & ~same).alias("updated"),
        )
    return write_version(spark, root, merged)
