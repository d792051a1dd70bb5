"""Session helpers: shared work folders and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster session for these jobs should carry. Adaptive execution
# re-plans joins from runtime sizes (a join side becomes a broadcast only when
# its measured size is under the threshold) and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or result tables put them under this folder,
    which a cluster places on shared storage. It is never replaced by a
    machine-local folder here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "before running jobs that write tables"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tenantlab/{purpose}/{uuid.uuid4().hex}"


ROWS_PER_TASK = 500_000
# Spark writes a shuffle for up to this many tasks straight to files (the default of
# spark.shuffle.sort.bypassMergeThreshold). For more it first holds the rows of each
# input split in memory, which are gigabytes when a log compresses well.
UNSORTED_TASKS = 200
# Tasks grow to this many times ROWS_PER_TASK before there are more than UNSORTED_TASKS.
MOST_GROWTH = 16


def tasks_for(df: DataFrame) -> int:
    """The number of tasks to shuffle ``df`` into, of about ROWS_PER_TASK rows each.

    Spark sizes tasks by compressed bytes, or deals all rows to a fixed number of them.
    Narrow rows compress so well that grouping or sorting millions of them in one task
    takes gigabytes of memory.
    """
    tasks = df.count() // ROWS_PER_TASK + 1
    if tasks > UNSORTED_TASKS:
        tasks = max(UNSORTED_TASKS, tasks // MOST_GROWTH)
    return max(df.sparkSession.sparkContext.defaultParallelism, tasks)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle ``df`` by ``keys`` into as many tasks as its rows need."""
    return df.repartition(tasks_for(df), *keys)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as compressed Parquet (to a new work folder by default) and return it as stored.

    For intermediate tables as large as the log: they take a fraction of the space
    of ``materialize``, and later joins are planned by their real size.
    """
    path = path or new_work_dir(df.sparkSession, "stored")
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to reliable checkpoint storage and cut its lineage.

    Used for intermediate tables that later steps read several times (the
    interval table of a weighted sampler, the parents of generated tables),
    so their plans run once and a lost executor re-reads the stored copy
    instead of recomputing the whole chain. Files go under the session's
    ``spark.checkpoint.dir``.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/tenantlab/checkpoints")
    return df.checkpoint(eager=True)
