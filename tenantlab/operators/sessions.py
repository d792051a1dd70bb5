"""Gap-based sessions per key, without holding one key's history in one task.

A session starts at a key's first event and whenever the gap to the key's
previous event (in (time, tie) order) exceeds ``gap_seconds``. Events are
cut into (key, time bucket) groups, so even a key with a third of all events
is spread over many tasks; the only per-key step runs over that key's small
table of non-empty buckets. Where every key is small, the buckets can be left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_sessions(events: DataFrame, key: str, epoch_col: str, tie_col: str, gap_seconds: int = 1800,
                    bucket_seconds: int | None = 86400, out: str = "session_seq") -> DataFrame:
    """Add ``out``: the 1-based session number of each event within its key.

    ``epoch_col`` holds event times as epoch seconds (non-null), ``tie_col``
    orders events with equal times. Without ``bucket_seconds`` all events of a key
    go to one task, which is cheaper if no key has very many.
    """
    if bucket_seconds is None:
        in_order = Window.partitionBy(key).orderBy(epoch_col, tie_col)
        before = F.lag(epoch_col).over(in_order)
        starts = (before.isNull() | (F.col(epoch_col) - before > gap_seconds)).cast("int")
        return events.withColumn("_start", starts).withColumn(
            out, F.sum("_start").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
        ).drop("_start")
    b = "_sbucket"
    ev = events.withColumn(b, F.floor(F.col(epoch_col) / bucket_seconds).cast("bigint"))
    in_bucket = Window.partitionBy(key, b).orderBy(epoch_col, tie_col)
    # Starts found inside a bucket; a bucket's first event is settled per key below.
    prev_in = F.lag(epoch_col).over(in_bucket)
    ev = ev.withColumn("_start_in", (prev_in.isNotNull() & ((F.col(epoch_col) - prev_in) > gap_seconds)).cast("int"))
    ev = ev.withColumn("_run_in", F.sum("_start_in").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))

    # One row per non-empty bucket, grouped on the window's own partitioning (no new shuffle).
    buckets = ev.groupBy(key, b).agg(
        F.min(epoch_col).alias("_first"), F.max(epoch_col).alias("_last"), F.sum("_start_in").alias("_n_in")
    )
    per_key = Window.partitionBy(key).orderBy(b)
    prev_last = F.lag("_last").over(per_key)
    buckets = buckets.withColumn(
        "_first_start", (prev_last.isNull() | ((F.col("_first") - prev_last) > gap_seconds)).cast("int")
    )
    # Session number before the bucket = all starts of earlier buckets of the key.
    before = F.sum(F.col("_first_start") + F.col("_n_in")).over(
        per_key.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = buckets.select(key, b, (F.coalesce(before, F.lit(0)) + F.col("_first_start")).alias("_offset"))

    ev = ev.join(buckets, [key, b], "left")
    return ev.withColumn(out, (F.col("_offset") + F.col("_run_in")).cast("int")).drop(
        b, "_start_in", "_run_in", "_offset"
    )
