"""Controlled data defects and the churn rule, as keyed per-row draws.

No row is ever dropped: a draw only chooses which value a row carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlab.functions import draws, isotime


def inject_nulls(df: DataFrame, column: str, rate: float, seed: int, tag: str, key: str,
                 method: str = "md5") -> DataFrame:
    """Blank ``column`` in rows whose keyed draw falls below ``rate``.

    Other columns, the column's type and existing nulls are kept.
    """
    hit = draws.bernoulli(seed, tag, key, rate, method)
    return df.withColumn(column, F.when(~hit, F.col(column)))


def inject_sentinel(df: DataFrame, column: str, value, rate: float, seed: int, tag: str, key: str,
                    method: str = "md5") -> DataFrame:
    """Overwrite ``column`` with the invalid constant ``value`` in rows chosen
    by their keyed draw (whatever the old value, null included)."""
    hit = draws.bernoulli(seed, tag, key, rate, method)
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.when(hit, F.lit(value).cast(dtype)).otherwise(F.col(column)))


def assign_churn(df: DataFrame, key: str, start_col: str, seed: int, tag: str, rate: float = 0.30,
                 min_days: int = 30, max_days: int = 365, method: str = "md5") -> DataFrame:
    """One keyed draw decides churn; it sets ``end_at`` and ``status`` together.

    A churned row is 'canceled' and ends a uniform whole number of 24-hour
    days in [min_days, max_days) after its start, as UTC text (the end may lie
    past any window). Other rows are 'active' with null end. A null or
    malformed start gives a null end.
    """
    churned = draws.bernoulli(seed, f"{tag}.churn", key, rate, method)
    days = draws.uniform_int(seed, f"{tag}.days", key, min_days, max_days, method)
    start_epoch = isotime.iso_epoch(start_col)
    end_text = isotime.format_iso(isotime.add_days_epoch(start_epoch, days))
    # The churn draw is projected once and read by both columns.
    flagged = df.withColumn("_churned", churned)
    return flagged.withColumn("end_at", F.when(F.col("_churned"), end_text).cast("string")).withColumn(
        "status", F.when(F.col("_churned"), F.lit("canceled")).otherwise(F.lit("active"))
    ).drop("_churned")
