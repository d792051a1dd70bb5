"""Raw-layer jobs: write, read back and audit the stored raw tables.

Outputs go to a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``), one folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlab.session import new_work_dir
from tenantlab.sources import files
from tenantlab.sources.raw import TABLE_NAMES, RawTables, table_path


def write_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the accounts table as CSV and report what was written."""
    out = new_work_dir(spark, "write_csv")
    return files.write_csv(RawTables(spark, root).accounts, f"{out}/accounts", "accounts")


def read_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Write accounts and app_users as CSV, read both back with their declared
    schemas, and return the app_users rows read back."""
    raw = RawTables(spark, root)
    out = new_work_dir(spark, "read_csv")
    written = {}
    for name in ("accounts", "app_users"):
        written[name] = files.write_csv(raw[name], f"{out}/{name}", name).first()["row_count"]
    accounts_back = files.read_csv(spark, f"{out}/accounts", "accounts")
    back_count = accounts_back.count()
    if back_count != written["accounts"]:
        raise RuntimeError(f"accounts read back {back_count} rows, wrote {written['accounts']}")
    return files.read_csv(spark, f"{out}/app_users", "app_users")


def write_parquet_job(spark: SparkSession, root: str, max_rows_per_file: int = 250_000) -> DataFrame:
    """Write the usage log as zstd Parquet with bounded rows per file."""
    out = new_work_dir(spark, "write_parquet")
    return files.write_parquet(RawTables(spark, root).usage_events, f"{out}/usage_events", "usage_events",
                               max_rows_per_file)


def read_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the usage log as Parquet, then read the folder back."""
    out = new_work_dir(spark, "read_parquet")
    files.write_parquet(RawTables(spark, root).usage_events, f"{out}/usage_events", "usage_events")
    return files.read_parquet(spark, f"{out}/usage_events")


def write_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all five raw tables under one location and report their counts."""
    raw = RawTables(spark, root)
    out = new_work_dir(spark, "write_summary")
    return files.write_summary({name: raw[name] for name in TABLE_NAMES}, out)


def audit_raw_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count and stored schema of the five raw tables stored under ``root``."""
    return files.audit_raw(spark, {name: table_path(root, name) for name in TABLE_NAMES})


def audit_written(spark: SparkSession, location: str) -> DataFrame:
    """Audit tables written by ``write_summary``: CSV except the usage log."""
    paths = {name: f"{location.rstrip('/')}/{name}" for name in TABLE_NAMES}
    formats = {name: ("parquet" if name == "usage_events" else "csv") for name in TABLE_NAMES}
    return files.audit_raw(spark, paths, formats).orderBy(F.col("table_name"))
