"""Raw-layer writers and readers (CSV and Parquet) and the stored-table audit.

Row counts of a write are observed while the write runs (``Observation``),
never by a second pass over the data. Readers always use the declared or the
stored schema; CSV types are never inferred, so ids stay BIGINT and the
region ``NA`` stays a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantlab.sources.raw import SCHEMAS

# CSV dialect of the raw layer: header line, comma separator, RFC 4180 quoting
# (fields with a comma, quote or line break are quoted, inner quotes doubled),
# null as an empty unquoted field, blanks kept as they are, UTF-8.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

SUMMARY_SCHEMA = "table_name string, path string, row_count bigint"


def _observed_write(df: DataFrame, name: str, write) -> int:
    obs = Observation(f"rows_{name}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get["rows"])


# A CSV file with line breaks in its fields can't be split, so files stay small enough for one task.
MAX_CSV_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, table_name: str = "table") -> DataFrame:
    """Write ``df`` as a CSV folder (replacing earlier output) and return one
    row (table_name, path, row_count) counted during the write."""
    rows = _observed_write(df, table_name, lambda d: d.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=MAX_CSV_ROWS).csv(path))
    return df.sparkSession.createDataFrame([(table_name, path, rows)], SUMMARY_SCHEMA)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV folder with a declared schema; a row that does not fit fails the read."""
    if isinstance(schema, str):
        schema = SCHEMAS[schema]
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, table_name: str = "table", max_rows_per_file: int = 250_000,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as zstd Parquet with at most ``max_rows_per_file`` rows per
    file, replacing earlier output. Returns (table_name, path, row_count,
    file_count)."""
    if max_rows_per_file <= 0:
        raise ValueError("max_rows_per_file must be positive")

    def write(d: DataFrame) -> None:
        w = d.write.mode("overwrite").option("compression", "zstd").option("maxRecordsPerFile", max_rows_per_file)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)

    rows = _observed_write(df, table_name, write)
    spark = df.sparkSession
    files = len(spark.read.parquet(path).inputFiles()) if rows else 0
    return spark.createDataFrame([(table_name, path, rows, files)], SUMMARY_SCHEMA + ", file_count bigint")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Parquet table with its stored schema."""
    return spark.read.parquet(path)


def write_summary(tables: dict[str, DataFrame], location: str, parquet_tables: tuple[str, ...] = ("usage_events",),
                  max_rows_per_file: int = 250_000) -> DataFrame:
    """Write each table to ``location/<name>`` (Parquet for ``parquet_tables``,
    CSV otherwise) and return (table_name, path, row_count) per table, counted
    during the write. A failed write raises and reports nothing."""
    rows = []
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        path = f"{location.rstrip('/')}/{name}"
        if name in parquet_tables:
            result = write_parquet(df, path, name, max_rows_per_file)
        else:
            result = write_csv(df, path, name)
        rows.append(result.select("table_name", "path", "row_count").first())
    return spark.createDataFrame([tuple(r) for r in rows], SUMMARY_SCHEMA)


def schema_ddl(schema: T.StructType) -> str:
    """Columns as ``name TYPE`` joined by ', ' with upper-case Spark SQL type names."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def audit_raw(spark: SparkSession, paths: dict[str, str], formats: dict[str, str] | None = None) -> DataFrame:
    """Row count and stored schema of each stored table.

    Parquet tables are read with their stored (footer) schema; CSV tables with
    their declared raw schema. All counts run in one job.
    """
    formats = formats or {}
    parts = []
    for name, path in paths.items():
        fmt = formats.get(name, "parquet")
        df = read_parquet(spark, path) if fmt == "parquet" else read_csv(spark, path, SCHEMAS[name])
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(schema_ddl(df.schema)).alias("schema_ddl"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
