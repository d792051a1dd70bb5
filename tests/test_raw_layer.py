"""CSV and Parquet round trips, row counts observed while writing, and the audit."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tenantlab.sources import files, raw

# Made-up account rows for the test: quoting, blanks, NA, non-ASCII, nulls and a long name.
ODD_ACCOUNTS = [
    (1, 'Alder, Brook and Cole', "SaaS", "NA", "SMB", "2024-01-01T00:00:00Z"),
    (2, 'The "Quoted" Co.', None, "EMEA", "Mid-Market", "2024-02-29T12:00:00Z"),
    (3, "  Ærø & Łódź Ñandú œuvre  ", "Finance", "APAC", "Enterprise", "2025-12-30T23:59:59Z"),
    (4, "line\nbreak, inc", "Media", "LATAM", "SMB", None),
    (5, "X" * 5000, "Retail", "NA", "SMB", "2024-05-05T05:05:05Z"),
]


def _frame(spark):
    return spark.createDataFrame(ODD_ACCOUNTS, raw.ACCOUNTS)


def test_csv_round_trip_keeps_values_and_types(spark):
    path = tempfile.mkdtemp(prefix="tenantlab-csv-") + "/accounts"
    summary = files.write_csv(_frame(spark), path, "accounts").first()
    assert (summary.table_name, summary.row_count) == ("accounts", 5)
    files.write_csv(_frame(spark).limit(2), path, "accounts")
    files.write_csv(_frame(spark), path, "accounts")
    back = files.read_csv(spark, path, "accounts")
    assert back.schema == raw.ACCOUNTS
    assert sorted(tuple(r) for r in back.collect()) == sorted(ODD_ACCOUNTS)
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    assert '"The ""Quoted"" Co."' in text
    assert ',,EMEA,' in text


def test_csv_schema_mismatch_fails(spark):
    path = tempfile.mkdtemp(prefix="tenantlab-csv-") + "/bad"
    spark.createDataFrame([("x", "y")], "a string, b string").write.option("header", "true").csv(path)
    try:
        files.read_csv(spark, path, raw.ACCOUNTS).collect()
    except Exception:
        return
    raise AssertionError("a header that does not match the schema must fail the read")


def test_parquet_bounded_files_and_zstd(spark, small_root):
    events = raw.read_table(spark, small_root, "usage_events")
    path = tempfile.mkdtemp(prefix="tenantlab-pq-") + "/usage_events"
    summary = files.write_parquet(events, path, "usage_events", max_rows_per_file=1500).first()
    n = events.count()
    assert summary.row_count == n and summary.file_count >= -(-n // 1500)
    back = files.read_parquet(spark, path)
    assert back.schema == events.schema
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0
    for f in back.inputFiles():
        meta = pq.ParquetFile(f.replace("file://", "")).metadata
        assert meta.num_rows <= 1500
        assert meta.row_group(0).column(0).compression == "ZSTD"


def test_audit_reports_counts_and_stored_schema(spark, small_root):
    paths = {name: raw.table_path(small_root, name) for name in raw.TABLE_NAMES}
    audit = {r.table_name: r for r in files.audit_raw(spark, paths).collect()}
    assert audit["accounts"].schema_ddl == ("account_id BIGINT, account_name STRING, industry STRING, region STRING, "
                                            "tier STRING, created_at STRING")
    for name in raw.TABLE_NAMES:
        assert audit[name].row_count == spark.read.parquet(paths[name]).count()


def test_write_summary_counts_each_table(spark, small_root):
    tables = {name: raw.read_table(spark, small_root, name) for name in raw.TABLE_NAMES}
    out = tempfile.mkdtemp(prefix="tenantlab-sum-")
    summary = {r.table_name: r.row_count for r in files.write_summary(tables, out).collect()}
    assert summary == {name: df.count() for name, df in tables.items()}
    back = files.read_csv(spark, f"{out}/accounts", "accounts")
    assert back.where(F.col("region") == "NA").count() == tables["accounts"].where(F.col("region") == "NA").count()
