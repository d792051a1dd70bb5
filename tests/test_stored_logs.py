"""Streams over a usage log stored as one file or as a folder of part files."""

import pytest

from tenantlab.plans import quality, staging
from tenantlab.sources.raw import SCHEMAS, RawTables


@pytest.fixture(scope="module")
def folder_root(spark, small_root, tmp_path_factory):
    """The small tables, each as a folder whose files don't follow the ids."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("usage_events", "app_users"):
        spark.read.parquet(f"{small_root}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_jobs_on_empty_tables(spark, empty_root):
    shares = quality.check_category_shares(RawTables(spark, empty_root)).collect()
    assert len(shares) == 43 and all(r.n == 0 and r.z is None for r in shares)
    assert staging.stage_events_job(spark, empty_root).count() == 0
