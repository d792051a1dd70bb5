"""Keyed-draw jobs equal their DuckDB restatement value for value."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from tenantlab.plans import generation as g

CASES = {
    "weighted_category": (g.weighted_category_job, g.WEIGHTED_CATEGORY_SQL),
    "random_timestamp": (g.random_timestamp_job, g.RANDOM_TIMESTAMP_SQL),
    "bernoulli_flag": (g.bernoulli_flag_job, g.BERNOULLI_FLAG_SQL),
    "inject_nulls": (g.inject_nulls_job, g.INJECT_NULLS_SQL),
    "inject_sentinel": (g.inject_sentinel_job, g.INJECT_SENTINEL_SQL),
    "assign_churn": (g.assign_churn_job, g.ASSIGN_CHURN_SQL),
    "uniform_int": (g.uniform_int_job, g.UNIFORM_INT_SQL),
    "format_iso": (g.format_iso_job, g.FORMAT_ISO_SQL),
    "parse_iso": (g.parse_iso_job, g.PARSE_ISO_SQL),
    "add_days": (g.add_days_job, g.ADD_DAYS_SQL),
    "assign_epoch": (g.assign_epoch_job, g.ASSIGN_EPOCH_SQL),
    "lookup_parent": (g.lookup_parent_job, g.LOOKUP_PARENT_SQL),
    "normalize_weights": (g.normalize_weights_job, g.NORMALIZE_WEIGHTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), sql, root)
