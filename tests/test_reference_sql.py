"""Every job with a reference SQL statement returns the same rows as that
statement run by DuckDB over the same Parquet files (sf0.01 and the table
copy with nulls, repeats and repeated keys)."""

from __future__ import annotations

import os

import pytest

from compare import duckdb_rows, same_rows
from starmart import jobs
from starmart.plans.reference import reference_names, reference_sql


@pytest.mark.parametrize("name", reference_names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    got = [tuple(r) for r in getattr(jobs, name)(spark, data_dir).collect()]
    want = duckdb_rows(data_dir, reference_sql(name))
    assert same_rows(got, want), f"{name} differs on {folder}: {len(got)} vs {len(want)} rows"
