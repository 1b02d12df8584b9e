"""Every job that has reference SQL returns what the SQL returns in DuckDB."""

import os

import pytest

from clvspark import jobs
from clvspark.sql import available, reference_sql
from tests.compare import compare, duckdb_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", [n for n in available() if hasattr(jobs, n)])
def test_job_matches_reference_sql(spark, data_dir, name):
    result = getattr(jobs, name)(spark, data_dir)
    rows = [tuple(r) for r in result.collect()]
    names, expected = duckdb_rows(reference_sql(name), data_dir)
    assert compare(result.columns, rows, names, expected) is None
