"""Every job with reference SQL returns exactly the rows DuckDB computes from the raw tables."""

import inspect
import os

import pytest

from helpers import canonical, duckdb_rows
from larder.plans import jobs, reference_sql

JOBS_WITH_SQL = sorted(name[:-4].lower() for name in dir(reference_sql)
                       if name.endswith("_SQL") and hasattr(jobs, name[:-4].lower()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    job = getattr(jobs, name)
    dated = {p: "2025-07-01" for p in ("as_of", "last") if p in inspect.signature(job).parameters}
    df = job(spark, data_dir, **dated)
    columns, expected = duckdb_rows(data_dir, getattr(reference_sql, name.upper() + "_SQL"))
    assert df.columns == columns
    assert canonical(df.collect()) == canonical(expected)
