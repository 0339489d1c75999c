"""Every job that has a SQL statement gives the same rows as DuckDB running it.

The statements are written independently of the Spark plans (correlated
subqueries and list membership instead of exploded equi-joins, row_number
instead of partial aggregates), so agreement checks the plans, not a copy.
"""

from __future__ import annotations

import pytest

from conftest import assert_same, duck_rows, duck_views, spark_rows, tables_dir
from crewflow.plans import job_sql, sql_job_names
from crewflow.plans.registry import JOBS

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql_job_names())
def test_job_matches_sql(spark, name, folder):
    job = JOBS[name]
    result = job(spark, tables_dir(folder))
    con = duck_views(tables_dir(folder))
    expected = duck_rows(con, job_sql(name), result.columns)
    assert_same(spark_rows(result), expected)
