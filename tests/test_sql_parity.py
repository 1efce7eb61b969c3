"""Every job that has a SQL statement beside its plan must return the same rows."""

import os

import pytest

from ludoteca import jobs
from ludoteca.plans import sql_statements
from tests.compare import diff, duckdb_rows, spark_rows

STATEMENTS = sql_statements()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job = getattr(jobs, name)
    got = spark_rows(job(spark, root))
    want = duckdb_rows(STATEMENTS[name], root)
    problem = diff(got, want)
    assert problem is None, f"{name}: {problem}"
