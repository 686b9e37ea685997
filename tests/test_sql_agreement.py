"""Each job with a SQL statement returns exactly the statement's rows (as a multiset)."""

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from dialtone.plans import jobs
from dialtone.sql_statements import all_sql

STATEMENTS = all_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_statement(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    got = spark_rows(getattr(jobs, name)(spark, base))
    want = duck_rows(duck(base), STATEMENTS[name])
    assert got == want, diff(got, want)
