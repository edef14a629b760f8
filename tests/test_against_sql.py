"""Every job that has a SQL statement of its result returns exactly those rows (as a multiset), on the
regular sample and on the odd sample (NULL ids, repeated rows, repeated keys)."""

import os

import pytest

from compare import diff, duck_over, rows_of_duck, rows_of_spark
from planwise.operators import sql
from planwise.plans import jobs

SAMPLES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks(data_root):
    return {s: duck_over(os.path.join(data_root, s)) for s in SAMPLES}


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sql.available())
def test_job_matches_sql(spark, data_root, ducks, sample, name):
    source = os.path.join(data_root, sample)
    df = getattr(jobs, name)(spark, source)
    problem = diff(rows_of_spark(df), rows_of_duck(ducks[sample], sql.statement(name), df.dtypes))
    assert not problem, problem
