"""Tests that each deterministic job matches its equivalent SQL or brute-force reference implementation."""

import pytest

from tests.brute_force import MODELS
from tests.support.compare import assert_same_rows
from webcorpus.jobs import all_jobs, equivalent_sql

SQL_BY_JOB = {
    name: sql for name, job in all_jobs().items() if (sql := equivalent_sql(job))
}

pytestmark = pytest.mark.parametrize("data", ["sample", "odd", "empty"])


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_equivalent_sql(job_run, job, data):
    expected = job_run.tables.query(SQL_BY_JOB[job])
    assert job_run.columns == expected.column_names
    assert_same_rows(job_run.rows, expected.to_pylist())
    assert job_run.rows or data == "empty"


@pytest.mark.parametrize("job", MODELS)
def test_job_matches_brute_force(job_run, job, data):
    assert_same_rows(job_run.rows, MODELS[job](job_run.tables))
    assert job_run.rows or data == "empty"
