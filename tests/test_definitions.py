"""Tests that every job with a SQL definition returns the same rows as that query."""

import pytest

from paysieve.catalog import discover_jobs
from paysieve.definitions import load_definition, has_definition
from tests.comparing import assert_same_rows, run_sql

JOBS_WITH_DEFINITIONS = {
    name: job for name, job in discover_jobs().items() if has_definition(name)
}


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(spark, export, name):
    assert_same_rows(
        JOBS_WITH_DEFINITIONS[name](spark, export),
        run_sql(load_definition(name), export),
    )


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_sql_definition_returns_rows_for_edge_case_export(awkward_export, name):
    assert run_sql(load_definition(name), awkward_export).num_rows > 0
