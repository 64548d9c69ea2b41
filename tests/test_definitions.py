"""Test that jobs match their SQL definitions on sample, edge-case and empty tables."""

import pytest

from staycast.cli import get_churn_jobs
from tests.support import SQL_DEFINITIONS, assert_same_rows, run_sql_definition

JOBS_WITH_SQL_DEFINITIONS = {
    name: job for name, job in get_churn_jobs().items() if name in SQL_DEFINITIONS
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
def test_matches_sql_on_sample_data(spark, tiny_dir, name):
    assert_same_rows(
        JOBS_WITH_SQL_DEFINITIONS[name](spark, tiny_dir),
        run_sql_definition(name, tiny_dir),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
def test_matches_sql_on_edge_cases_with_large_input_plans(
    spark, odd_dir, as_if_large, name
):
    expected = run_sql_definition(name, odd_dir)
    assert expected.num_rows
    assert_same_rows(JOBS_WITH_SQL_DEFINITIONS[name](spark, odd_dir), expected)


# register_champion raises when there are no results; the registry tests cover that case.
@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL_DEFINITIONS if name != "register_champion"]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        JOBS_WITH_SQL_DEFINITIONS[name](spark, empty_dir),
        run_sql_definition(name, empty_dir),
    )
