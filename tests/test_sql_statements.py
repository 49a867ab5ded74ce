"""Check that queries with exact results match their reference SQL and that query plans are scalable."""

import pytest

from tenantry.catalog import QUERIES
from tenantry.definitions import has_sql, load_sql
from tests.comparing import assert_matches_sql
from tests.plan_checks import assert_scalable_plan, run_with_plans

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_warehouse(spark, samples, name):
    assert_matches_sql(
        QUERIES[name](spark, f"{samples}/sf0.01"), load_sql(name), f"{samples}/sf0.01"
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_sql(QUERIES[name](spark, empty), load_sql(name), empty)


@pytest.mark.parametrize("name", QUERIES)
def test_has_scalable_plans_and_matches_sql_on_edge_cases(as_if_large, messy, name):
    result, plans = run_with_plans(QUERIES[name], as_if_large, messy)
    for plan in plans:
        assert_scalable_plan(plan)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, load_sql(name), messy)
