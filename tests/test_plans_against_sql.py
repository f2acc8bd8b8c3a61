"""Compare every plan that has an exact expected result with its reference SQL query."""

import pytest

from tests.compare import assert_matches_sql
from tickloom.plans import all_plans
from tickloom.plans.sql import expected_sql, plans_with_sql


@pytest.mark.parametrize("name", plans_with_sql())
def test_plan_matches_reference_sql(spark, market, name):
    assert_matches_sql(all_plans()[name](spark, market), market, expected_sql(name))


def test_comparison_detects_incorrect_tiebreaker(spark, odd_market):
    incorrect_sql = expected_sql("minute_bars").replace(
        "time_ms, price) AS close", "time_ms, -price) AS close"
    )
    with pytest.raises(AssertionError, match="wanted"):
        assert_matches_sql(
            all_plans()["minute_bars"](spark, odd_market), odd_market, incorrect_sql
        )
