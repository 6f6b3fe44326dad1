"""Tests comparing each query with its reference SQL on typical data and on skewed edge cases."""

import importlib
import importlib.util
import re

import pytest

from callsheet.queries.listing import all_queries
from tests.support import to_multiset, physical_plan, recorded_writes, run_sql

QUERIES = all_queries()
# Cartesian products, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


def get_query_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), name.upper(), None)
    return None


QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]


def run_with_plan_checks(spark, name, data_dir):
    """Run a query and check its final and intermediate physical plans for unscalable operators."""
    with recorded_writes() as writes:
        result_df = QUERIES[name](spark, data_dir)
    for plan in (physical_plan(result_df), *(write.plan for write in writes)):
        assert not UNSCALABLE_OPERATORS.search(plan)
    return result_df


def assert_matches_sql(spark, name, data_dir):
    result_df = run_with_plan_checks(spark, name, data_dir)
    columns, expected = run_sql(get_query_sql(name), data_dir)
    assert result_df.columns == columns
    assert to_multiset(result_df) == expected
    return expected


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_typical_data(spark, small_dir, name):
    assert_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_hot_keys(spark, odd_dir, hot_keys, name):
    assert assert_matches_sql(
        spark, name, odd_dir
    ), "the odd tables should give this query some rows"
