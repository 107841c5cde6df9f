"""Test that every query with reference SQL returns the same rows as that SQL does in DuckDB."""

import inspect

from deedflow.queries import all_queries
from tests.support import assert_same_rows, connect_duckdb, parametrize_query_results


def sql_beside(query):
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


@parametrize_query_results(*filter(sql_beside, all_queries().values()))
def test_query_matches_reference_sql(query, tables, data_dir, result):
    assert result.num_rows or tables == "empty"
    assert_same_rows(result, connect_duckdb(data_dir).sql(sql_beside(query)))
