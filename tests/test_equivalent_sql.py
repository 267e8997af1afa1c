"""Check each named query that has equivalent SQL against DuckDB's result for that statement."""

import pytest

from skylag.catalog import discover_queries
from skylag.equivalent_sql import get_equivalent_sql
from tests.support import assert_matches_sql, connect_database

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_rows(spark, awkward_dir, name):
    assert_matches_sql(spark, QUERIES_WITH_SQL[name], awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    assert_matches_sql(spark, QUERIES_WITH_SQL[name], str(data_root / "sf0.001"))


@pytest.mark.parametrize(
    "name",
    [
        "east_coast_arrival_delay",
        "sfo_weekday_arrival_delay",
        "carrier_arrival_delay",
        "sfo_carrier_ranking",
        "carrier_city_pair_delay",
        "flights_by_date",
    ],
)
def test_sort_order_matches_sql(spark, awkward_dir, name):
    expected = (
        connect_database(awkward_dir)
        .sql(get_equivalent_sql(QUERIES_WITH_SQL[name]))
        .fetchall()
    )
    actual = QUERIES_WITH_SQL[name](spark, awkward_dir).collect()
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
