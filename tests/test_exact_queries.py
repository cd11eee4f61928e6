"""Check that every query with an exact result matches its reference SQL."""

from importlib.resources import files

import pytest

from fleetbeat.queries import sql
from fleetbeat.queries.catalog import all_queries
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
SQL_NAME_BY_QUERY = {
    **{name: name for name in QUERIES if files(sql).joinpath(f"{name}.sql").is_file()},
    "stream_ping_landing": "decode_pings",
    "stream_latest_positions": "latest_positions",
    "stream_recent_alerts": "recent_alerts",
}


def check_query_matches_sql(spark, name: str, data_dir) -> int:
    expected = run_sql(sql.load_statement(SQL_NAME_BY_QUERY[name]), data_dir)
    assert_same_rows(QUERIES[name](spark, str(data_dir)), expected)
    return len(expected)


@pytest.mark.parametrize("name", SQL_NAME_BY_QUERY)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert check_query_matches_sql(spark, name, sample_dir) > 0


@pytest.mark.parametrize("name", SQL_NAME_BY_QUERY)
def test_query_matches_sql_on_edge_cases(spark, odd_dir, tiny_pieces, name):
    assert check_query_matches_sql(spark, name, odd_dir) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in SQL_NAME_BY_QUERY:
        check_query_matches_sql(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
