"""Every query has its declared column types, and the rows of its plain SQL on ordinary, awkward and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql
from tillsight.catalog import all_queries, get_reference_sql

TYPES_FILE = Path(__file__).with_name("result_types.txt")
QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
RESULT_TYPES = dict(
    map(str.strip, block.split(":", 1))
    for block in TYPES_FILE.read_text().split("\n\n")
)


def assert_declared_types(result, name: str) -> None:
    assert ", ".join(map(" ".join, result.dtypes)) == " ".join(
        RESULT_TYPES[name].split()
    )


@pytest.fixture(scope="module")
def sessions(spark, shops):
    """A session per folder, so that the folders can be worked on at once without sharing staged names."""
    return {data_dir: spark.newSession() for data_dir in shops.values()}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_its_sql(sessions, query):
    def check(data_dir: str) -> None:
        result = query(sessions[data_dir], data_dir)
        assert_declared_types(result, query.__name__)
        assert_matches_sql(result, query, data_dir)

    with ThreadPoolExecutor() as pool:
        list(pool.map(check, sessions))


@pytest.mark.parametrize("name", sorted(all_queries().keys() - QUERIES_WITH_SQL.keys()))
def test_a_query_without_sql_has_its_declared_types(spark, shops, name):
    assert_declared_types(all_queries()[name](spark, shops["empty"]), name)
