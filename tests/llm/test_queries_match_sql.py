import duckdb
import pytest

from tests.comparison import assert_same_rows
from tillsight.catalog import get_reference_sql
from tillsight.llm import queries


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.repeated_passages, queries.near_duplicates],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(get_reference_sql(query))
    result_df = query(spark, sample_dir)
    expected_types = [
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())
