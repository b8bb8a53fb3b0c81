"""Helpers for building small test tables."""

import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillsight.sources.schemas import SCHEMAS

_COLUMN_DEFAULTS = {
    "created_at": "2012-07-01 12:00:00",
    "exported_at": "2015-01-01 02:00:00",
}


def _coerce_value(value, arrow_type):
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    return (
        Decimal(value)
        if value is not None and pa.types.is_decimal(arrow_type)
        else value
    )


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build a shop table from partial rows, defaulting to sequential IDs from 1, fixed timestamps and nulls."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    assert all(set(row) <= set(schema.names) for row in rows)
    rows_with_defaults = [
        _COLUMN_DEFAULTS | {schema.names[0]: row_id} | row
        for row_id, row in enumerate(rows, 1)
    ]
    columns = {
        field.name: [
            _coerce_value(row.get(field.name), field.type) for row in rows_with_defaults
        ]
        for field in schema
    }
    return pa.table(columns, schema)


def append_rows(data_dir, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table under ``data_dir`` as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


class TableFactory:
    """Build shop DataFrames from space-separated column names and row tuples."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def _table(self, table_name: str, columns: str, rows) -> DataFrame:
        records = [
            dict(
                zip(
                    columns.split(),
                    row if isinstance(row, tuple) else (row,),
                    strict=True,
                )
            )
            for row in rows
        ]
        return self._spark.createDataFrame(
            build_arrow_table(table_name, records), SCHEMAS[table_name]
        )

    def sessions(self, columns: str = "", *rows) -> DataFrame:
        return self._table("website_sessions", columns, rows)

    def paid_sessions(self, *session_ids: int) -> DataFrame:
        """Build paid search sessions that started during the landing page test."""
        rows = ((session_id, "gsearch", "nonbrand") for session_id in session_ids)
        return self.sessions("website_session_id utm_source utm_campaign", *rows)

    def views(self, columns: str = "", *rows) -> DataFrame:
        return self._table("website_pageviews", columns, rows)

    def journeys(self, *urls_per_session: list) -> DataFrame:
        """Build pageviews from one ordered URL list per session, with session IDs starting at 1."""
        rows = (
            (session_id, url)
            for session_id, urls in enumerate(urls_per_session, 1)
            for url in urls
        )
        return self.views("website_session_id pageview_url", *rows)

    def orders(self, columns: str = "", *rows) -> DataFrame:
        return self._table("shop_orders", columns, rows)

    def items(self, columns: str = "", *rows) -> DataFrame:
        return self._table("order_items", columns, rows)

    def refunds(self, columns: str = "", *rows) -> DataFrame:
        return self._table("order_item_refunds", columns, rows)

    def products(self, columns: str = "", *rows) -> DataFrame:
        return self._table("products", columns, rows)

    def lines(self, columns: str = "", *rows) -> DataFrame:
        return self._table("order_documents", columns, rows)
