from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tillsight.sources.schemas import SCHEMAS, SchemaError
from tillsight.sources.tables import load_table


def test_narrower_types_are_widened_and_extra_columns_dropped(spark, tmp_path):
    ids = pa.array([1], pa.int32())
    columns = {
        "note": ["x"],
        "refund_amount_usd": [Decimal("2.5")],
        "order_id": ids,
        "order_item_id": ids,
    }
    pq.write_table(
        pa.table(columns | {"order_item_refund_id": ids}),
        tmp_path / "order_item_refunds.parquet",
    )
    refunds = load_table(spark, str(tmp_path), "order_item_refunds")
    assert refunds.schema == SCHEMAS["order_item_refunds"]
    assert_same_rows(refunds, [(1, 1, 1, Decimal("2.50"))])


def test_schema_error_lists_all_missing_and_incompatible_columns(spark, tmp_path):
    columns = {
        "order_item_refund_id": [1],
        "order_id": ["1"],
        "refund_amount_usd": [Decimal("2.505")],
    }
    pq.write_table(pa.table(columns), tmp_path / "order_item_refunds.parquet")
    with pytest.raises(
        SchemaError,
        match="refunds.order_item_id is missing.*order_id is string.*usd is decimal",
    ):
        load_table(spark, str(tmp_path), "order_item_refunds")
