"""Declared schemas of the shop's tables. The first column of each is its primary key."""

from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SESSION_ID = "website_session_id"
VIEW_ID = "website_pageview_id"
URL = "pageview_url"

_ID_TYPE = LongType()
_TIMESTAMP_TYPE = TimestampNTZType()
_STRING_TYPE = StringType()
_AMOUNT_TYPE = DecimalType(12, 2)
_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SHOP_TABLES = {
    "website_sessions": _build_schema(
        website_session_id=_ID_TYPE,
        created_at=_TIMESTAMP_TYPE,
        utm_source=_STRING_TYPE,
        utm_campaign=_STRING_TYPE,
        http_referer=_STRING_TYPE,
        device_type=_STRING_TYPE,
    ),
    "website_pageviews": _build_schema(
        website_pageview_id=_ID_TYPE,
        website_session_id=_ID_TYPE,
        created_at=_TIMESTAMP_TYPE,
        pageview_url=_STRING_TYPE,
    ),
    "shop_orders": _build_schema(
        order_id=_ID_TYPE,
        created_at=_TIMESTAMP_TYPE,
        website_session_id=_ID_TYPE,
        user_id=_ID_TYPE,
        primary_product_id=_ID_TYPE,
        items_purchased=LongType(),
        price_usd=_AMOUNT_TYPE,
        cogs_usd=_AMOUNT_TYPE,
    ),
    "order_items": _build_schema(
        order_item_id=_ID_TYPE,
        order_id=_ID_TYPE,
        product_id=_ID_TYPE,
        created_at=_TIMESTAMP_TYPE,
        is_primary_item=IntegerType(),
        price_usd=_AMOUNT_TYPE,
        cogs_usd=_AMOUNT_TYPE,
    ),
    "order_item_refunds": _build_schema(
        order_item_refund_id=_ID_TYPE,
        order_item_id=_ID_TYPE,
        order_id=_ID_TYPE,
        refund_amount_usd=_AMOUNT_TYPE,
    ),
    "products": _build_schema(product_id=_ID_TYPE, product_name=_STRING_TYPE),
}

_EXPORT_LINE_SCHEMA = _build_schema(
    line_id=_ID_TYPE, exported_at=_TIMESTAMP_TYPE, doc=_STRING_TYPE
)
SCHEMAS = SHOP_TABLES | {
    "order_documents": _EXPORT_LINE_SCHEMA,
    "session_documents": _EXPORT_LINE_SCHEMA,
    "product_pages": _build_schema(
        product_page_id=_ID_TYPE, product_id=_ID_TYPE, page_url=_STRING_TYPE
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether ``actual`` equals ``expected`` or can be safely widened to it."""
    if actual in _INTEGERS_BY_WIDTH and expected in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(expected)
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= expected.precision - expected.scale
        )
        return integer_digits_fit and actual.scale <= expected.scale
    return actual == expected


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` listing all missing or incompatible declared columns. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            errors.append(
                f"{table}.{field.name} is {actual_types[field.name].simpleString()}, "
                f"which does not fit {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
