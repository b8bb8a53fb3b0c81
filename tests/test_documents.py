"""Test document parsing, profiling and nesting. The malformed JSON samples are synthetic."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit

from tests.comparison import assert_same_rows
from tillsight.operators import extracts, nesting, quality
from tillsight.sources.documents import (
    ORDERS,
    current_documents,
    load_collection,
    parse_documents,
)

VALID_JSON_FIELDS = '"order_id": 7, "created_at": "2013-03-10 02:30:00"'


def get_parsed_values(make, texts, column: str) -> list:
    parsed_df = parse_documents(make.lines("doc", *texts), ORDERS)
    return [row[column] for row in parsed_df.orderBy("line_id").collect()]


def test_rejects_text_that_is_not_a_single_valid_json_object(make):
    valid_json = "{" + VALID_JSON_FIELDS + "}"
    suffixes = [
        "x",
        "}",
        "]",
        ",",
        valid_json,
        ", " + valid_json,
        ', "body": ' + valid_json,
        "}]",
        "]}",
        " // note",
    ]
    malformed_fields = [
        '"a": NaN',
        '"a": 01',
        "'a': 1",
        '"a": "\\q,"b": 1',
        '"_id": "\\q,"b": 1',
        '"a": "tab\there"',
        "",
    ]
    texts = [
        None,
        "",
        "null",
        "[]",
        "7",
        f"[{valid_json}]",
        valid_json[:-1],
        *(valid_json + suffix for suffix in suffixes),
    ]
    texts += [
        "{" + VALID_JSON_FIELDS + ", " + field + "}" for field in malformed_fields
    ]
    assert dict(
        zip(texts, get_parsed_values(make, texts, "reject_reason"))
    ) == dict.fromkeys(texts, "not_object")
    assert get_parsed_values(make, texts, "doc") == texts


def test_reject_reason_reports_first_invalid_required_field(make):
    created_at_field = '"created_at": "2013-01-01 00:00:00"'
    invalid_ids = (
        "null",
        '"pending"',
        "1.5",
        "true",
        "[7]",
        "9223372036854775808",
        '""',
    )
    invalid_timestamps = (
        "2013-02-29 10:00:00",
        "2013-01-01",
        "2013-01-01T10:00:00",
        "2013-1-1 10:00:00",
        "2013-01-01 24:00:00",
    )
    invalid_timestamps += (
        "2013-01-01 10:00:60",
        "2013-01-01 10:00:00.5",
        "2013-01-01 10:00:00\\n",
        "0000-01-01 00:00:00",
    )
    cases = {
        "{}": "bad_order_id",
        '{"ORDER_ID": 7, ' + created_at_field + "}": "bad_order_id",
    }
    cases |= {
        f'{{"order_id": {order_id}, {created_at_field}}}': "bad_order_id"
        for order_id in invalid_ids
    }
    cases |= {
        f'{{"order_id": 7, "created_at": "{timestamp}"}}': "bad_created_at"
        for timestamp in invalid_timestamps
    }
    cases |= {f'\n {{ {created_at_field}, "order_id": "-9223372036854775808" }} ': None}
    cases |= {
        "{"
        + VALID_JSON_FIELDS
        + ', "order_id": 8, "unparsed": 1, "x": {"a": 1, "a": 2}}': None
    }
    assert dict(zip(cases, get_parsed_values(make, cases, "reject_reason"))) == cases


def test_amounts_round_half_up_and_invalid_values_do_not_affect_other_fields(make):
    cases = {
        "52.5": "52.50",
        '"52.50"': "52.50",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1.00",
    }
    cases |= {
        "1e2": "100",
        '"n/a"': None,
        "true": None,
        "[1]": None,
        '{"a": 1}': None,
        "1e10": None,
        "null": None,
    }
    texts = [
        f'{{"price_usd": {raw_amount}, "user_id": "n/a", {VALID_JSON_FIELDS}}}'
        for raw_amount in cases
    ]
    assert get_parsed_values(make, texts, "price_usd") == [
        amount and Decimal(amount) for amount in cases.values()
    ]
    assert set(get_parsed_values(make, texts, "created_at")) == {
        datetime(2013, 3, 10, 2, 30)
    }


def test_deduplicates_by_latest_export_then_highest_line_id(make):
    versions = [("2015-01-02", 1), ("2015-01-02", 2), ("2015-01-01", 3)]
    lines = [
        (exported_at, f'{{{VALID_JSON_FIELDS}, "user_id": {user_id}}}')
        for exported_at, user_id in versions
    ] + [("2015-01-03", '{"order_id": 7}')]
    current_df = current_documents(make.lines("exported_at doc", *lines), ORDERS)
    assert_same_rows(current_df.select("user_id", "source_line_id"), [(2, 2)])


def test_json_lines_files_load_as_a_collection_that_operators_accept(spark, tmp_path):
    (tmp_path / "orders.json").write_text(
        f'{{"_id": "a1", {VALID_JSON_FIELDS}, "primary_product_id": 4, "price_usd": "9.5"}}\n{{"_id\n'
    )
    (tmp_path / "products.json").write_text(
        '{"product_id": 4, "product_name": "L\\u00e4mmchen"}\n'
    )
    orders = load_collection(spark, str(tmp_path / "orders.json"), "shop_orders")
    assert_same_rows(orders.select("reject_reason"), [(None,), ("not_object",)])
    assert_same_rows(
        extracts.order_price_and_cost(orders), [("a1", Decimal("9.5"), None)]
    )
    assert (
        load_collection(spark, str(tmp_path / "products.json"), "products")
        .first()
        .product_name
        == "Lämmchen"
    )


def test_profile_distinguishes_missing_from_null_and_does_not_coerce_strings(make):
    texts = [
        '{"a": 1, "a": 2}',
        '{"a": "1"}',
        '{"a": "{}", "A": {"x": 1, "x": 2}}',
        '{"a": null, "\\" b": []}',
    ]
    profile_df = quality.document_field_profile(
        notes=make.lines("doc", *texts, "{}", "{")
    )
    expected_a_rows = [
        ("a", "number", 1, 1),
        ("a", "string", 2, 1),
        ("a", "null", 1, 1),
    ]
    assert_same_rows(
        profile_df.drop("collection"),
        [*expected_a_rows, ("A", "object", 1, 4), ('" b', "array", 1, 4)],
    )


def test_product_orders_are_split_into_ordered_chunks(make):
    orders = make.orders("primary_product_id", 1, 1, 2, 1, None, 1, 99, 1)
    nested_df = nesting.products_with_orders(
        make.products("product_name", "a", "b", "c"), orders, ["order_id"], 2
    )
    assert_same_rows(
        nested_df.withColumn("related_orders", nested_df.related_orders.order_id),
        [
            (1, 0, "a", 5, [1, 2]),
            (1, 1, "a", 5, [4, 6]),
            (1, 2, "a", 5, [8]),
            (2, 0, "b", 1, [3]),
            (3, 0, "c", 0, []),
        ],
    )


def test_amount_object_with_duplicate_key_does_not_affect_other_fields(make):
    texts = [
        "{"
        + VALID_JSON_FIELDS
        + ', "price_usd": {"a": 1, "a": 2}, "cogs_usd": 1.00499999999999999999, "user_id": 3}'
    ]
    row = parse_documents(make.lines("doc", *texts), ORDERS).first()
    assert (row.reject_reason, row.price_usd, row.cogs_usd, row.user_id) == (
        None,
        None,
        Decimal("1.00"),
        3,
    )


def test_lookup_is_null_safe_and_supports_different_join_key_names(spark):
    parents_df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "a"), (4, "z")], "id int, mine string"
    )
    children_df = spark.createDataFrame(
        [(9, "a"), (8, "a"), (7, None), (6, "b")], "id int, theirs string"
    )
    nested_df = nesting.lookup(
        parents_df, children_df, "mine", "found", ["id"], "id", foreign="theirs"
    )
    assert_same_rows(
        nested_df.select("id", nested_df.found.id),
        [(1, [8, 9]), (2, [7]), (3, [8, 9]), (4, [])],
    )


def test_skewed_lookup_keeps_all_items_sorted_and_filters_orphans_before_aggregation(
    spark, make
):
    item_id = col("id") * 7919 % 90_000
    items = spark.range(90_000).select(
        item_id.alias("order_item_id"),
        lit([1, 404, 404])[item_id % 3].alias("order_id"),
    )
    orders = make.orders("user_id", 5, 6)
    nested_df = nesting.lookup(
        orders, items, "order_id", "lines", ["order_item_id"], "order_item_id"
    )
    item_ids_by_order = {
        row.order_id: [line.order_item_id for line in row.lines]
        for row in nested_df.collect()
    }
    assert item_ids_by_order == {1: list(range(0, 90_000, 3)), 2: []}
    plan = nested_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("collect_list(struct(position, position") < plan.index(
        "Join LeftSemi"
    )


def test_orders_nest_all_item_flags_or_only_primary_items(make):
    orders = make.orders("user_id", 5, None)
    items = make.items(
        "order_id product_id is_primary_item",
        (1, 3, 0),
        (1, 4, 1),
        (1, 4, None),
        (9, 1, 1),
    )
    assert_same_rows(
        nesting.orders_with_item_flags(orders, items),
        [(1, 5, [(0,), (1,), (None,)]), (2, None, [])],
    )
    assert_same_rows(
        nesting.orders_with_primary_items(orders, items),
        [(1, 5, [(2, 4, 1)]), (2, None, [])],
    )
