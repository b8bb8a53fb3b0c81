"""Build nested documents by attaching an array of child rows to each parent row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    lit,
    min_by,
    shiftright,
    size,
    sort_array,
    struct,
)

from tillsight.functions.arithmetic import money_sum_or_zero, zero_if_null
from tillsight.functions.labels import first_match
from tillsight.plans.joins import join_summary
from tillsight.plans.lineage import materialize
from tillsight.plans.slices import with_exclusive_prefix_sum

# The join key is wrapped in a struct to make equality null-safe.
_JOIN_KEY = "matched_on"
_SLICE_BITS = 16


def _collect_sorted(values: Column, order_by: str) -> Column:
    """Aggregate ``values`` into an array sorted ascending by ``order_by``, which must be unique."""
    return sort_array(
        collect_list(struct(col(order_by).alias("position"), values.alias("value")))
    )["value"]


def _null_safe_join_key(key_col: str) -> Column:
    return struct(col(key_col).alias("key")).alias(_JOIN_KEY)


def _keyed_children(
    children: DataFrame, foreign: str, fields: Sequence[str], order_by: str
) -> DataFrame:
    return children.select(
        _null_safe_join_key(foreign),
        col(order_by).alias("position"),
        struct(*fields).alias("child"),
    )


def lookup(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str,
    output_col: str,
    fields: Sequence[str],
    order_by: str,
    foreign: str | None = None,
) -> DataFrame:
    """Add a non-null array ``output_col`` with the ``fields`` of each child whose ``foreign`` equals ``parent_key``.

    ``foreign`` defaults to ``parent_key``, the join is null-safe, and ``order_by`` is the child id column. Orphaned
    children are dropped before aggregation, and a large parent's children are sorted in slices by id range. They
    still end up in one row, so use this for parents that naturally form one document, such as an order. Otherwise
    use ``lookup_in_chunks``.
    """
    keyed_parents = parents.select("*", _null_safe_join_key(parent_key))
    nested = (
        _keyed_children(children, foreign or parent_key, fields, order_by)
        .join(keyed_parents, _JOIN_KEY, "left_semi")
        .withColumn("slice", shiftright("position", _SLICE_BITS))
        .repartition(_JOIN_KEY, "slice")
        .groupBy(_JOIN_KEY, "slice")
        .agg(_collect_sorted(col("child"), "position").alias("sorted"))
        .groupBy(_JOIN_KEY)
        .agg(flatten(_collect_sorted(col("sorted"), "slice")).alias(output_col))
    )
    return (
        keyed_parents.join(nested, _JOIN_KEY, "left")
        .drop(_JOIN_KEY)
        .withColumn(output_col, coalesce(output_col, array()))
    )


def lookup_in_chunks(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str,
    output_col: str,
    fields: Sequence[str],
    order_by: str,
    foreign: str | None = None,
    chunk_size: int = 1000,
) -> DataFrame:
    """Nest children like ``lookup``, but return one row per ``chunk`` of at most ``chunk_size`` children.

    Chunks are numbered in order from 0, and ``matches`` is the parent's total child count. A parent without
    children gets one chunk with an empty array.
    """
    keyed_children = _keyed_children(
        children, foreign or parent_key, fields, order_by
    ).withColumn("one", lit(1))
    chunks = materialize(
        with_exclusive_prefix_sum(
            keyed_children, _JOIN_KEY, "position", "one", "earlier"
        )
        .groupBy(
            _JOIN_KEY, floor(col("earlier") / chunk_size).cast("int").alias("chunk")
        )
        .agg(_collect_sorted(col("child"), "position").alias(output_col))
    )
    match_counts = chunks.groupBy(_JOIN_KEY).agg(
        F.sum(size(output_col)).alias("matches")
    )
    parents_with_counts = parents.select("*", _null_safe_join_key(parent_key)).join(
        match_counts, _JOIN_KEY, "left"
    )
    matched_chunks = join_summary(chunks, parents_with_counts, _JOIN_KEY)
    return matched_chunks.unionByName(
        parents_with_counts.filter(col("matches").isNull()), allowMissingColumns=True
    ).select(
        *parents.columns,
        zero_if_null("chunk").alias("chunk"),
        zero_if_null("matches").alias("matches"),
        coalesce(output_col, array()).alias(output_col),
    )


def _orders_with_items(
    orders: DataFrame, items: DataFrame, fields: Sequence[str]
) -> DataFrame:
    nested = lookup(
        orders, items, "order_id", "primary_product", fields, "order_item_id"
    )
    return nested.select(col("order_id").alias("_id"), "user_id", "primary_product")


def orders_with_item_flags(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each order with the ``is_primary_item`` flags of all its items."""
    return _orders_with_items(orders, items, ["is_primary_item"])


def orders_with_primary_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each order with the item and product ids of its primary items."""
    primary_items = items.filter(col("is_primary_item") == 1)
    return _orders_with_items(
        orders, primary_items, ["order_item_id", "product_id", "is_primary_item"]
    )


def primary_item_per_order(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each order's first primary item, its product, and whether that matches ``primary_product_id``."""
    primary_summary = (
        items.filter(col("is_primary_item") == 1)
        .groupBy("order_id")
        .agg(
            count("*").alias("primary_items"),
            F.min("order_item_id").alias("order_item_id"),
            min_by("product_id", "order_item_id").alias("product_id"),
        )
    )
    primary_count = zero_if_null("primary_items")
    product_matches = col("product_id").eqNullSafe(col("primary_product_id"))
    status = first_match(
        {
            "none": primary_count == 0,
            "several": primary_count > 1,
            "agrees": product_matches,
        },
        "differs",
    )
    return orders.join(
        primary_summary.join(products, "product_id", "left"), "order_id", "left"
    ).select(
        *(
            "order_id",
            "user_id",
            "primary_product_id",
            primary_count.alias("primary_items"),
        ),
        *("order_item_id", "product_id", "product_name", status.alias("status")),
    )


def nested_orders(
    orders: DataFrame, items: DataFrame, refunds: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one document per order, nesting its line items with their product names and refunds."""
    refund_fields = ["order_item_refund_id", "refund_amount_usd"]
    line_fields = [
        "order_item_id",
        "product_id",
        "is_primary_item",
        "price_usd",
        "product_name",
        "refunds",
    ]
    lines = lookup(
        items,
        refunds,
        "order_item_id",
        "refunds",
        refund_fields,
        "order_item_refund_id",
    )
    enriched_lines = materialize(lines.join(products, "product_id", "left"))
    order_headers = orders.select("order_id", "created_at", "user_id", "price_usd")
    return lookup(
        order_headers,
        enriched_lines,
        "order_id",
        "order_lines",
        line_fields,
        "order_item_id",
    )


def _with_related_orders(
    products: DataFrame, orders: DataFrame, fields: Sequence[str], chunk_size: int
) -> DataFrame:
    output_col = "related_orders"
    join_key = "product_id"
    nested = lookup_in_chunks(
        products,
        orders,
        join_key,
        output_col,
        fields,
        "order_id",
        "primary_product_id",
        chunk_size,
    )
    return nested.select(
        join_key,
        "chunk",
        *products.drop(join_key).columns,
        col("matches").alias("order_count"),
        output_col,
    )


def products_with_orders(
    products: DataFrame,
    orders: DataFrame,
    fields: Sequence[str] | None = None,
    chunk_size: int = 1000,
) -> DataFrame:
    """Return each product with the orders in which it is primary. High-volume products span multiple chunks."""
    return _with_related_orders(products, orders, fields or orders.columns, chunk_size)


def uncatalogued_sales(
    items: DataFrame, products: DataFrame, orders: DataFrame, chunk_size: int = 1000
) -> DataFrame:
    """Return sales per uncatalogued product id, including null, with the orders that list it as primary."""
    product_sales = items.groupBy("product_id").agg(
        count("*").alias("items_sold"), money_sum_or_zero("price_usd").alias("revenue")
    )
    unmatched_orders = materialize(
        orders.join(
            products, col("primary_product_id") == col("product_id"), "left_anti"
        )
    )
    fields = ["order_id", "created_at", "user_id", "price_usd"]
    return _with_related_orders(
        product_sales.join(products, "product_id", "left_anti"),
        unmatched_orders,
        fields,
        chunk_size,
    )
