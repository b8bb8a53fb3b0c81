"""Data quality checks on report inputs: integrity constraints, store reconciliation and schema drift."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tillsight.functions.arithmetic import zero_if_null
from tillsight.functions.json_text import explode_top_level_fields
from tillsight.operators.sessions import duplicate_views
from tillsight.plans.joins import materialize_ids, join_summary
from tillsight.plans.lineage import materialize
from tillsight.plans.shares import deduplicate, aggregate_by_key
from tillsight.sources.documents import ORDERS, current_documents
from tillsight.sources.schemas import SESSION_ID, VIEW_ID

INTEGRITY_CHECKS = (
    "repeated_pageview",
    "pageview_unknown_session",
    "session_without_pageview",
    "session_many_orders",
    "order_unknown_session",
    "order_not_one_primary",
    "order_total_mismatch",
    "item_unknown_order",
    "item_unknown_product",
    "item_many_refunds",
    "refund_unknown_item",
    "refund_wrong_order",
)


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose conditions are true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _run_checks(
    rows: DataFrame, id_col: str, violations: Column | None = None, **checks: Column
) -> DataFrame:
    """Return one finding per row and failed check. A check fails when its condition is true."""
    return rows.select(
        explode(_matching_condition_names(checks)).alias("check_name"),
        col(id_col).alias("offending_id"),
        (lit(1) if violations is None else violations)
        .cast("bigint")
        .alias("violations"),
    )


def _find_orphans(
    check_name: str, rows: DataFrame, id_col: str, parents: DataFrame, join_key: str
) -> DataFrame:
    """Return a finding for each row whose join key is null or missing from ``parents``."""
    return _run_checks(
        rows.join(parents.select(join_key), join_key, "left_anti"),
        id_col,
        **{check_name: lit(True)}
    )


def _row_counts_per_session(**tables: DataFrame) -> DataFrame:
    """Count the rows per session id in each named table."""
    tagged_ids = (
        table.select(SESSION_ID, lit(index).alias("table"))
        for index, table in enumerate(tables.values())
    )
    counts = (
        count_if(col("table") == index).alias(name) for index, name in enumerate(tables)
    )
    return aggregate_by_key(reduce(DataFrame.union, tagged_ids), [SESSION_ID], *counts)


def integrity_findings(
    sessions: DataFrame,
    views: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    refunds: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Run ``INTEGRITY_CHECKS`` and return one row per check and failing id.

    ``violations`` is 1, except for a duplicate pageview, where it is the number of extra rows.
    """
    has_multiple_refunds = col("count") > 1
    web_orders = orders.filter(col(SESSION_ID).isNotNull())
    order_item_totals = items.groupBy("order_id").agg(
        count_if(col("is_primary_item") == 1).alias("primary_items"),
        F.sum("price_usd").alias("items_total"),
    )
    item_order_ids = items.select(
        "order_item_id", col("order_id").alias("item_order_id")
    )
    # Compare session ids alone, then join back only the few unmatched ones, to avoid sort-merge joining large tables.
    session_exists = col("sessions") > 0
    has_views = col("views") > 0
    has_multiple_orders = col("orders") > 1
    session_row_counts = _row_counts_per_session(
        sessions=sessions, views=views, orders=web_orders
    )
    invalid_sessions = materialize(
        session_row_counts.filter(~session_exists | ~has_views | has_multiple_orders)
    )
    unknown_session_ids = materialize_ids(
        invalid_sessions.filter(~session_exists), SESSION_ID
    )
    orphan_views = deduplicate(
        views.join(unknown_session_ids, SESSION_ID).select(VIEW_ID)
    )
    findings = [
        _run_checks(
            duplicate_views(views), VIEW_ID, col("surplus"), repeated_pageview=lit(True)
        ),
        _run_checks(orphan_views, VIEW_ID, pageview_unknown_session=lit(True)),
        _run_checks(
            invalid_sessions,
            SESSION_ID,
            session_without_pageview=session_exists & ~has_views,
            session_many_orders=has_multiple_orders,
        ),
        _run_checks(
            web_orders.join(unknown_session_ids, SESSION_ID),
            "order_id",
            order_unknown_session=lit(True),
        ),
        _run_checks(
            orders.join(order_item_totals, "order_id", "left"),
            "order_id",
            order_not_one_primary=zero_if_null("primary_items") != 1,
            order_total_mismatch=zero_if_null("price_usd")
            != zero_if_null("items_total"),
        ),
        _find_orphans("item_unknown_order", items, "order_item_id", orders, "order_id"),
        _find_orphans(
            "item_unknown_product", items, "order_item_id", products, "product_id"
        ),
        _run_checks(
            refunds.groupBy("order_item_id").count(),
            "order_item_id",
            item_many_refunds=has_multiple_refunds,
        ),
        _run_checks(
            refunds.join(item_order_ids, "order_item_id", "left"),
            "order_item_refund_id",
            refund_unknown_item=col("item_order_id").isNull(),
            refund_wrong_order=col("item_order_id") != col("order_id"),
        ),
    ]
    return reduce(DataFrame.unionByName, findings)


def violations_per_check(findings: DataFrame) -> DataFrame:
    """Return the violation count for each of ``INTEGRITY_CHECKS``, with 0 for checks that pass."""
    zero_counts = findings.sparkSession.range(1).select(
        explode(lit(list(INTEGRITY_CHECKS))).alias("check_name"),
        lit(0).alias("violations"),
    )
    violation_counts = findings.select("check_name", "violations").union(zero_counts)
    return violation_counts.groupBy("check_name").agg(
        F.sum("violations").alias("violations")
    )


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find orders that match a lower-id order on every other column and therefore double-count its revenue.

    Orders with neither a user id nor a session id are excluded, as different anonymous customers may place
    identical orders.
    """
    identifiable_orders = orders.filter(
        col("user_id").isNotNull() | col(SESSION_ID).isNotNull()
    )
    order_contents = identifiable_orders.select(
        "order_id", struct(*orders.drop("order_id").columns).alias("content")
    )
    duplicate_groups = (
        order_contents.groupBy("content")
        .agg(F.min("order_id").alias("duplicate_of"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_summary(order_contents, duplicate_groups, "content")
        .filter(col("order_id") != col("duplicate_of"))
        .select("order_id", "duplicate_of", "content.created_at", "content.price_usd")
    )


def order_store_reconciliation(
    orders: DataFrame, order_documents: DataFrame
) -> DataFrame:
    """Find orders that exist in only one of the two stores, or whose latest document differs from the table row."""
    compare_cols = sorted(name for name in ORDERS.columns if name != ORDERS.key)
    table_orders = orders.select("order_id", struct(*compare_cols).alias("row"))
    document_orders = current_documents(order_documents, ORDERS).select(
        "order_id", struct(*compare_cols).alias("document")
    )
    row, document = col("row"), col("document")
    status = (
        when(document.isNull(), "only_table")
        .when(row.isNull(), "only_documents")
        .otherwise("different")
    )
    differing_fields = _matching_condition_names(
        {name: ~row[name].eqNullSafe(document[name]) for name in compare_cols}
    )
    return (
        table_orders.join(document_orders, "order_id", "full")
        .filter(~row.eqNullSafe(document))
        .select(
            "order_id",
            status.alias("status"),
            when(status == "different", differing_fields)
            .otherwise(array())
            .alias("differing_fields"),
        )
    )


def document_field_profile(**collections: DataFrame) -> DataFrame:
    """Profile the top-level fields and JSON types in the export lines of each named collection.

    An explicit null counts as a separate type; ``missing`` counts the well-formed lines that lack the field.
    """
    tagged_lines = (
        lines.select(lit(name).alias("collection"), "line_id", "doc")
        for name, lines in collections.items()
    )
    counts = materialize(
        explode_top_level_fields(
            reduce(DataFrame.unionByName, tagged_lines).distinct(), "doc"
        )
        .groupBy("collection", "field_name", "json_type")
        .agg(count("*").alias("documents"))
    )
    is_total = col("field_name").isNull()
    # Safe to broadcast: one row per collection.
    totals = broadcast(
        counts.filter(is_total).select("collection", col("documents").alias("lines"))
    )
    documents_with_field = F.sum("documents").over(
        Window.partitionBy("collection", "field_name")
    )
    return (
        counts.filter(~is_total)
        .join(totals, "collection")
        .select(*counts.columns, (col("lines") - documents_with_field).alias("missing"))
    )
