"""Tests for batch job output, failure recovery, idempotency and incremental processing."""

import json
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    make_dt_interval,
    when,
)

from tests.awkward_shop import generate_edge_case_shop
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.tables import append_rows
from tests.tasks import SINGLE_SHUFFLE_PARTITION_CONF, work_done
from tillsight import cli
from tillsight.catalog import all_queries, get_reference_sql
from tillsight.functions.times import timestamp_literal
from tillsight.jobs import layout, load, publish
from tillsight.jobs.document_suite import run_document_suite
from tillsight.jobs.monthly_trend import monthly_trend_table, refresh_monthly_trend
from tillsight.jobs.order_upsert import upsert_order_documents
from tillsight.jobs.price_history import product_price_history
from tillsight.jobs.report_suite import run_report_suite
from tillsight.operators import queries
from tillsight.operators.sessions import session_events
from tillsight.sinks.mirror import CollectionMirror
from tillsight.sinks.stored import Batch, StoredTable
from tillsight.sources.documents import ORDERS
from tillsight.sources.schemas import SESSION_ID, SHOP_TABLES, SchemaError
from tillsight.sources.tables import Shop, load_table


def read_stored_table(spark, path: Path):
    return StoredTable(spark, str(path)).read()


def count_commits(path: Path) -> int:
    return len(list(path.glob("**/versions/*.json")))


def expected_quarantine(data_dir: str) -> list:
    statement = f"""
        SELECT DISTINCT line_id, exported_at, reject_reason, doc
        FROM ({get_reference_sql(load.load_order_documents)}) JOIN order_documents USING (line_id)
        WHERE reject_reason IS NOT NULL
    """
    return run_sql(data_dir, statement).fetchall()


PAID_SEARCH_UTM = {"utm_source": "gsearch", "utm_campaign": "nonbrand"}
BILLING_AND_LANDING_VIEWS = [
    {SESSION_ID: 1, "pageview_url": url, "created_at": "2012-11-01"}
    for url in ("/billing", "/lander-1")
]


@pytest.mark.parametrize(
    "table, rows, reports, passes",
    [
        (
            "website_sessions",
            [{}],
            [queries.channel_conversion, queries.session_order_trend],
            1,
        ),
        ("website_sessions", [PAID_SEARCH_UTM], [queries.funnel_counts_and_rates], 1),
        (
            "shop_orders",
            [{SESSION_ID: 1}],
            [queries.page_clickthrough, queries.session_order_trend],
            1,
        ),
        (
            "website_pageviews",
            BILLING_AND_LANDING_VIEWS,
            [queries.billing_test_value, queries.lander_test_value],
            2,
        ),
    ],
)
def test_report_suite_does_not_rescan_tables_for_shared_steps(
    spark, tmp_path, table, rows, reports, passes
):
    base_rows = {
        "website_sessions": [PAID_SEARCH_UTM],
        "website_pageviews": [{SESSION_ID: 1, "pageview_url": "/products"}],
    }
    for name, table_rows in (
        dict.fromkeys(SHOP_TABLES, []) | base_rows | {table: rows * 1000}
    ).items():
        append_rows(tmp_path / "in", name, table_rows)
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with work_done(spark) as metrics:
        run_report_suite(spark, str(tmp_path / "in"), str(tmp_path / "out"), reports)
    assert metrics["rows_read"] // (len(rows) * 1000) == passes
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


def test_report_suite_recomputes_report_when_input_changes(spark, tmp_path):
    for table in SHOP_TABLES:
        append_rows(tmp_path / "in", table, [])
    args = (
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        [queries.session_order_trend],
    )
    assert_same_rows(run_report_suite(*args), [("session_order_trend", 0)])
    append_rows(tmp_path / "in", "website_sessions", [{}])
    assert_same_rows(run_report_suite(*args), [("session_order_trend", 1)])


@pytest.mark.parametrize("job", [run_report_suite, load.load_shop_tables])
def test_job_writes_nothing_if_any_table_fails_schema_validation(spark, tmp_path, job):
    for table in SHOP_TABLES.keys() - {"products"}:
        append_rows(tmp_path / "in", table, [])
    spark.range(1).toDF("product_id").write.parquet(
        str(tmp_path / "in" / "products.parquet")
    )
    with pytest.raises(SchemaError, match="products.product_name"):
        job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job",
    [
        load.load_shop_tables,
        load.load_order_documents,
        layout.cluster_by_session,
        layout.cluster_pageviews_by_time,
        publish.session_facts,
        publish.shop_integrity_audit,
        publish.export_nested_orders,
    ],
)
def test_rerun_overwrites_previous_output(spark, shops, data_root, tmp_path, job):
    job(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert_matches_sql(
        job(spark, shops["awkward"], str(tmp_path)), job, shops["awkward"]
    )


def test_rejected_lines_are_quarantined_with_raw_text(spark, shops, tmp_path):
    load.load_order_documents(spark, shops["awkward"], str(tmp_path))
    assert_same_rows(
        read_stored_table(spark, tmp_path / "quarantine"),
        expected_quarantine(shops["awkward"]),
    )


def test_integrity_audit_stores_offending_ids(spark, shops, tmp_path):
    publish.shop_integrity_audit(spark, shops["awkward"], str(tmp_path))
    offending_ids = (
        read_stored_table(spark, tmp_path)
        .filter(col("check_name") == "item_unknown_order")
        .select("offending_id")
    )
    statement = (
        "SELECT order_item_id FROM order_items ANTI JOIN shop_orders USING (order_id)"
    )
    assert_same_rows(offending_ids, run_sql(shops["awkward"], statement).fetchall())


def test_export_writes_one_plain_json_line_per_order(spark, shops, tmp_path):
    exported = publish.export_nested_orders(spark, shops["awkward"], str(tmp_path))
    [export_dir] = StoredTable(spark, str(tmp_path)).folders()
    texts = [
        file.read_text(encoding="utf-8") for file in Path(export_dir).glob("*.json")
    ]
    documents = [json.loads(line) for text in texts for line in text.splitlines()]
    assert len(documents) == Shop(spark, shops["awkward"]).orders.count()
    assert all(list(document) == exported.columns for document in documents)


def test_bucketed_tables_preserve_rows_and_join_without_shuffle(
    spark, shops, tmp_path, configure
):
    shop = Shop(spark, shops["awkward"])
    existing_tables = {table.name for table in spark.catalog.listTables()}
    configure(
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    layout.cluster_by_key(
        {"views": shop.views, "orders": shop.orders},
        SESSION_ID,
        str(tmp_path),
        buckets=4,
    )
    # Drop the new catalog entries to simulate reading the tables from another Spark session.
    for name in {table.name for table in spark.catalog.listTables()} - existing_tables:
        spark.sql(f"DROP TABLE {name}")
    views, orders = layout.read_clustered_tables(spark, str(tmp_path)).values()
    assert_same_rows(views.rows, shop.views)
    assert_same_rows(orders.rows, shop.orders)
    assert views.overflow.select(SESSION_ID).distinct().count() == 1
    assert views.overflow.select(input_file_name()).distinct().count() == 4

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = (
        views.bucketed.join(orders.bucketed, SESSION_ID)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_files_clustered_by_time_do_not_overlap(spark, shops, tmp_path):
    views = Shop(spark, shops["awkward"]).views
    clustered = layout.cluster_by_range(views, "created_at", str(tmp_path), files=6)
    file_stats = clustered.groupBy("_metadata.file_name").agg(
        F.min("created_at"), F.max("created_at")
    )
    ranges = sorted(row[1:] for row in file_stats.collect())
    assert len(ranges) == 6 and all(
        prev[1] < curr[0] for prev, curr in pairwise(ranges)
    )
    assert_same_rows(clustered, views)


def test_cluster_by_range_keeps_skewed_timestamp_in_one_file(spark, tmp_path):
    seconds = when(col("id") % 3 == 0, 9000).otherwise(col("id"))
    timestamp = timestamp_literal("2013-03-10") + make_dt_interval(secs=seconds)
    df = spark.range(0, 1_200_000, numPartitions=8).select(timestamp.alias("at"))
    by_file = layout.cluster_by_range(df, "at", str(tmp_path), files=12).groupBy(
        "_metadata.file_name"
    )
    file_stats = by_file.agg(F.min("at"), F.max("at"), count("*"), count_distinct("at"))
    ranges = sorted(row[1:] for row in file_stats.collect())
    assert len(ranges) == 12 and all(
        prev[1] < curr[0] for prev, curr in pairwise(ranges)
    )
    assert (
        sum(stats[2] for stats in ranges) == 1_200_000
        and max(stats[3] for stats in ranges) < 150_000
    )


def test_cluster_by_range_bounds_partition_size_for_large_input(
    spark, tmp_path, configure
):
    configure(SINGLE_SHUFFLE_PARTITION_CONF)
    timestamp = timestamp_literal("2013-03-10") + make_dt_interval(
        secs=col("id") % 1_500_000
    )
    df = spark.range(0, 1_600_000, numPartitions=1).select(timestamp.alias("at"))
    by_file = layout.cluster_by_range(df, "at", str(tmp_path)).groupBy(
        "_metadata.file_name"
    )
    ranges = sorted(
        row[1:] for row in by_file.agg(F.min("at"), F.max("at"), count("*")).collect()
    )
    assert (
        sum(stats[2] for stats in ranges) == 1_600_000
        and max(stats[2] for stats in ranges) < 700_000
    )
    assert all(prev[1] < curr[0] for prev, curr in pairwise(ranges))


def test_reclustering_drops_old_catalog_tables_but_keeps_their_files(spark, tmp_path):
    original_files = layout.cluster_by_key(
        {"ids": spark.range(9)}, "id", str(tmp_path), buckets=2
    )["ids"].bucketed.inputFiles()
    table_count = spark.sql("SHOW TABLES").count()
    layout.cluster_by_key({"ids": spark.range(5)}, "id", str(tmp_path), buckets=2)
    assert (
        spark.sql("SHOW TABLES").count() == table_count
        and spark.read.parquet(*original_files).count() == 9
    )


def corrupt_parquet_files(directory: Path) -> None:
    """Corrupt the data pages of each Parquet file so that reading rows fails, leaving the footer intact."""
    for file in directory.glob("*.parquet"):
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
        )


def test_monthly_trend_reads_only_unprocessed_files(spark, tmp_path):
    args = (spark, str(tmp_path / "in"), str(tmp_path / "out"))
    append_rows(tmp_path / "in", "website_sessions", [{}] * 30)
    append_rows(tmp_path / "in", "shop_orders", [{SESSION_ID: 31, "price_usd": 5}])
    assert_same_rows(refresh_monthly_trend(*args), [(2012, 7, 30, 0, None)])
    assert count_commits(tmp_path / "out" / "months") == 3
    for table in ("website_sessions", "shop_orders"):
        corrupt_parquet_files(tmp_path / "in" / f"{table}.parquet")
    append_rows(tmp_path / "in", "website_sessions", [{SESSION_ID: 31}])
    assert_same_rows(refresh_monthly_trend(*args), [(2012, 7, 31, 1, 5)])


def test_monthly_trend_initial_load_scans_input_and_log_once_each(spark, tmp_path):
    append_rows(tmp_path / "in", "website_sessions", [{}] * 3000)
    orders = [
        {SESSION_ID: 1, "price_usd": 5},
        {SESSION_ID: 3000},
        {SESSION_ID: None, "price_usd": 7},
    ]
    for _ in range(2):
        append_rows(tmp_path / "in", "shop_orders", orders)
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with work_done(spark) as metrics:
        trend = refresh_monthly_trend(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert_same_rows(trend, [(2012, 7, 3000, 2, 5)])
    assert metrics["rows_read"] // 3000 == 2
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


def test_upsert_reads_only_new_exports_and_rewrites_only_files_with_updated_rows(
    spark, tmp_path
):
    def export_and_upsert(line_id: int, exported_at: str, order_id: int):
        doc = json.dumps({"order_id": order_id, "created_at": "2013-01-01 00:00:00"})
        append_rows(
            tmp_path / "in",
            "order_documents",
            [{"line_id": line_id, "exported_at": exported_at, "doc": doc}],
        )
        orders = upsert_order_documents(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        corrupt_parquet_files(tmp_path / "in" / "order_documents.parquet")
        return orders

    append_rows(tmp_path / "in", "shop_orders", [{}] * 40_000)
    files = set(export_and_upsert(1, "2015-01-05", 7).inputFiles())
    assert set(export_and_upsert(2, "2015-01-01", 7).inputFiles()) == files
    orders = export_and_upsert(3, "2015-01-06", 30_000)
    assert (
        len(files) > 5
        and len(files - set(orders.inputFiles())) == 1
        and orders.count() == 40_000
    )
    assert_same_rows(
        orders.select("order_id", "source_line_id").dropna(), [(7, 1), (30_000, 3)]
    )


@pytest.mark.parametrize(
    "job, commit, total",
    [
        (upsert_order_documents, 5, 5),
        (refresh_monthly_trend, 3, 6),
        (refresh_monthly_trend, 4, 6),
    ],
)
def test_job_resumes_after_mid_batch_failure(
    spark, shops, tmp_path, power_cut, job, commit, total
):
    with power_cut(commit):
        job(spark, shops["awkward"], str(tmp_path))
    assert_matches_sql(
        job(spark, shops["awkward"], str(tmp_path)), job, shops["awkward"]
    )
    assert count_commits(tmp_path) == total


def test_mirror_handles_out_of_order_and_replayed_exports(spark, shops, tmp_path):
    shop = Shop(spark, shops["awkward"])
    mirror = CollectionMirror(spark, str(tmp_path), ORDERS)
    mirror.start_from(shop.orders)
    mirror.apply(shop.order_documents.filter(F.day("exported_at") > 4), Batch("newer"))
    for name in ("older", "older", "older again"):
        mirror.apply(
            shop.order_documents.filter(F.day("exported_at") <= 5), Batch(name)
        )
    assert_matches_sql(
        mirror.table.read().drop("_id", "source_exported_at"),
        upsert_order_documents,
        shops["awkward"],
    )
    assert_same_rows(mirror.quarantine.read(), expected_quarantine(shops["awkward"]))


def test_monthly_trend_defers_unmatched_orders_and_applies_late_arriving_rows(
    spark, make, tmp_path
):
    trend = monthly_trend_table(spark, str(tmp_path))
    sessions = make.sessions("created_at", "2013-01-05", "2013-02-05")
    orders = make.orders(
        "website_session_id price_usd", (1, 10), (1, 5), (None, 7), (9, 7)
    )
    january, february = (sessions.filter(col(SESSION_ID) == id_) for id_ in (1, 2))
    trend.apply(
        session_events(february, orders.filter(col("order_id") == 1)), Batch("feed", 0)
    )
    assert_same_rows(trend.table.read(), [(2013, 2, 1, 0, None)])
    [february_file] = trend.table.read().inputFiles()
    trend.apply(session_events(january, make.orders()), Batch("feed", 1))
    assert_same_rows(trend.table.read(), [(2013, 1, 1, 1, 10), (2013, 2, 1, 0, None)])
    for batch_id in (2, 2, 3):
        trend.apply(session_events(sessions, orders), Batch("feed", batch_id))
    assert_same_rows(trend.table.read(), [(2013, 1, 1, 2, 15), (2013, 2, 1, 0, None)])
    assert february_file in trend.table.read().inputFiles()


def test_monthly_trend_includes_rows_appended_between_runs_and_after_failure(
    spark, tmp_path, power_cut
):
    shop = generate_edge_case_shop(seed=2)
    data_dir = str(tmp_path / "in")

    def append_and_refresh(chunk_index: int):
        for table in ("website_sessions", "shop_orders"):
            append_rows(data_dir, table, shop[table][chunk_index::3])
        return refresh_monthly_trend(spark, data_dir, str(tmp_path / "out"), batches=1)

    assert_matches_sql(append_and_refresh(0), refresh_monthly_trend, data_dir)
    with power_cut(commit=2):
        append_and_refresh(1)
    assert_matches_sql(append_and_refresh(2), refresh_monthly_trend, data_dir)


def test_cli_list_run_and_show_commands(spark, shops, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert (
        cli.main(
            ["run", "distinct_utm_sources", shops["sample"], str(tmp_path / "sources")]
        )
        == 0
    )
    assert cli.main(["show", str(tmp_path / "sources")]) == 0
    assert capsys.readouterr().out.count("newsletter") == 2
    assert (
        cli.main(
            ["run", "load_shop_tables", shops["awkward"], str(tmp_path / "tables")]
        )
        == 0
    )
    assert_same_rows(
        read_stored_table(spark, tmp_path / "tables" / "order_items"),
        load_table(spark, shops["awkward"], "order_items"),
    )
    assert cli.main(["show", str(tmp_path / "nowhere")]) == 1
    assert "no finished table" in capsys.readouterr().err
    assert cli.main(["run", "distinct_utm_sources", str(tmp_path / "nowhere")]) == 1
    assert "website_sessions.parquet" in capsys.readouterr().err


def test_late_arriving_items_split_and_merge_price_periods_after_failure(
    spark, tmp_path, power_cut
):
    def append_and_refresh(*sales: tuple[int, int]):
        defaults = {"product_id": 1, "cogs_usd": 1}
        items = [
            defaults | {"created_at": f"2013-01-0{day}", "price_usd": price}
            for day, price in sales
        ]
        append_rows(tmp_path / "in", "order_items", items)
        history = product_price_history(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return history.select(
            F.day("valid_from"), F.day("valid_to"), "price_usd", "items_sold"
        )

    with power_cut(commit=4):
        append_and_refresh((1, 10), (5, 10), (5, 9))
    assert_same_rows(
        append_and_refresh((3, 12)), [(1, 3, 10, 1), (3, 5, 12, 1), (5, None, 10, 2)]
    )
    assert_same_rows(append_and_refresh((3, 10), (3, 10)), [(1, None, 10, 6)])


def test_document_suite_resumes_and_reports_on_rebuilt_collections(
    spark, shops, tmp_path, power_cut
):
    output_dir = tmp_path / "out"
    rebuilt_dir = tmp_path / "rebuilt"
    with power_cut(commit=9):
        run_document_suite(spark, shops["awkward"], str(output_dir))
    row_counts = dict(
        run_document_suite(spark, shops["awkward"], str(output_dir)).collect()
    )
    assert (len(row_counts), count_commits(output_dir)) == (12, 4 + 12)
    assert_same_rows(
        read_stored_table(spark, output_dir / "order_documents/quarantine"),
        expected_quarantine(shops["awkward"]),
    )

    statements = {
        "shop_orders": f"FROM ({get_reference_sql(upsert_order_documents)}) WHERE source_line_id IS NOT NULL",
        "website_sessions": get_reference_sql(
            all_queries()["stream_session_documents"]
        ),
        "order_items": "FROM order_items",
        "products": "FROM products",
    }
    rebuilt_dir.mkdir()
    for table, statement in statements.items():
        columns = ", ".join(SHOP_TABLES[table].names)
        run_sql(
            shops["awkward"],
            f"COPY (SELECT {columns} FROM ({statement})) TO '{rebuilt_dir}/{table}.parquet'",
        )
    for name, row_count in row_counts.items():
        assert_matches_sql(
            read_stored_table(spark, output_dir / name),
            all_queries()[name],
            str(rebuilt_dir),
        )
        assert row_count == read_stored_table(spark, output_dir / name).count()
