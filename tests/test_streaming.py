"""The streams, fed in several deliveries in no particular order, and stopped at awkward moments."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from tests.awkward_shop import generate_edge_case_shop
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import append_rows
from tests.tasks import (
    SINGLE_SHUFFLE_PARTITION_CONF,
    aggregates_before_shuffle,
    get_max_partition_rows,
)
from tillsight.functions.times import timestamp_literal
from tillsight.plans.lineage import materialize
from tillsight.sinks import stored
from tillsight.sinks.stored import StoredTable
from tillsight.sources import tables
from tillsight.sources.schemas import SESSION_ID, URL, VIEW_ID, SchemaError
from tillsight.streaming import pageviews, sales, sessions

# Each job with the tables that it streams and the number of tables that a batch writes.
STREAMS = [
    (pageviews.stream_pageview_ingest, ["website_pageviews"], 1),
    (pageviews.stream_hourly_page_traffic, ["website_pageviews"], 2),
    (pageviews.stream_session_funnel, ["website_pageviews"], 1),
    (pageviews.stream_visits, ["website_pageviews"], 2),
    (sessions.stream_session_conversions, ["website_sessions", "shop_orders"], 2),
    (sessions.stream_session_documents, ["session_documents"], 2),
    (sales.stream_product_revenue, ["order_items"], 1),
    (sales.stream_refund_watchlist, ["order_item_refunds"], 2),
]


@pytest.mark.parametrize(
    "job, streamed, writes", STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_stops_and_late_rows_lose_and_double_nothing(
    spark, tmp_path, power_cut, job, streamed, writes
):
    shop = generate_edge_case_shop(seed=3)
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for table in shop.keys() - streamed:
        append_rows(data_dir, table, shop[table])

    def run_on_third(part: int):
        for table in streamed:
            append_rows(data_dir, table, shop[table][part::3])
        return job(spark, data_dir, output_dir)

    assert_matches_sql(run_on_third(0), job, data_dir)
    with power_cut(commit=writes):
        run_on_third(1)
    with power_cut(commit=1, after=True):
        job(spark, data_dir, output_dir)
    assert_matches_sql(run_on_third(2), job, data_dir)
    assert_matches_sql(job(spark, data_dir, output_dir), job, data_dir)


def test_a_backlog_is_worked_off_in_batches_and_a_late_view_joins_two_visits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BYTES_PER_BATCH", 1)

    def visits_after(*deliveries: list[tuple[int, int]]):
        for views in deliveries:
            rows = [
                {
                    "website_pageview_id": id_,
                    "website_session_id": 1,
                    "created_at": at(minute),
                }
                for id_, minute in views
            ]
            append_rows(tmp_path / "in", "website_pageviews", rows)
        return pageviews.stream_visits(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    def at(minute: int) -> datetime:
        return datetime(2013, 5, 1, *divmod(minute, 60))

    assert_same_rows(
        visits_after([(1, 0)], [(2, 60), (1, 0)]),
        [(1, at(0), at(0), 1), (1, at(60), at(60), 1)],
    )
    assert len(list((tmp_path / "out" / "visits" / "versions").glob("*.json"))) == 2
    assert_same_rows(visits_after([(3, 30)]), [(1, at(0), at(60), 3)])


def test_large_deliveries_are_ingested_in_tasks_of_bounded_size(
    spark, tmp_path, configure, monkeypatch
):
    configure(
        SINGLE_SHUFFLE_PARTITION_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    batches = []

    def watch(unseen):
        computed = materialize(unseen)
        batches.append(
            (get_max_partition_rows(computed), aggregates_before_shuffle(unseen))
        )
        return computed

    monkeypatch.setattr(stored, "materialize", watch)
    fields = {
        SESSION_ID: col(VIEW_ID) % 9,
        "created_at": timestamp_literal("2013-03-10"),
        URL: lit("/home"),
    }
    for first, end in ((0, 700_000), (600_000, 1_400_000)):
        views = (
            spark.range(first, end, numPartitions=1).toDF(VIEW_ID).withColumns(fields)
        )
        views.write.parquet(
            str(tmp_path / "in" / "website_pageviews.parquet"), mode="append"
        )
        assert (
            pageviews.stream_pageview_ingest(
                spark, str(tmp_path / "in"), str(tmp_path / "out")
            ).count()
            == end
        )
    assert len(batches) == 2 and all(
        most < 550_000 and not whole_splits for most, whole_splits in batches
    )


def test_unreadable_session_documents_are_quarantined_once(spark, tmp_path):
    # The cut-off text is made up for the test.
    line = {"line_id": 4, "doc": '{"website_session_id": 1, "crea'}
    for _ in range(2):
        append_rows(tmp_path / "in", "session_documents", [line, line])
        assert sessions.stream_session_documents(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        ).isEmpty()
    quarantine = StoredTable(spark, str(tmp_path / "out" / "quarantine")).read()
    assert_same_rows(quarantine.drop("exported_at"), [(4, "not_object", line["doc"])])


def test_a_stream_on_which_nothing_has_arrived_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "website_pageviews.parquet").mkdir()
    result = pageviews.stream_hourly_page_traffic(spark, str(tmp_path))
    assert (
        result.columns == ["hour_start", "pageview_url", "pageviews", "sessions"]
        and result.isEmpty()
    )


def test_a_missing_or_unfit_table_is_an_error_and_not_an_empty_stream(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        pageviews.stream_pageview_ingest(spark, str(tmp_path))
    spark.range(1).write.parquet(str(tmp_path / "website_pageviews.parquet"))
    with pytest.raises(SchemaError, match="website_pageviews.created_at"):
        pageviews.stream_pageview_ingest(spark, str(tmp_path))
