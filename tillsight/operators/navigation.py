"""Clickstream navigation analysis. Pageviews are ordered by id, and those with a null URL are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    length,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    substr,
    substring_index,
    trim,
    try_url_decode,
    when,
)

from tillsight.definitions import SEARCH_PREFIX
from tillsight.functions.arithmetic import ratio
from tillsight.operators.sessions import with_orders
from tillsight.plans.joins import HotKeys, materialize_ids, join_summary
from tillsight.plans.lineage import materialize
from tillsight.plans.slices import with_lead
from tillsight.sources.schemas import SESSION_ID, URL, VIEW_ID

PATH_SEPARATOR = " > "


def views_with_url(views: DataFrame) -> DataFrame:
    """Return the session id, view id and URL of pageviews with a non-null URL."""
    return views.filter(col(URL).isNotNull()).select(SESSION_ID, VIEW_ID, URL)


def pageview_transitions(views: DataFrame) -> DataFrame:
    """Return each distinct view's session id, ``from_url`` and ``to_url`` (null for a session's last view)."""
    with_next_url = with_lead(views_with_url(views), SESSION_ID, VIEW_ID, URL, "to_url")
    return with_next_url.select(SESSION_ID, col(URL).alias("from_url"), "to_url")


def page_transitions(views: DataFrame) -> DataFrame:
    """Return each transition's counts and share of its source page's total. A null ``to_url`` marks an exit."""
    transitions = materialize(
        pageview_transitions(views)
        .groupBy("from_url", "to_url")
        .agg(count("*").alias("moves"), count_distinct(SESSION_ID).alias("sessions"))
    )
    # Join the totals instead of using a window, which would be skewed by hub pages with many destinations.
    outbound_totals = transitions.groupBy("from_url").agg(
        F.sum("moves").alias("departures")
    )
    return join_summary(transitions, outbound_totals, "from_url").select(
        *transitions.columns, (col("moves") / col("departures")).alias("share")
    )


def site_search_terms(
    views: DataFrame, orders: DataFrame, prefix: str = SEARCH_PREFIX
) -> DataFrame:
    """Return the session count, results-page exit rate and order rate for each site search term.

    Terms are URL-decoded and lowercased. A high exit rate points to a gap in the catalogue.
    """
    raw_term = substring_index(substr(URL, lit(len(prefix) + 1)), "&", 1)
    term = lower(trim(coalesce(try_url_decode(raw_term), raw_term)))
    valid_views = views_with_url(views)
    searches = materialize(
        valid_views.filter(col(URL).startswith(prefix))
        .groupBy(SESSION_ID, term.alias("term"))
        .agg(F.max(VIEW_ID).alias("last_search"))
    )
    last_views = valid_views.groupBy(SESSION_ID).agg(F.max(VIEW_ID).alias("last_view"))
    search_sessions = with_orders(
        last_views.join(searches.select(SESSION_ID).distinct(), SESSION_ID), orders
    )
    return (
        join_summary(searches, search_sessions, SESSION_ID)
        .groupBy("term")
        .agg(
            count("*").alias("sessions"),
            ratio(count_if(col("last_search") == col("last_view")), count("*")).alias(
                "exit_rate"
            ),
            ratio(count_if(col("orders") > 0), count("*")).alias("order_rate"),
        )
    )


def _most_common_paths(views: DataFrame, orders: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` paths by session count. Each session's views must fit in a single row."""
    urls_in_order = sort_array(collect_list(struct(VIEW_ID, URL)))[URL]
    paths = views.groupBy(SESSION_ID).agg(
        array_join(array_distinct(urls_in_order), PATH_SEPARATOR).alias("path")
    )
    return (
        with_orders(paths, orders)
        .groupBy("path")
        .agg(
            count("*").alias("sessions"),
            count_if(col("orders") > 0).alias("ordering_sessions"),
        )
        .orderBy(desc("sessions"), "path")
        .limit(top_n)
    )


def _rank_paths(candidate_paths: DataFrame, top_n: int) -> DataFrame:
    """Rank paths by session count and keep the first ``top_n``. Expects at most ``2 * top_n`` candidates."""
    sorted_paths = sort_array(
        collect_list(
            struct((-col("sessions")).alias("standing"), *candidate_paths.columns)
        )
    )
    return (
        candidate_paths.agg(F.slice(sorted_paths, 1, top_n).alias("standings"))
        .select(posexplode("standings").alias("place", "entry"))
        .select(
            (col("place") + 1).alias("path_rank"),
            *(f"entry.{name}" for name in candidate_paths.columns),
        )
    )


def top_session_paths(
    views: DataFrame, orders: DataFrame, top_n: int = 100, long_path: int = 100_000
) -> DataFrame:
    """Return the most common paths (distinct URLs in first-view order) with total and converting session counts.

    Sessions whose views total more than ``long_path`` characters are first deduplicated to the first view of each
    URL. A crawler's path may still be oversized. Since identical paths have equal lengths, such a path is built
    only if enough sessions share its length to reach the top ``top_n``. The result is the same as building all paths.
    """
    valid_views = views_with_url(views)
    segment_length = length(URL) + len(PATH_SEPARATOR)
    hot_sessions = HotKeys(valid_views, SESSION_ID, segment_length, long_path)
    regular_views = hot_sessions.other_rows()
    deduped_hot_views = materialize(
        hot_sessions.their_rows()
        .groupBy(SESSION_ID, URL)
        .agg(F.min(VIEW_ID).alias(VIEW_ID))
    )
    oversized_sessions = (
        deduped_hot_views.groupBy(SESSION_ID)
        .agg(F.sum(segment_length).alias("size"))
        .filter(col("size") >= long_path)
    )
    if oversized_sessions.isEmpty():
        return _rank_paths(
            _most_common_paths(
                regular_views.unionByName(deduped_hot_views), orders, top_n
            ),
            top_n,
        )

    short_path_views = regular_views.unionByName(
        deduped_hot_views.join(
            materialize_ids(oversized_sessions, SESSION_ID), SESSION_ID, "left_anti"
        )
    )
    top_short_paths = materialize(_most_common_paths(short_path_views, orders, top_n))
    min_sessions = top_short_paths.agg(
        when(count("*") == top_n, F.min("sessions")).otherwise(0)
    ).scalar()
    common_sizes = (
        oversized_sessions.groupBy("size").count().filter(col("count") >= min_sessions)
    )
    candidate_views = deduped_hot_views.join(
        materialize_ids(
            join_summary(oversized_sessions, common_sizes, "size"), SESSION_ID
        ),
        SESSION_ID,
    )
    return _rank_paths(
        top_short_paths.union(_most_common_paths(candidate_views, orders, top_n)), top_n
    )
