"""Markov chain attribution of orders to pages.

Transition probabilities are proportional to the observed transition counts. A session's last pageview leads to
an absorbing state, which is a conversion if the session has an order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from tillsight.definitions import FUNNEL_PAGES
from tillsight.functions.arithmetic import flag, zero_if_null
from tillsight.models.markov import expected_outcomes
from tillsight.operators.navigation import pageview_transitions
from tillsight.operators.sessions import orders_per_session
from tillsight.plans.joins import join_summary
from tillsight.plans.lineage import materialize
from tillsight.sources.schemas import SESSION_ID, URL


def _count_transitions(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Count page transitions. A null target marks a session exit; ``sales`` counts the exits with an order.

    Only a session's last pageview keeps its session id as the join key to orders.
    """
    exit_session_id = when(col("to_url").isNull(), col(SESSION_ID)).alias(SESSION_ID)
    transitions = (
        pageview_transitions(views)
        .groupBy("from_url", "to_url", exit_session_id)
        .count()
    )
    return materialize(
        join_summary(transitions, orders_per_session(orders), SESSION_ID, "left")
        .groupBy(col("from_url").alias("source"), col("to_url").alias("target"))
        .agg(F.sum("count").alias("moves"), count("orders").alias("sales"))
    )


def _page_view_stats(transition_counts: DataFrame) -> DataFrame:
    """Count each page's total views, views not followed by a reload, and views that end a converted session."""
    is_reload = col("target").eqNullSafe(col("source"))
    return transition_counts.groupBy("source").agg(
        F.sum("moves").alias("pageviews"),
        F.sum(when(~is_reload, col("moves"))).alias("departures"),
        F.sum("sales").alias("sales"),
    )


def _solve_markov_chain(
    transition_counts: DataFrame, visit_columns: Mapping[str, str]
) -> DataFrame:
    """Compute the conversion probability (``bought``) and expected visit counts from each starting page.

    ``visit_columns`` maps each page whose visits are counted to its output column. Reloads only delay
    absorption, so they are excluded; heavy bot reloading would otherwise cost the other transitions precision.
    """
    page_stats = _page_view_stats(transition_counts)
    non_reloads = transition_counts.filter(col("target") != col("source"))
    transitions = join_summary(
        non_reloads, page_stats.select("source", "departures"), "source"
    ).select("source", "target", (col("moves") / col("departures")).alias("chance"))
    rewards = page_stats.select(
        "source",
        (col("sales") / col("departures")).alias("bought"),
        *(
            flag(col("source") == page).cast("double").alias(name)
            for page, name in visit_columns.items()
        ),
    )
    return expected_outcomes(
        transitions.unionByName(rewards, allowMissingColumns=True).fillna(0.0)
    )


def _clamp_probability(value: Column) -> Column:
    """Clamp a probability to [0, 1] to guard against rounding error."""
    return when(value > 1, 1.0).when(value < 0, 0.0).otherwise(value)


def page_conversion_probability(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each page's view count and the probability of eventually converting from that page."""
    transition_counts = _count_transitions(views, orders)
    return (
        _page_view_stats(transition_counts)
        .join(_solve_markov_chain(transition_counts, {}), "source")
        .select(
            col("source").alias(URL),
            "pageviews",
            _clamp_probability(col("bought")).alias("conversion_probability"),
        )
    )


def _count_landing_sessions(transition_counts: DataFrame) -> DataFrame:
    """Count sessions per landing page as views minus incoming transitions, avoiding a second scan of the log."""
    negated_incoming = transition_counts.select("target", -col("moves"))
    return (
        transition_counts.select("source", "moves")
        .union(negated_incoming)
        .groupBy("source")
        .agg(F.sum("moves").alias("starts"))
    )


def page_removal_effect(
    views: DataFrame, orders: DataFrame, pages: Sequence[str] = FUNNEL_PAGES
) -> DataFrame:
    """Compute each listed page's removal effect: the share of conversions that would be lost without it.

    The chain is solved once for all pages: the probability of reaching a page is its expected visit count
    from the session start, divided by its expected visit count from the page itself.
    """
    transition_counts = _count_transitions(views, orders)
    visit_columns = {page: f"visits_{i}" for i, page in enumerate(pages)}

    def expected_per_session(outcome: str) -> Column:
        return try_divide(F.sum(col("starts") * col(outcome)), F.sum("starts"))

    def conversion_via(page: str) -> Column:
        sales_per_visit = F.max(
            when(col("source") == page, try_divide("bought", visit_columns[page]))
        )
        return zero_if_null(expected_per_session(visit_columns[page]) * sales_per_visit)

    conversion_by_page = map_from_arrays(
        lit(list(pages)), array(*map(conversion_via, pages))
    )
    return (
        _solve_markov_chain(transition_counts, visit_columns)
        .join(_count_landing_sessions(transition_counts), "source")
        .agg(
            conversion_by_page.alias("via"),
            _clamp_probability(expected_per_session("bought")).alias("base_conversion"),
        )
        .select(explode("via").alias(URL, "via_page"), "base_conversion")
        .select(
            URL,
            "base_conversion",
            _clamp_probability(try_divide("via_page", "base_conversion")).alias(
                "removal_effect"
            ),
        )
    )
