"""Conversion funnel and cart abandonment reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    sort_array,
    struct,
    trunc,
    when,
)

from tillsight.definitions import (
    BILLING_PAGES,
    CART,
    CHECKOUT_STEPS,
    LANDER_FUNNEL,
    LANDER_TEST,
    SHIPPING,
    Funnel,
    LanderTest,
)
from tillsight.functions.arithmetic import flag, zero_if_null, ratio
from tillsight.functions.labels import first_match, step_number
from tillsight.functions.times import date_of, period_keys
from tillsight.operators.lander_experiment import filter_test_sessions
from tillsight.operators.sessions import with_orders
from tillsight.plans.joins import left_join_many
from tillsight.plans.pruning import within_id_range
from tillsight.plans.slices import SLICE, with_slices
from tillsight.sources.schemas import SESSION_ID, URL, VIEW_ID


def funnel_pageview_flags(
    sessions: DataFrame,
    views: DataFrame,
    funnel: Funnel = LANDER_FUNNEL,
    test: LanderTest = LANDER_TEST,
) -> DataFrame:
    """Return the test sessions' views with a 0/1 flag per funnel page, sorted by session and time.

    A session without views produces one row of zeros.
    """
    test_sessions = filter_test_sessions(sessions, test).select(SESSION_ID)
    return (
        left_join_many(
            test_sessions,
            within_id_range(views, test_sessions, SESSION_ID),
            SESSION_ID,
            nullable=False,
        )
        .orderBy(SESSION_ID, "created_at", VIEW_ID)
        .select(
            SESSION_ID,
            URL,
            *(flag(col(URL) == page.url).alias(page.view_flag) for page in funnel.pages)
        )
    )


def funnel_session_flags(
    sessions: DataFrame,
    views: DataFrame,
    funnel: Funnel = LANDER_FUNNEL,
    test: LanderTest = LANDER_TEST,
) -> DataFrame:
    """Flag the funnel pages that each test session viewed, in any order."""
    test_sessions = filter_test_sessions(sessions, test).select(SESSION_ID)
    session_flags = (
        within_id_range(views, test_sessions, SESSION_ID)
        .filter(col(URL).isin([page.url for page in funnel.pages]))
        .groupBy(SESSION_ID)
        .agg(
            *(
                F.max(flag(col(URL) == page.url)).alias(page.session_flag)
                for page in funnel.pages
            )
        )
    )
    return test_sessions.join(session_flags, SESSION_ID, "left").withColumns(
        {page.session_flag: zero_if_null(page.session_flag) for page in funnel.pages}
    )


def funnel_counts(
    session_flags: DataFrame, funnel: Funnel = LANDER_FUNNEL
) -> DataFrame:
    """Count the sessions that reach each step per entry page, given the output of ``funnel_session_flags``.

    A session that viewed several entry pages is attributed to the first one listed in the funnel.
    """
    entry_conditions = {
        page.session_flag: col(page.session_flag) == 1 for page in funnel.entries
    }
    return session_flags.groupBy(
        first_match(entry_conditions, funnel.no_entry).alias("segment")
    ).agg(
        count("*").alias("sessions"),
        *(F.sum(step.session_flag).alias(step.count) for step in funnel.steps)
    )


def funnel_counts_and_rates(
    session_flags: DataFrame, funnel: Funnel = LANDER_FUNNEL
) -> DataFrame:
    """Return ``funnel_counts`` with step-to-step click-through rates. Skipped steps can push a rate above 1."""
    previous_counts = ["sessions", *(step.count for step in funnel.steps)]
    return funnel_counts(session_flags, funnel).withColumns(
        {
            step.rate: ratio(step.count, previous)
            for step, previous in zip(funnel.steps, previous_counts)
        }
    )


def funnel_click_rates(
    session_flags: DataFrame, funnel: Funnel = LANDER_FUNNEL
) -> DataFrame:
    """Return only the segment and rate columns of ``funnel_counts_and_rates``."""
    return funnel_counts_and_rates(session_flags, funnel).select(
        "segment", *(step.rate for step in funnel.steps)
    )


def steps_passed_in_order(
    views: DataFrame, steps: Sequence[Sequence[str]]
) -> DataFrame:
    """Count the steps each session completed in view id order (``passed``), ignoring other views in between.

    Each session slice is reduced to a summary that holds, for every step, the earliest step from which a
    chain of consecutive steps in the slice reaches it. Folding the summaries in order gives the result
    without any single task processing all the views of a long session.
    """
    step_numbers = range(1, len(steps) + 1)
    step = col("step")
    step_views = views.filter(col(URL).isin([url for urls in steps for url in urls]))
    chains = with_slices(
        step_views.select(SESSION_ID, VIEW_ID, step_number(steps).alias("step")),
        SESSION_ID,
        VIEW_ID,
    )
    preceding_window = (
        Window.partitionBy(SESSION_ID, SLICE)
        .orderBy(VIEW_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chains = chains.withColumn("chain_start", step)
    for number in step_numbers[1:]:
        previous_start = F.min(when(step == number - 1, col("chain_start"))).over(
            preceding_window
        )
        chains = chains.withColumn(
            "chain_start", coalesce(when(step == number, previous_start), "chain_start")
        )
    chain_starts = array(
        *(F.min(when(step == number, col("chain_start"))) for number in step_numbers)
    )

    def merge_summary(acc: Column, summary: Column) -> Column:
        return greatest(
            acc,
            *(
                when(summary["starts"][number - 1] <= acc + 1, number)
                for number in step_numbers
            )
        )

    summaries = sort_array(collect_list(struct(SLICE, "starts")))
    return (
        chains.groupBy(SESSION_ID, SLICE)
        .agg(chain_starts.alias("starts"))
        .groupBy(SESSION_ID)
        .agg(aggregate(summaries, lit(0), merge_summary).alias("passed"))
    )


def ordered_funnel(
    sessions: DataFrame,
    views: DataFrame,
    steps: Mapping[str, Sequence[str]] = CHECKOUT_STEPS,
) -> DataFrame:
    """Count the sessions that reach each checkout step after all preceding steps, by month and device."""
    step_counts = (
        count_if(col("passed") >= number).alias(name)
        for number, name in enumerate(steps, 1)
    )
    return (
        sessions.select(SESSION_ID, *period_keys(), "device_type")
        .join(steps_passed_in_order(views, list(steps.values())), SESSION_ID, "left")
        .groupBy("year", "month", "device_type")
        .agg(count("*").alias("sessions"), *step_counts)
    )


def cart_abandonment(
    sessions: DataFrame, views: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count sessions that viewed the cart but did not order, by week and device, split by furthest step reached."""
    drop_off_steps = {
        "left_at_cart": [CART],
        "left_at_shipping": [SHIPPING],
        "left_at_billing": BILLING_PAGES,
    }
    step = step_number(drop_off_steps.values())
    cart_sessions = (
        views.filter(col(URL).isin(CART, SHIPPING, *BILLING_PAGES))
        .groupBy(SESSION_ID)
        .agg(bool_or(col(URL) == CART).alias("saw_cart"), F.max(step).alias("furthest"))
        .filter("saw_cart")
    )
    sessions_with_week = sessions.select(
        SESSION_ID, trunc(date_of(), "week").alias("week_start"), "device_type"
    )
    is_abandoned = col("orders") == 0
    drop_off_counts = (
        count_if(is_abandoned & (col("furthest") == number)).alias(name)
        for number, name in enumerate(drop_off_steps, 1)
    )
    return (
        with_orders(sessions_with_week.join(cart_sessions, SESSION_ID), orders)
        .groupBy("week_start", "device_type")
        .agg(
            count("*").alias("cart_sessions"),
            count_if(is_abandoned).alias("abandoned"),
            *drop_off_counts
        )
        .withColumn("abandonment_rate", ratio("abandoned", "cart_sessions"))
    )
