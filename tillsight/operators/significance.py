"""Statistical significance tests and confidence intervals for the A/B tests.

Unlike the valuation reports, these assign each session to exactly one arm, based on the first test page it viewed.
"""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    least,
    lit,
    min_by,
    percentile,
    pmod,
    row_number,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tillsight.definitions import (
    BILLING_TEST,
    LANDER_TEST,
    BillingTest,
    LanderTest,
    PageTest,
)
from tillsight.functions.arithmetic import money_sum, zero_if_null
from tillsight.operators.billing_experiment import filter_test_views
from tillsight.operators.lander_experiment import filter_test_sessions
from tillsight.operators.sessions import with_orders
from tillsight.plans.lineage import materialize
from tillsight.plans.pruning import within_id_range
from tillsight.sources.schemas import SESSION_ID, URL, VIEW_ID

# Critical value for a two-sided z-test at the 5% significance level.
CRITICAL_Z = 1.96
MIN_SESSIONS_TO_RESAMPLE = 30


def _assign_arms(test_views: DataFrame, test: PageTest) -> DataFrame:
    return test_views.groupBy(SESSION_ID).agg(
        min_by(col(URL) == test.treatment, VIEW_ID).alias("treated")
    )


def billing_arms(views: DataFrame, test: BillingTest = BILLING_TEST) -> DataFrame:
    """Return one row per billing test session, with a ``treated`` flag."""
    return _assign_arms(filter_test_views(views, test), test)


def lander_arms(
    sessions: DataFrame, views: DataFrame, test: LanderTest = LANDER_TEST
) -> DataFrame:
    """Return the landing page test sessions that viewed either variant, with a ``treated`` flag."""
    test_sessions = filter_test_sessions(sessions, test)
    test_views = within_id_range(
        views.where(col(URL).isin(*test.pages)), test_sessions, SESSION_ID
    )
    return test_sessions.join(_assign_arms(test_views, test), SESSION_ID)


def conversion_z_test(arms: DataFrame, orders: DataFrame) -> DataFrame:
    """Run a pooled two-proportion z-test on each arm's share of sessions with an order, returning one row."""
    treated = col("treated")
    converted = col("orders") > 0
    control_size = count_if(~treated)
    treatment_size = count_if(treated)
    control_buyers = count_if(~treated & converted)
    treatment_buyers = count_if(treated & converted)
    lift = try_divide(treatment_buyers, treatment_size) - try_divide(
        control_buyers, control_size
    )
    pooled_rate = try_divide(
        control_buyers + treatment_buyers, control_size + treatment_size
    )
    variance = pooled_rate * (1 - pooled_rate)
    z_score = try_divide(
        lift,
        sqrt(try_divide(variance, control_size) + try_divide(variance, treatment_size)),
    )
    return with_orders(arms, orders).agg(
        control_size.alias("control_sessions"),
        control_buyers.alias("control_buyers"),
        treatment_size.alias("treatment_sessions"),
        treatment_buyers.alias("treatment_buyers"),
        lift.alias("lift"),
        z_score.alias("z_score"),
        (F.abs(z_score) > CRITICAL_Z).alias("significant"),
    )


def ab_test_significance(
    sessions: DataFrame,
    views: DataFrame,
    orders: DataFrame,
    lander: LanderTest = LANDER_TEST,
    billing: BillingTest = BILLING_TEST,
) -> DataFrame:
    """Run the conversion z-test for the landing page test and the billing test."""

    def run_z_test(name: str, arms: DataFrame) -> DataFrame:
        return conversion_z_test(arms, orders).select(lit(name).alias("test_name"), "*")

    return run_z_test("lander", lander_arms(sessions, views, lander)).union(
        run_z_test("billing", billing_arms(views, billing))
    )


def resampled_means(
    histogram: DataFrame, replicates: int, seed: int, values_per_block: int = 1024
) -> DataFrame:
    """Return each arm's mean revenue per bootstrap replicate, resampling at the arm's original size.

    ``histogram`` counts the ``sessions`` per arm (``treated``) and ``revenue``. Sampling sessions with
    replacement is a multinomial draw over those values, done in two stages: between blocks of values,
    then within each block. Every block repeats the first stage with the same seed, so blocks run in
    parallel, task retries are deterministic, and the cost does not grow with the number of sessions.
    """

    def resample_block(values: pd.DataFrame, metadata: pd.DataFrame) -> pd.DataFrame:
        treated = bool(values["treated"].iloc[0])
        block = int(values["block"].iloc[0])
        block_sizes = np.asarray(metadata["block_sizes"].iloc[0])
        arm_size = int(block_sizes.sum())
        block_draws = np.random.default_rng([seed, treated]).multinomial(
            arm_size, block_sizes / arm_size, replicates
        )
        values = values.sort_values("revenue")
        weights = (values["sessions"] / values["sessions"].sum()).to_numpy()
        sample_sizes = block_draws[:, metadata["place"].iloc[0]]
        value_draws = np.random.default_rng([seed, treated, block + 1]).multinomial(
            sample_sizes, weights
        )
        partial_mean = value_draws @ values["revenue"].to_numpy() / arm_size
        return pd.DataFrame(
            {
                "treated": treated,
                "replicate": np.arange(replicates),
                "mean": partial_mean,
            }
        )

    num_blocks = max(1, ceil(histogram.count() / values_per_block))
    by_block = histogram.select(
        "treated",
        pmod(xxhash64("revenue"), num_blocks).alias("block"),
        col("revenue").cast("double"),
        "sessions",
    ).groupBy("treated", "block")
    arm_window = Window.partitionBy("treated").orderBy("block")
    full_arm_window = arm_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_metadata = by_block.agg(F.sum("sessions").alias("size")).select(
        "treated",
        "block",
        (row_number().over(arm_window) - 1).alias("place"),
        collect_list("size").over(full_arm_window).alias("block_sizes"),
    )
    return (
        by_block.cogroup(block_metadata.groupBy("treated", "block"))
        .applyInPandas(resample_block, "treated boolean, replicate long, mean double")
        .groupBy("treated", "replicate")
        # Sum as decimals so the result does not depend on block order.
        .agg(F.sum(col("mean").cast("decimal(28,14)")).cast("double").alias("mean"))
    )


def billing_lift_interval(
    views: DataFrame,
    orders: DataFrame,
    test: BillingTest = BILLING_TEST,
    replicates: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Return one row with the billing test's lift in revenue per session and its 95% percentile bootstrap interval.

    The interval is null if either arm is too small to resample reliably.
    """
    histogram = materialize(
        with_orders(billing_arms(views, test), orders)
        .groupBy("treated", zero_if_null("revenue").alias("revenue"))
        .agg(count("*").alias("sessions"))
    )
    treated = col("treated")
    interval = (
        resampled_means(histogram, replicates, seed)
        .groupBy("replicate")
        .agg(F.sum(when(treated, col("mean")).otherwise(-col("mean"))).alias("lift"))
        .agg(percentile("lift", [0.025, 0.975]))
        .scalar()
    )
    sizes = [
        zero_if_null(F.sum(when(arm, col("sessions")))) for arm in (~treated, treated)
    ]
    revenues = [
        money_sum(when(arm, col("revenue") * col("sessions")))
        for arm in (~treated, treated)
    ]
    control_mean, treatment_mean = (
        try_divide(total.cast("double"), size) for total, size in zip(revenues, sizes)
    )
    has_min_size = (
        least("control_sessions", "treatment_sessions") >= MIN_SESSIONS_TO_RESAMPLE
    )
    return histogram.agg(
        sizes[0].alias("control_sessions"),
        sizes[1].alias("treatment_sessions"),
        (treatment_mean - control_mean).alias("lift"),
    ).withColumns(
        {
            "ci_low": when(has_min_size, interval[0]),
            "ci_high": when(has_min_size, interval[1]),
        }
    )
