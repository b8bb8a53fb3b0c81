from dataclasses import replace
from decimal import Decimal

import numpy as np
import pytest

from tests.comparison import assert_same_rows, sorted_rows
from tillsight.definitions import BILLING_TEST, LANDER_TEST
from tillsight.operators import billing_experiment, lander_experiment, significance

DURING_BILLING_TEST = "2012-11-01"


def make_billing_test_data(make, control: list, treatment: list):
    """Build pageviews and orders from each arm's per-session revenue; None means no order."""
    session_outcomes = [
        (page, amount)
        for page, amounts in zip(BILLING_TEST.pages, (control, treatment))
        for amount in amounts
    ]
    view_rows = (
        (session_id, DURING_BILLING_TEST, page)
        for session_id, (page, _) in enumerate(session_outcomes)
    )
    order_rows = (
        (session_id, amount)
        for session_id, (_, amount) in enumerate(session_outcomes)
        if amount is not None
    )
    return (
        make.views("website_session_id created_at pageview_url", *view_rows),
        make.orders("website_session_id price_usd", *order_rows),
    )


def test_reloads_inflate_billing_value_unless_deduplicated(make):
    view_rows = [(1, "/billing"), (1, "/billing"), (2, "/billing-2")]
    views = make.views(
        "website_session_id pageview_url created_at",
        *((*row, DURING_BILLING_TEST) for row in view_rows),
    )
    orders = make.orders("website_session_id price_usd", (1, 50), (2, 60))
    assert_same_rows(
        billing_experiment.billing_test_value(views, orders), [(100, 60, -40, 3, -120)]
    )
    assert_same_rows(
        billing_experiment.billing_test_value(views, orders, dedupe_views=True),
        [(50, 60, 10, 2, 20)],
    )


def test_landing_page_filter_applies_after_selecting_first_pageview(make):
    sessions = make.paid_sessions(1)
    views = make.views(
        "website_pageview_id website_session_id pageview_url",
        (9, 1, "/home"),
        (11, 1, "/products"),
        (12, 1, "/home"),
    )
    experiment = replace(LANDER_TEST, first_pageview_id=10)
    assert_same_rows(
        lander_experiment.session_first_pageview(sessions, views, experiment), [(1, 11)]
    )
    assert lander_experiment.session_landing_pages(
        sessions, views, experiment
    ).isEmpty()
    assert lander_experiment.session_first_pageview(sessions, views).isEmpty()


def test_lander_value_supports_custom_experiment_config(make):
    views = make.journeys(
        ["/old"], ["/new"], ["/old"], ["/new", "/old"], ["/new"], [], []
    )
    experiment = replace(LANDER_TEST, control="/old", treatment="/new", months=2)
    sessions = make.paid_sessions(*range(1, 8))
    orders = make.orders("website_session_id", 1, 2, 4)
    two_thirds = Decimal("0.6667")
    assert_same_rows(
        lander_experiment.lander_test_value(sessions, views, orders, experiment),
        [(2, 0, two_thirds, two_thirds, 4, 3, Decimal("2.0001"), Decimal("1.00005"))],
    )
    early_cutoff_experiment = replace(experiment, last_control_session_id=1)
    assert_same_rows(
        lander_experiment.sessions_since_test(sessions, views, early_cutoff_experiment),
        [(6,)],
    )


def test_lander_experiment_can_start_in_session_outside_target_traffic(make):
    views = make.views(
        "website_pageview_id website_session_id pageview_url",
        *[
            (1, 1, "/home"),
            (2, 900, "/lander-1"),
            (3, 2, "/home"),
            (4, 3, "/lander-1"),
            (5, 4, None),
        ]
        * 2,
    )
    sessions = make.paid_sessions(1, 2, 3, 4)
    orders = make.orders("website_session_id", 3, None)
    assert_same_rows(
        lander_experiment.lander_test_value(sessions, views, orders),
        [(2, 0, 1, 1, 2, 2, 2, 0.5)],
    )
    no_traffic_df = lander_experiment.lander_test_value(make.sessions(), views, orders)
    assert_same_rows(no_traffic_df, [(2, None, None, None, None, 0, None, None)])


def test_control_page_can_be_retired_after_experiment_ends(make):
    start_dates = ["2012-07-01", "2012-07-01", "2012-09-01", "2012-10-01"]
    sessions = make.sessions(
        "created_at utm_source utm_campaign",
        *((created_at, "gsearch", "nonbrand") for created_at in start_dates),
    )
    views = make.journeys(["/lander-1"], ["/home"], ["/home"], ["/lander-1"], ["/home"])
    result_df = lander_experiment.lander_test_value(
        sessions, views, make.orders("website_session_id", 1)
    )
    assert_same_rows(result_df, [(1, 0, 1, 1, 3, 1, 1, 0.25)])


def test_billing_experiment_and_monthly_windows_filter_views_independently(make):
    views = make.views(
        "website_pageview_id website_session_id pageview_url created_at",
        (1, 1, "/billing", "2012-09-11"),
        (2, 2, "/billing-2", "2012-09-11"),
        (3, 3, "/billing-2", "2012-09-10"),
        (4, 3, None, DURING_BILLING_TEST),
        *[(5, 3, "/billing-2", "2012-11-27")] * 2,
    )
    orders = make.orders(
        "website_session_id price_usd", (1, 50), (1, None), (2, 60), (3, 900), (None, 7)
    )
    assert_same_rows(
        billing_experiment.billing_test_value(views, orders), [(50, 60, 10, 2, 20)]
    )


def test_z_score_matches_worked_example(make):
    views, orders = make_billing_test_data(
        make, [1] * 40 + [None] * 60, [1] * 60 + [None] * 40
    )
    result_df = significance.conversion_z_test(significance.billing_arms(views), orders)
    assert_same_rows(result_df, [(100, 40, 100, 60, 0.2, 8**0.5, True)])


@pytest.mark.parametrize("size, buyers", [(30, 2), (400, 220)])
def test_lift_interval_matches_reference_bootstrap(make, size, buyers):
    rng = np.random.default_rng(size)
    amounts = [
        np.ceil(rng.lognormal(log_mean, 1, buyers)).astype(int).tolist()
        for log_mean in (3.5, 4)
    ]
    views, orders = make_billing_test_data(
        make, *(arm + [None] * (size - buyers) for arm in amounts)
    )
    control, treatment = (np.array(arm + [0] * (size - buyers)) for arm in amounts)
    lifts = rng.choice(treatment, (20_000, size)).mean(axis=1) - rng.choice(
        control, (20_000, size)
    ).mean(axis=1)
    p1, p5, p95, p99 = np.percentile(lifts, [1, 5, 95, 99])

    result = significance.billing_lift_interval(views, orders).first()
    assert result[:3] == (size, size, pytest.approx(treatment.mean() - control.mean()))
    assert p1 <= result.ci_low <= p5 and p95 <= result.ci_high <= p99
    duplicated_views = views.union(views).repartition(5)
    assert (
        significance.billing_lift_interval(
            duplicated_views, orders.repartition(3)
        ).first()
        == result
    )


def test_blockwise_resampling_preserves_mean_and_standard_error(spark):
    values = np.arange(200.0) ** 2
    histogram_df = spark.createDataFrame(
        [(True, float(value), 3) for value in values],
        "treated boolean, revenue double, sessions long",
    )
    means = [
        row.mean
        for row in significance.resampled_means(
            histogram_df, 4000, seed=1, values_per_block=4
        ).collect()
    ]
    assert np.mean(means) == pytest.approx(values.mean(), rel=0.003)
    assert np.std(means) == pytest.approx(values.std() / 600**0.5, rel=0.05)


def test_confidence_interval_is_null_for_small_or_empty_arms(make):
    def compute_interval(control: list, treatment: list) -> list:
        return sorted_rows(
            significance.billing_lift_interval(
                *make_billing_test_data(make, control, treatment)
            )
        )

    assert compute_interval([10] * 29, [12] * 30) == [(29, 30, 2.0, None, None)]
    assert compute_interval([], [12] * 30) == [(0, 30, None, None, None)]
    assert compute_interval([], []) == [(0, 0, None, None, None)]


def test_lander_incremental_revenue_equals_lift_times_subsequent_sessions(make):
    views = make.journeys(["/lander-1"], ["/home"], ["/home"], ["/lander-1"], [])
    orders = make.orders("website_session_id price_usd", (1, 25), (2, 10))
    result_df = lander_experiment.lander_test_revenue(
        make.paid_sessions(1, 2, 3, 4, 5), views, orders
    )
    assert_same_rows(result_df, [(5, Decimal("12.5"), Decimal("7.5"), 2, 15)])
