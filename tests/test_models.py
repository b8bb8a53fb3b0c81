"""Tests that evaluate the trained models against simple baselines on held-out data."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from tests.comparison import assert_same_rows, run_sql
from tillsight.definitions import TRAINING_CUTOFF
from tillsight.functions.times import created_in_range
from tillsight.models import (
    forecast,
    logistic,
    propensity,
    queries,
    recommendations,
    segments,
    spend,
)
from tillsight.sources.tables import Shop

SESSION_LABELS_SQL = """
    SELECT website_session_id AS id, visit.created_at, [utm_campaign, device_type]::VARCHAR AS kind,
        (count(order_id) > 0)::INT AS label
    FROM website_sessions AS visit LEFT JOIN shop_orders USING (website_session_id) GROUP BY ALL
"""
ITEM_LABELS_SQL = """
    SELECT order_item_id AS id, created_at, [product_id]::VARCHAR AS kind,
        (count(order_item_refund_id) > 0)::INT AS label
    FROM order_items LEFT JOIN order_item_refunds USING (order_item_id) GROUP BY ALL
"""
PURCHASES_SQL = f"""
    SELECT user_id, product_id, min(purchase.created_at) < '{TRAINING_CUTOFF}' AS known
    FROM shop_orders AS purchase JOIN order_items USING (order_id) JOIN products USING (product_id)
    WHERE user_id IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return f"{data_root}/sf0.1"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.mean(
        labels * np.log(probabilities) + (1 - labels) * np.log(1 - probabilities)
    )


@pytest.mark.parametrize(
    "query, labels",
    [
        (queries.session_conversion_model, SESSION_LABELS_SQL),
        (queries.refund_risk_model, ITEM_LABELS_SQL),
    ],
    ids=["conversion", "refund"],
)
def test_propensity_models_meet_historical_rate_baselines_on_holdout(
    spark, large, query, labels
):
    labeled = run_sql(large, labels).df().set_index("id").sort_index()
    train = labeled[labeled.created_at < TRAINING_CUTOFF]
    holdout = labeled[labeled.created_at >= TRAINING_CUTOFF]
    baseline_rates = holdout.kind.map(train.groupby("kind").label.mean()).fillna(
        train.label.mean()
    )
    scored = (
        to_pandas(query(spark, large).toDF("id", "label", "probability"))
        .set_index("id")
        .sort_index()
    )
    assert scored.label.equals(holdout.label)
    assert log_loss(holdout.label, scored.probability) < log_loss(
        holdout.label, train.label.mean()
    )
    assert (
        area_under_curve(holdout.label, scored.probability)
        > area_under_curve(holdout.label, baseline_rates) - 0.01
    )


def test_logistic_model_recovers_known_rates_from_imbalanced_groups(spark):
    percent = when(col("id") < 10_000, 60).when(col("id") < 1_000_000, 10).otherwise(1)
    df = spark.range(20_000_000).select(
        percent.alias("percent"), (col("id") % 100 < percent).cast("int").alias("hit")
    )
    terms = logistic.feature_terms({"percent": col("percent")})
    scored = logistic.ProbabilityModel(df, terms, "hit").score(
        df.select("percent").distinct(), terms
    )
    assert dict(scored.collect()) == pytest.approx(
        {60: 0.6, 10: 0.1, 1: 0.01}, rel=0.02
    )


def test_holdout_orders_do_not_leak_into_conversion_model(spark, shops):
    shop = Shop(spark, shops["awkward"])
    train_orders = shop.orders.join(
        shop.sessions.where(created_in_range(start=TRAINING_CUTOFF)),
        "website_session_id",
        "anti",
    )
    with_holdout, without_holdout = (
        dict(
            propensity.session_conversion_model(shop.sessions, orders)
            .drop("converted")
            .collect()
        )
        for orders in (shop.orders, train_orders)
    )
    assert len(without_holdout) > 10 and with_holdout == pytest.approx(
        without_holdout, abs=1e-9
    )


@pytest.mark.parametrize("earlier_sales", [0, 3])
def test_refund_model_scores_edge_case_items_with_empty_or_single_class_training_data(
    make, earlier_sales
):
    rows = [("2013-01-01", 1, 5)] * earlier_sales
    rows += [("2015-01-01", None, None), ("2015-01-01", 77, 0), ("2015-01-01", 1, -4)]
    items = make.items("created_at product_id price_usd", *rows)
    scored = propensity.refund_risk_model(
        items, make.orders(), make.refunds()
    ).collect()
    assert len(scored) == 3 and all(
        0 < row.probability < 1 and row.refunded == 0 for row in scored
    )


def test_uplift_model_detects_positive_and_negative_treatment_effects(make):
    conversions_per_ten = {("desktop", "/home"): 2, ("desktop", "/lander-1"): 5}
    conversions_per_ten |= {("mobile", "/home"): 4, ("mobile", "/lander-1"): 1}
    experiment = [
        (*group, i % 10 < conversions)
        for group, conversions in conversions_per_ten.items()
        for i in range(1000)
    ]
    session_rows = [("2012-07-01", device) for device, _, _ in experiment] + [
        ("2012-09-02", "desktop"),
        ("2012-09-02", "mobile"),
    ]
    sessions = make.sessions(
        "created_at device_type utm_source utm_campaign",
        *((*row, "gsearch", "nonbrand") for row in session_rows),
    )
    views = make.journeys(*([page] for _, page, _ in experiment))
    orders = make.orders(
        "website_session_id",
        *(
            session_id
            for session_id, (_, _, converted) in enumerate(experiment, 1)
            if converted
        ),
    )
    scored = propensity.lander_uplift_model(sessions, views, orders).collect()
    assert {row.device_type: (row.recommended_page, row.uplift) for row in scored} == {
        "desktop": ("/lander-1", pytest.approx(0.3, abs=0.05)),
        "mobile": ("/home", pytest.approx(-0.3, abs=0.05)),
    }


def test_segments_converge_with_lower_inertia_than_spend_quintiles(spark, large):
    customers = to_pandas(queries.customer_segments(spark, large)).sort_values(
        ["monetary", "user_id"], ignore_index=True
    )
    log_features = np.log1p(
        customers[["recency_days", "frequency", "monetary"]].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(assignments) -> float:
        return (
            (
                (
                    scaled_features
                    - scaled_features.groupby(assignments).transform("mean")
                )
                ** 2
            )
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(customers.segment).mean()
    nearest_centroid = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.monetary.is_monotonic_increasing
    )
    assert (nearest_centroid == customers.segment).mean() > 0.99
    assert compute_inertia(customers.segment) < compute_inertia(
        customers.index * 5 // len(customers)
    )


def test_identical_customers_share_segment_on_small_inputs(make):
    assert segments.customer_segments(make.orders()).collect() == []
    assert segments.customer_segments(make.orders("user_id", 1)).first().segment == 0
    orders = make.orders("user_id price_usd", (1, -5), (2, None), (3, 80), (4, 80))
    assert_same_rows(
        segments.customer_segments(orders).select("user_id", "segment"),
        [(1, 0), (2, 0), (3, 1), (4, 1)],
    )
    three_tier_orders = make.orders(
        "user_id price_usd", *enumerate([1, 1, 8, 8, 40, 40])
    )
    assert_same_rows(
        segments.customer_segments(three_tier_orders).select("segment"),
        zip([0, 0, 1, 1, 2, 2]),
    )


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, large):
    purchases = run_sql(large, PURCHASES_SQL).df()
    train, holdout = (
        purchases[purchases.known == is_train].groupby("user_id").product_id.agg(set)
        for is_train in (True, False)
    )
    best_sellers = purchases[purchases.known].product_id.value_counts().index
    recommended = (
        to_pandas(queries.product_recommendations(spark, large))
        .groupby("user_id")
        .product_id.agg(set)
    )
    assert recommended.index.equals(train.index) and all(
        len(ids - train[user]) == 3 for user, ids in recommended.items()
    )
    returning_users = train.index.intersection(holdout.index)
    baseline = {
        user: set([id_ for id_ in best_sellers if id_ not in train[user]][:3])
        for user in returning_users
    }
    hits, baseline_hits = (
        sum(bool(predicted[user] & holdout[user]) for user in returning_users)
        for predicted in (recommended, baseline)
    )
    assert len(returning_users) > 400 and hits > baseline_hits


def test_recommendations_use_similar_customers_and_only_unpurchased_products(make):
    baskets = {user: [1, 2] for user in range(10, 50)} | {
        user: [3, 4] for user in range(50, 80)
    }
    baskets |= {1: [3], 2: [1, 2, 3, 4], 3: [1, 2, 3, 4, 5, 6], 4: [99]}
    orders = make.orders(
        "order_id user_id created_at", *((user, user, "2014-09-30") for user in baskets)
    )
    items = make.items(
        "order_id product_id",
        *((user, id_) for user, basket in baskets.items() for id_ in basket),
    )
    recommended = recommendations.product_recommendations(
        orders, items, make.products("product_id", *range(1, 7))
    )
    assert_same_rows(
        recommended.where(col("user_id") < 10).drop("score"),
        [(1, 1, 4), (1, 2, 1), (1, 3, 2), (2, 1, 5), (2, 2, 6)],
    )


def test_sessions_forecast_is_no_worse_than_weekday_mean_baseline(spark, large):
    forecasts = to_pandas(queries.daily_sessions_forecast(spark, large)).sort_values(
        ["channel", "forecast_date"]
    )
    long_horizon = to_pandas(
        forecast.daily_sessions_forecast(Shop(spark, large).sessions, horizon_days=56)
    )
    actuals_by_week = (
        long_horizon.sort_values(["channel", "forecast_date"])
        .actual_sessions.to_numpy()
        .reshape(-1, 8, 7)
    )
    holdout_count = run_sql(
        large,
        f"SELECT count(*) FROM website_sessions WHERE created_at >= '{forecasts.forecast_date.min()}'",
    )
    assert (
        len(forecasts) == 6 * 28
        and [(forecasts.actual_sessions.sum(),)] == holdout_count.fetchall()
    )
    baseline_error = np.abs(
        actuals_by_week[:, 4:] - actuals_by_week[:, :4].mean(axis=1, keepdims=True)
    ).sum()
    assert (
        forecasts.forecast_sessions - forecasts.actual_sessions
    ).abs().sum() <= baseline_error


def test_sessions_forecast_reproduces_weekly_seasonality_and_ignores_holdout(make):
    days = [datetime(2014, 1, 6) + timedelta(days=offset) for offset in range(42)]
    train = [(day, None) for day in days[:35] for _ in range(day.weekday() + 1)]
    holdout = [(days[-1], None)] * 500 + [(days[-1], "newsletter")]
    result = forecast.daily_sessions_forecast(
        make.sessions("created_at utm_source", *train, *holdout), horizon_days=7
    )
    expected = [
        ("direct_type_in", day.date(), 500 * (day == days[-1]), day.weekday() + 1.0)
        for day in days[35:]
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.session_conversion_model,
        queries.lander_uplift_model,
        queries.product_recommendations,
        queries.daily_sessions_forecast,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, shops, query):
    assert query(spark, shops["empty"]).collect() == []


def test_logistic_model_keeps_rare_terms_of_high_cardinality_feature(spark):
    # 300,000 terms occur four times each with balanced labels; two rare terms occur only three times each.
    common = spark.range(1_200_000).select(
        floor(col("id") / 4).alias("kind"), (col("id") % 2).alias("label")
    )
    rare = spark.range(6).select(
        (-1 - col("id") % 2).alias("kind"), (col("id") % 2).alias("label")
    )
    terms = logistic.feature_terms({"kind": col("kind")})
    model = logistic.ProbabilityModel(common.union(rare), terms, "label")
    probabilities = dict(
        model.score(rare, terms).select("label", "probability").collect()
    )
    assert probabilities[0] < 0.48 and probabilities[1] > 0.52


def test_spend_forecast_approximates_total_spend_and_meets_recency_baseline(
    spark, data_root
):
    orders = Shop(spark, f"{data_root}/sf0.1").orders
    train_orders = orders.where(created_in_range(before=TRAINING_CUTOFF))
    last_order_times = train_orders.groupBy("user_id").agg(
        F.max("created_at").alias("latest")
    )
    forecasts = (
        spend.customer_spend_forecast(orders)
        .join(last_order_times, "user_id")
        .toPandas()
    )
    repurchased = forecasts.actual_spend > 0

    def area_under_curve(score: pd.Series) -> float:
        return (score.rank()[repurchased].mean() - (repurchased.sum() + 1) / 2) / (
            ~repurchased
        ).sum()

    assert forecasts.forecast_spend.sum() == pytest.approx(
        float(forecasts.actual_spend.sum()), rel=0.35
    )
    assert (
        area_under_curve(forecasts.forecast_spend)
        > area_under_curve(forecasts.latest) - 0.02
    )
    without_holdout = spend.customer_spend_forecast(train_orders).select(
        "user_id", "forecast_spend"
    )
    assert_same_rows(
        without_holdout, list(zip(forecasts.user_id, forecasts.forecast_spend))
    )


@pytest.mark.parametrize("name", ["awkward", "empty"])
def test_spend_forecasts_are_finite_and_non_negative(spark, shops, name):
    forecasts = queries.customer_spend_forecast(spark, shops[name]).collect()
    assert all(0 <= row.forecast_spend < np.inf for row in forecasts)
