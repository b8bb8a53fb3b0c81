"""Entry points that fit and apply each model to the tables in a data directory, using the shop's default settings."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.models import (
    attribution,
    forecast,
    propensity,
    recommendations,
    segments,
    spend,
)
from tillsight.sources.tables import Shop


def page_conversion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visitor eventually converts from each page."""
    shop = Shop(spark, data_dir)
    return attribution.page_conversion_probability(shop.views, shop.orders)


def page_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of conversions that would be lost without each funnel page."""
    shop = Shop(spark, data_dir)
    return attribution.page_removal_effect(shop.views, shop.orders)


def session_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict conversion probability for sessions on or after the cutoff, training on earlier sessions."""
    shop = Shop(spark, data_dir)
    return propensity.session_conversion_model(shop.sessions, shop.orders)


def refund_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict refund probability for items sold on or after the cutoff, training on earlier sales."""
    shop = Shop(spark, data_dir)
    return propensity.refund_risk_model(shop.items, shop.orders, shop.refunds)


def lander_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a landing page for each paid session after the A/B test, training on the test's sessions."""
    shop = Shop(spark, data_dir)
    return propensity.lander_uplift_model(shop.sessions, shop.views, shop.orders)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and spend (RFM)."""
    return segments.customer_segments(Shop(spark, data_dir).orders)


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's forecast and actual spend for the 90 days after the cutoff."""
    return spend.customer_spend_forecast(Shop(spark, data_dir).orders)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three products for each customer."""
    shop = Shop(spark, data_dir)
    return recommendations.product_recommendations(
        shop.orders, shop.items, shop.products
    )


def daily_sessions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily sessions per channel for the last four weeks."""
    return forecast.daily_sessions_forecast(Shop(spark, data_dir).sessions)
