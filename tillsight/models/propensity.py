"""Propensity models for session conversion, refund risk and landing page uplift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    floor,
    greatest,
    hour,
    lit,
    log2,
    struct,
    weekday,
    when,
)

from tillsight.definitions import LANDER_TEST, TRAINING_CUTOFF, LanderTest
from tillsight.functions.arithmetic import flag, margin
from tillsight.functions.labels import channel, matches_traffic_segment
from tillsight.functions.times import created_in_range, date_of, timestamp_literal
from tillsight.models.logistic import ProbabilityModel, feature_terms
from tillsight.operators.refunds import aggregate_refunds
from tillsight.operators.sessions import with_orders
from tillsight.operators.significance import lander_arms
from tillsight.sources.schemas import SESSION_ID

_PERIOD_DAYS = 182


def _period_index(cutoff: str) -> Column:
    """Bucket rows by half-years before the cutoff. Later rows share the latest bucket and so its base rate."""
    return floor(
        greatest(datediff(date_of(timestamp_literal(cutoff)), date_of()), lit(0))
        / _PERIOD_DAYS
    )


def _visitor_features() -> dict[str, Column]:
    return {
        "device": col("device_type"),
        "referred": col("http_referer").isNotNull(),
        "weekend": weekday("created_at") >= 5,
        "quarter_of_day": floor(hour("created_at") / 6),
    }


def _train_and_score(
    df: DataFrame, features: dict[str, Column], label: str, cutoff: str
) -> DataFrame:
    terms = feature_terms(features | {"era": _period_index(cutoff)})
    model = ProbabilityModel(df.filter(created_in_range(before=cutoff)), terms, label)
    return model.score(df.filter(created_in_range(start=cutoff)), terms)


def session_conversion_model(
    sessions: DataFrame, orders: DataFrame, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Return the conversion label and predicted probability for each session on or after the cutoff.

    Only features known at the start of the session are used.
    """
    features = _visitor_features() | {
        "channel": channel(),
        "source": col("utm_source"),
        "campaign": col("utm_campaign"),
        "campaign_on_device": struct("utm_campaign", "device_type"),
    }
    labelled = with_orders(sessions, orders).select(
        *sessions.columns, flag(col("orders") > 0).alias("converted")
    )
    return _train_and_score(labelled, features, "converted", cutoff).select(
        SESSION_ID, "converted", "probability"
    )


def refund_risk_model(
    items: DataFrame,
    orders: DataFrame,
    refunds: DataFrame,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the refund label and predicted probability for each item sold on or after the cutoff.

    Only features known at the time of sale are used.
    """
    features = {
        "product": col("product_id"),
        "primary": col("is_primary_item"),
        "price_band": floor(log2("price_usd")),
        "below_cost": margin() < 0,
        "basket_band": floor(log2("items_purchased")),
        "guest": col("user_id").isNull(),
        "by_phone": col(SESSION_ID).isNull(),
    }
    labelled = (
        items.join(aggregate_refunds(refunds, "order_item_id"), "order_item_id", "left")
        .withColumn("refunded", flag(col("refunds") > 0))
        .join(
            orders.select("order_id", "items_purchased", "user_id", SESSION_ID),
            "order_id",
            "left",
        )
    )
    return _train_and_score(labelled, features, "refunded", cutoff).select(
        "order_item_id", "refunded", "probability"
    )


def lander_uplift_model(
    sessions: DataFrame,
    views: DataFrame,
    orders: DataFrame,
    test: LanderTest = LANDER_TEST,
) -> DataFrame:
    """Score post-test sessions in the tested traffic segment on both landing pages and recommend the better one.

    A single model is fitted to both arms, with a treatment main effect and a treatment interaction per
    feature. For visitor segments with little test data, the uplift shrinks toward the overall effect.
    """

    def build_terms(treated: Column) -> Column:
        features = _visitor_features()
        treatment_features = {
            f"treated_{name}": value for name, value in features.items()
        } | {"treated": lit(True)}
        return when(treated, feature_terms(features | treatment_features)).otherwise(
            feature_terms(features)
        )

    labelled = with_orders(lander_arms(sessions, views, test), orders).withColumn(
        "converted", flag(col("orders") > 0)
    )
    model = ProbabilityModel(labelled, build_terms(col("treated")), "converted")
    scored = sessions.filter(
        matches_traffic_segment(test.traffic) & created_in_range(start=test.before)
    )
    for treated, output_column in (
        (False, "control_probability"),
        (True, "treatment_probability"),
    ):
        scored = model.score(scored, build_terms(lit(treated)), output_column)
    uplift = col("treatment_probability") - col("control_probability")
    return scored.select(
        SESSION_ID,
        "device_type",
        "control_probability",
        "treatment_probability",
        uplift.alias("uplift"),
        when(uplift > 0, test.treatment)
        .otherwise(test.control)
        .alias("recommended_page"),
    )
