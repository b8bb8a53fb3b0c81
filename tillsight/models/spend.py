"""Customer spend forecasting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    datediff,
    floor,
    greatest,
    least,
    lit,
    log2,
    sqrt,
    try_divide,
    when,
)

from tillsight.definitions import TRAINING_CUTOFF
from tillsight.functions.arithmetic import money_sum_or_zero, zero_if_null
from tillsight.functions.times import created_in_range, date_of
from tillsight.plans.lineage import materialize

_HALF_LIFE_DAYS = 90
_MAX_FREQUENCY_BAND = 4
# Number of repeat buyers at which a band's own ratio and the overall ratio are weighted equally.
_CREDIBILITY_REPEAT_BUYERS = 20


def _customer_snapshot(orders: DataFrame, as_of: date, horizon_days: int) -> DataFrame:
    """Return the frequency band, ``momentum`` and spend over the horizon for customers seen before ``as_of``."""
    in_history = created_in_range(before=str(as_of))
    in_horizon = created_in_range(
        start=str(as_of), before=str(as_of + timedelta(horizon_days))
    )
    decay_weight = F.pow(0.5, datediff(lit(as_of), date_of()) / _HALF_LIFE_DAYS)
    avg_order_value = greatest(avg(when(in_history, col("price_usd"))), lit(1))
    return (
        orders.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            least(floor(log2(count_if(in_history))), lit(_MAX_FREQUENCY_BAND)).alias(
                "band"
            ),
            # Past order value is a weak predictor, so the square root keeps it from outweighing recency.
            (F.sum(when(in_history, decay_weight)) * sqrt(avg_order_value)).alias(
                "momentum"
            ),
            money_sum_or_zero(when(in_horizon, col("price_usd"))).alias("actual_spend"),
        )
        .dropna(subset="momentum")
    )


def customer_spend_forecast(
    orders: DataFrame, cutoff: str = TRAINING_CUTOFF, horizon_days: int = 90
) -> DataFrame:
    """Return each customer's actual and forecast spend for the ``horizon_days`` starting at the cutoff.

    The forecast uses only orders before the cutoff and assumes spend is proportional to their time-decayed
    total. The ratio is estimated per frequency band on the ``horizon_days`` immediately before the cutoff.
    """
    cutoff_date = date.fromisoformat(cutoff)
    spend = greatest("actual_spend", lit(0))
    band_totals = materialize(
        _customer_snapshot(orders, cutoff_date - timedelta(horizon_days), horizon_days)
        .groupBy("band")
        .agg(
            F.sum(spend).alias("spend"),
            F.sum("momentum").alias("momentum"),
            count_if(spend > 0).alias("returns"),
        )
    )
    overall_ratio = zero_if_null(
        band_totals.agg(try_divide(F.sum("spend"), F.sum("momentum"))).scalar()
    )
    # Weight repeat buyers by 2^band, since those in higher bands represent proportionally more orders.
    credibility = 1 - _CREDIBILITY_REPEAT_BUYERS / (
        col("returns") * F.pow(2, "band") + _CREDIBILITY_REPEAT_BUYERS
    )
    band_ratios = band_totals.select(
        "band",
        (
            credibility * try_divide("spend", "momentum")
            + (1 - credibility) * overall_ratio
        ).alias("ratio"),
    )
    return (
        _customer_snapshot(orders, cutoff_date, horizon_days)
        .join(broadcast(band_ratios), "band", "left")
        .select(
            "user_id",
            "actual_spend",
            (col("momentum") * coalesce("ratio", overall_ratio)).alias(
                "forecast_spend"
            ),
        )
    )
