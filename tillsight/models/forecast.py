"""Daily session forecasts per channel, backtested against actuals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from tillsight.functions.arithmetic import zero_if_null
from tillsight.functions.labels import channel
from tillsight.functions.times import date_of
from tillsight.plans.lineage import materialize

_LEVEL_WEEKS = 4
_PROFILE_WEEKS = 52
# Prior weight, in sessions, for shrinking a channel's weekday profile toward the shop-wide profile.
_SHOP_PROFILE_WEIGHT = 2000


def _weekday_forecasts(history: DataFrame) -> DataFrame:
    """Forecast sessions per channel and weekday from daily counts with ``days_back >= 0``."""
    history_weeks = history.agg((F.max("days_back") + 1) / 7).scalar()
    level_weeks = greatest(least(history_weeks, lit(_LEVEL_WEEKS)), lit(1))

    def sum_recent_sessions(weeks: int) -> Column:
        return zero_if_null(F.sum(when(col("days_back") < 7 * weeks, col("sessions"))))

    # These windows run after aggregation, on one row per channel and weekday.
    channel_window = Window.partitionBy("channel")
    weekday_window = Window.partitionBy("weekday")
    shop_share = try_divide(
        "shop_sessions", F.sum("shop_sessions").over(channel_window)
    )
    weekly_level = F.sum("recent").over(channel_window) / level_weeks
    return (
        history.groupBy("channel", weekday("date").alias("weekday"))
        .agg(
            sum_recent_sessions(_LEVEL_WEEKS).alias("recent"),
            sum_recent_sessions(_PROFILE_WEEKS).alias("own_sessions"),
        )
        .withColumn("shop_sessions", F.sum("own_sessions").over(weekday_window))
        .withColumn("profile", col("own_sessions") + _SHOP_PROFILE_WEIGHT * shop_share)
        .select(
            "channel",
            "weekday",
            (
                weekly_level
                * try_divide("profile", F.sum("profile").over(channel_window))
            ).alias("forecast_sessions"),
        )
    )


def daily_sessions_forecast(sessions: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Return actual and forecast daily sessions per channel, holding out the last ``horizon_days`` days.

    The forecast is the channel's level over the last four weeks, distributed by a weekday profile from the
    last year. Yearly seasonality is not modelled, as one-off campaigns would be mistaken for seasonal peaks.
    """
    daily_counts = materialize(
        sessions.groupBy(channel(), date_of().alias("date")).agg(
            count("*").alias("sessions")
        )
    )
    cutoff_date = date_sub(daily_counts.agg(F.max("date")).scalar(), horizon_days)
    history = daily_counts.withColumn(
        "days_back", datediff(cutoff_date, "date")
    ).filter(col("days_back") >= 0)
    return (
        history.select("channel")
        .distinct()
        .withColumn("days_ahead", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("date", date_add(cutoff_date, "days_ahead"))
        .withColumn("weekday", weekday("date"))
        .join(_weekday_forecasts(history), ["channel", "weekday"], "left")
        .join(daily_counts, ["channel", "date"], "left")
        .select(
            "channel",
            col("date").alias("forecast_date"),
            zero_if_null("sessions").alias("actual_sessions"),
            zero_if_null("forecast_sessions").alias("forecast_sessions"),
        )
    )
