"""Month-over-month product margin variance analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    lit,
    month,
    nullif,
    trunc,
    when,
    year,
)

from tillsight.functions.arithmetic import MONEY, money_sum_or_zero, zero_if_null
from tillsight.functions.times import date_of
from tillsight.plans.lineage import materialize

_METRIC_COLUMNS = ("items_sold", "revenue", "cost")


def _change_from_prior_mean(amount_col: str) -> Column:
    """Return the amount minus this month's volume valued at the prior month's mean per item.

    Returns 0 if either month had no sales. Uses integer division on cents so that rounding half away from zero
    stays exact for large sums.
    """
    prior_items = nullif("prior_items_sold", lit(0))
    numerator_cents = (
        (col(amount_col) * prior_items - col(f"prior_{amount_col}") * col("items_sold"))
        * 100
    ).cast("decimal(36,0)")
    rounded_cents = call_function(
        "div", 2 * F.abs(numerator_cents) + prior_items, 2 * prior_items
    )
    return zero_if_null(
        when(numerator_cents < 0, -rounded_cents).otherwise(rounded_cents).cast(MONEY)
        / 100
    ).cast(MONEY)


def margin_change_breakdown(items: DataFrame) -> DataFrame:
    """Compute each product's monthly margin and decompose its change into volume, price and cost effects.

    Items with a null price or cost are ignored. A product also gets a row for the month after its last sale.
    """
    monthly = materialize(
        items.dropna(subset=["price_usd", "cogs_usd"])
        .groupBy("product_id", trunc(date_of(), "month").alias("first_day"))
        .agg(
            count("*").alias("items_sold"),
            F.sum("price_usd").alias("revenue"),
            F.sum("cogs_usd").alias("cost"),
        )
    )
    shifted_monthly = monthly.withColumn("first_day", add_months("first_day", 1))
    prior_monthly = shifted_monthly.withColumnsRenamed(
        {name: f"prior_{name}" for name in _METRIC_COLUMNS}
    )
    margin = col("revenue") - col("cost")
    prior_margin = col("prior_revenue") - col("prior_cost")
    price_effect = _change_from_prior_mean("revenue")
    cost_effect = -_change_from_prior_mean("cost")
    return (
        monthly.unionByName(prior_monthly, allowMissingColumns=True)
        .filter(col("first_day") <= monthly.agg(F.max("first_day")).scalar())
        .groupBy(
            "product_id",
            year("first_day").alias("year"),
            month("first_day").alias("month"),
        )
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("items_sold", "prior_items_sold")
            ),
            *(
                money_sum_or_zero(name).alias(name)
                for name in ("revenue", "cost", "prior_revenue", "prior_cost")
            ),
        )
        .select(
            *("product_id", "year", "month", *_METRIC_COLUMNS),
            margin.cast(MONEY).alias("margin"),
            "prior_items_sold",
            prior_margin.cast(MONEY).alias("prior_margin"),
            (margin - prior_margin - price_effect - cost_effect)
            .cast(MONEY)
            .alias("volume_effect"),
            price_effect.alias("price_effect"),
            cost_effect.alias("cost_effect"),
        )
    )
