"""Exact decimal arithmetic for monetary sums and ratios.

Ratios are divided and rounded as decimals, because binary floating point rounds ties such as
57/800 = 0.07125 incorrectly. Division by zero returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(22, 2)
RATE = DecimalType(18, 4)
MONEY_PER_UNIT = DecimalType(26, 6)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def ratio(
    numerator: Column | str, denominator: Column | str, result_type: DecimalType = RATE
) -> Column:
    """Divide a count or monetary amount by a count, rounding half up to the scale of ``result_type``."""
    return F.round(
        try_divide(as_column(numerator).cast(MONEY), denominator), result_type.scale
    ).cast(result_type)


def money_per(amount: Column | str, count: Column | str) -> Column:
    """Return the amount per order, session or refund, rounded to six decimal places."""
    return ratio(amount, count, MONEY_PER_UNIT)


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum monetary amounts, returning 0 if there are none."""
    return zero_if_null(money_sum(amount))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def margin() -> Column:
    """Return price minus cost for an order or item, or null if either is null."""
    return col("price_usd") - col("cogs_usd")
