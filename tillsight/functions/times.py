"""Calendar expressions over wall-clock times.

The shop's times carry no zone. Nothing here passes through a zoned timestamp, as ``date_trunc`` and
``unix_timestamp`` would, so results do not depend on the session's time zone or its summer time.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, make_dt_interval, month, quarter, year

from tillsight.functions.arithmetic import as_column

_PARTS_OF_YEAR = {"quarter": quarter, "month": month}


def timestamp_literal(text: str) -> Column:
    """A literal time. A date alone means its midnight."""
    return lit(text).cast("timestamp_ntz")


def created_in_range(
    *,
    after: str | None = None,
    before: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> Column:
    """Whether ``created_at`` is in a window: ``after`` and ``before`` exclude, ``start`` and ``end`` include.

    The bare column is compared, so the bounds reach the Parquet scan.
    """
    bounds = (
        (operator.gt, after),
        (operator.lt, before),
        (operator.ge, start),
        (operator.le, end),
    )
    tests = [
        compare(col("created_at"), timestamp_literal(bound))
        for compare, bound in bounds
        if bound is not None
    ]
    return reduce(operator.and_, tests, lit(True))


def period_keys(
    grain: str = "month", time: Column | str = "created_at"
) -> list[Column]:
    """The grouping columns ``year`` and either ``quarter`` or ``month``."""
    if grain not in _PARTS_OF_YEAR:
        raise ValueError(
            f"grain must be one of {sorted(_PARTS_OF_YEAR)}, not {grain!r}"
        )
    return [year(time).alias("year"), _PARTS_OF_YEAR[grain](time).alias(grain)]


def date_of(time: Column | str = "created_at") -> Column:
    """The calendar date of a time."""
    return as_column(time).cast("date")


def hour_start(time: Column | str = "created_at") -> Column:
    """The start of the clock hour in which a time lies."""
    return date_of(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole seconds from one time to a later one, rounded down."""
    return (as_column(later) - as_column(earlier)).cast("bigint")


def to_calendar_seconds(time: Column | str = "created_at") -> Column:
    """A time as whole seconds since the start of the calendar, for cutting it into equal spans."""
    return seconds_between(timestamp_literal("0001-01-01"), time)


def to_calendar_micros(time: Column | str = "created_at") -> Column:
    """A time as microseconds since the start of the calendar."""
    return (
        (as_column(time) - timestamp_literal("0001-01-01")).cast("decimal(18,6)")
        * 1_000_000
    ).cast("bigint")
