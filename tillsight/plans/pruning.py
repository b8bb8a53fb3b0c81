"""Range predicates implied by a join, made explicit so that they prune rows before any aggregation or shuffle.

They are correct for any data. They are effective because IDs tend to increase over time, so related
rows are clustered together.
"""

import heapq
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, shiftright
from pyspark.sql.types import IntegralType

from tillsight.functions.times import to_calendar_seconds

# An ID, or a date or timestamp as a string with the same sort order.
Bound = int | str

_CELLS = 2**14
_MAX_RANGES = 32


def within_id_range(df: DataFrame, cohort: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ID is between the cohort's minimum and maximum, without triggering an action."""
    return df.filter(
        col(key).between(
            cohort.agg(F.min(key)).scalar(), cohort.agg(F.max(key)).scalar()
        )
    )


def to_ordinal(df: DataFrame, col_name: str) -> Column:
    """Convert an ID, date or timestamp column to an integer using a non-decreasing mapping."""
    if isinstance(df.schema[col_name].dataType, IntegralType):
        return col(col_name).cast("long")
    return to_calendar_seconds(col(col_name).cast("timestamp_ntz"))


def as_bound(value: int | date | None) -> Bound | None:
    return str(value) if isinstance(value, date) else value


@dataclass(frozen=True)
class Cover:
    """A small set of ranges covering every value of an ID, date or timestamp column.

    The ranges exclude the widest gaps, such as those between a batch's recent and late-arriving rows.
    """

    name: str
    sql_type: str
    ranges: list[tuple[Bound, Bound]]
    has_null: bool

    @classmethod
    def of(cls, df: DataFrame, name: str) -> "Cover":
        """Split the column's range into a bounded number of buckets, and merge the non-empty ones into ranges."""
        ordinal = to_ordinal(df, name)
        min_value, max_value, null_count = df.agg(
            F.min(ordinal), F.max(ordinal), count_if(ordinal.isNull())
        ).first()
        bounds = []
        if min_value is not None:
            bucket = shiftright(
                ordinal, ((max_value - min_value) // _CELLS).bit_length()
            ).alias("cell")
            bucket_ranges = df.groupBy(bucket).agg(
                F.min(name).alias("low"), F.max(name).alias("high")
            )
            ranges = sorted(bucket_ranges.dropna().collect())
            gaps = [
                (left.high, right.low)
                for left, right in pairwise(ranges)
                if right.cell > left.cell + 1
            ]
            widest = sorted(
                heapq.nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
            )
            bounds = list(
                map(
                    as_bound,
                    [
                        ranges[0].low,
                        *(bound for gap in widest for bound in gap),
                        ranges[-1].high,
                    ],
                )
            )
        return cls(
            name,
            df.schema[name].dataType.simpleString(),
            list(zip(bounds[::2], bounds[1::2])),
            null_count > 0,
        )

    def overlaps(self, low: Bound, high: Bound) -> bool:
        return any(low <= end and start <= high for start, end in self.ranges)

    def holds(self) -> Column:
        """Return a predicate matching nulls and covered values. Literal bounds allow pushdown to the Parquet scan."""
        column = f"`{self.name}`"
        as_type = f"AS {self.sql_type}"
        terms = [
            f"{column} BETWEEN CAST('{low}' {as_type}) AND CAST('{high}' {as_type})"
            for low, high in self.ranges
        ]
        return expr(" OR ".join([f"{column} IS NULL", *terms]))


def covering_range_filter(df: DataFrame, col_name: str) -> Column:
    """Build a range predicate from the ``Cover`` of the column's values."""
    return Cover.of(df, col_name).holds()
