"""Range partitioning for stored tables: each directory holds a known range of an id, date or timestamp column."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_percentile, bool_or, count, isnull, lit

from tillsight.plans.pruning import Bound, Cover, as_bound, to_ordinal
from tillsight.plans.slices import with_bucket_index

RANGE_COLUMN = "key_range"
_MAX_RANGES_PER_WRITE = 1024


class Partition(NamedTuple):
    """A partition's path, row count and min/max statistics. If ``rows`` is None, no statistics are available."""

    path: str
    rows: int | None = None
    low: Bound | None = None
    high: Bound | None = None
    has_null: bool = False

    def may_hold(self, key_ranges: Cover) -> bool:
        if self.rows is None or (self.has_null and key_ranges.has_null):
            return True
        return self.low is not None and key_ranges.overlaps(self.low, self.high)

    def may_overlap(self, other: "Partition") -> bool:
        if (
            self.rows is None
            or other.rows is None
            or (self.has_null and other.has_null)
        ):
            return True
        return (
            self.low is not None
            and other.low is not None
            and self.low <= other.high
            and other.low <= self.high
        )


def assign_range_partitions(
    df: DataFrame, column: str, stored_row_count: int, write_dir: str
) -> tuple[DataFrame, list[Partition]]:
    """Return the rows with a range index column added, and metadata for their partitions under ``write_dir``.

    Ranges have roughly equal row counts. Their size and number both grow with the square root of the table's row count.
    """
    ordinal = to_ordinal(df, column)
    row_count = df.count()
    num_ranges = min(
        math.ceil(row_count / (32 * math.sqrt(max(row_count, stored_row_count, 1)))),
        _MAX_RANGES_PER_WRITE,
    )
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    # A single task merges the quantile sketches, so coalesce to keep their number from growing with the input.
    coalesced = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    quantiles = (
        coalesced.agg(approx_percentile(ordinal, probabilities)).first()[0]
        if probabilities
        else None
    )
    boundaries = sorted(set(quantiles or []))
    with_boundaries = df.withColumns({"_cuts": lit(boundaries), "_at": ordinal})
    bucketed = with_bucket_index(
        with_boundaries, "_cuts", "_at", len(boundaries), RANGE_COLUMN
    ).drop("_cuts", "_at")
    stats = bucketed.groupBy(RANGE_COLUMN).agg(
        count("*"), F.min(column), F.max(column), bool_or(isnull(column))
    )
    return bucketed, [
        Partition(
            f"{write_dir}/{RANGE_COLUMN}={range_index}",
            size,
            as_bound(low),
            as_bound(high),
            has_null,
        )
        for range_index, size, low, high, has_null in stats.collect()
    ]
