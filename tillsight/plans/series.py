"""Time series helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when


def fill_gaps(
    totals: DataFrame,
    key: str,
    period: str,
    last_period: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Fill in each key's missing dates or month numbers, from its first period through ``last_period``.

    ``totals`` must have at most one row per key and period. Each row is exploded to fill the gap before the
    next, with 0 in ``measures`` for new rows. This avoids a calendar join and keeps the result partitioned by key.
    """
    next_period = lead(period).over(Window.partitionBy(key).orderBy(period))
    is_original = col("filled_step") == col(period)
    return (
        totals.withColumn("gap_end", coalesce(next_period - 1, last_period))
        .withColumn("filled_step", explode(sequence(period, "gap_end")))
        .withColumns(
            {name: when(is_original, col(name)).otherwise(0) for name in measures}
        )
        .withColumn(period, col("filled_step"))
        .select(*totals.columns)
    )
