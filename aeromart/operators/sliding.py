"""Sliding time windows with bounded partition sizes, even for hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.times import MINUTES_PER_DAY, epoch_minutes


def with_sliding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    start: int,
    end: int,
    **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates over a window of `start` to `end` minutes around each row, where `start` <= 0 <= `end`.

    Rows must be unique by key and minute. The window is partitioned by day, and rows near midnight are replicated to
    the adjacent day that needs them, so a partition never holds much more than one day of data.
    """

    def day_index(offset: int) -> Column:
        return F.floor((F.col("_minute") - offset) / MINUTES_PER_DAY)

    window = (
        Window.partitionBy(*keys, "_day").orderBy("_minute").rangeBetween(start, end)
    )
    return (
        rows.withColumn("_minute", epoch_minutes(F.col(time)))
        .withColumn("_day", F.explode(F.sequence(day_index(end), day_index(start))))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(F.col("_day") == day_index(0))
        .drop("_minute", "_day")
    )
