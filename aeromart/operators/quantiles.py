"""Exact medians and percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.operators.ordered import (
    sum_following,
    sum_preceding,
    with_running_aggregates,
)
from aeromart.operators.skew import KeySample


def with_ranks(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sample: KeySample | None = None,
) -> DataFrame:
    """Add the cumulative counts `smaller` and `larger` that `median` and `percentile` require.

    `histogram` should be materialized and have one row with a `count` per group and value. Unlike Spark's built-in
    exact percentiles, running totals do not collect all distinct values of a group in one task.
    """
    count = F.col("count")
    return with_running_aggregates(
        histogram,
        group_cols,
        [value_col],
        sample,
        smaller=sum_preceding(count),
        larger=sum_following(count),
    )


def median(value_col: str) -> Column:
    """Return the exact median: the mean of the one or two values with at most half of the group on either side."""
    middle_value = F.when(
        F.abs(F.col("smaller") - F.col("larger")) <= F.col("count"), F.col(value_col)
    )
    return F.min(middle_value) / 2 + F.max(middle_value) / 2


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile: the smallest value with at least `percent`% of the group at or below it."""
    cumulative_count = F.col("smaller") + F.col("count")
    return F.min(
        F.when(
            cumulative_count * 100 >= (cumulative_count + F.col("larger")) * percent,
            F.col(value_col),
        )
    )
