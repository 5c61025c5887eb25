"""Row numbers, running totals and previous/next values within groups of any size.

A plain window sorts each group in one task. Here a hot group is range-partitioned into slices by its sort order. The
window runs within each slice, and its result is combined with the partial aggregates of the preceding slices. A row's
slice depends only on its own values, so a retried task computes the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aeromart.operators.dedupe import null_safe_join_condition
from aeromart.operators.skew import KeySample


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows of a group, excluding the current row.

    `fold` is the window function. `summarize(value, position)` computes the partial aggregate of a whole slice, and
    `combine(local, carry)` merges the result within the row's slice with that of the preceding or following slices.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def sum_preceding(value: Column) -> RunningAggregate:
    """Sum `value` over all preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def sum_following(value: Column) -> RunningAggregate:
    """Sum `value` over all following rows, or 0 if there are none."""
    return replace(sum_preceding(value), looks_ahead=True)


def max_preceding(value: Column) -> RunningAggregate:
    """Take the maximum of `value` over all preceding rows."""
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), F.greatest)


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null value before the current row."""
    return RunningAggregate(
        value,
        _last_non_null,
        lambda v, position: F.max_by(v, F.when(v.isNotNull(), position)),
        F.coalesce,
    )


def first_after(value: Column) -> RunningAggregate:
    """Take the first non-null value after the current row."""
    return RunningAggregate(
        value,
        _last_non_null,
        lambda v, position: F.min_by(v, F.when(v.isNotNull(), position)),
        F.coalesce,
        looks_ahead=True,
    )


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    sample: KeySample | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns within each group, in ascending `order` with nulls first.

    `order` must uniquely identify the rows within a group. Rows in hot groups are read twice. If no `sample` of the
    group and order columns is given, `rows` is sampled and should be materialized.
    """
    sample = sample or KeySample.of(rows, [*group_cols, *order])
    hot_keys = sample.hot_groups(rows, group_cols)
    if group_cols and hot_keys is None:
        return _with_window_aggregates(rows, group_cols, order, aggregates)
    assign_slices = sample.slicer(rows, group_cols, order)
    slice_key = [*group_cols, "_slice"]
    local_aggregates = _with_window_aggregates(
        assign_slices(rows), slice_key, order, aggregates
    )
    if hot_keys is None:
        return local_aggregates.drop("_slice")

    hot_rows = rows.alias("member")
    if group_cols:
        hot_rows = hot_rows.join(
            F.broadcast(hot_keys).alias("hot"),
            null_safe_join_condition("member", "hot", group_cols),
            "left_semi",
        )
    # One row per slice of a hot group, so the sample's fixed size bounds this broadcast.
    carry_aggregates = (
        assign_slices(hot_rows)
        .groupBy(*slice_key)
        .agg(
            *(
                agg.summarize(agg.value, F.struct(*order)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg.fold(F.col(name)).over(_frame(agg, group_cols, ["_slice"]))
                for name, agg in aggregates.items()
            }
        )
    )
    joined = local_aggregates.alias("near").join(
        F.broadcast(carry_aggregates).alias("far"),
        null_safe_join_condition("near", "far", slice_key),
        "left",
    )
    return joined.select(
        *(f"near.{name}" for name in rows.columns if name not in aggregates),
        *(
            agg.combine(F.col(f"near.{name}"), F.col(f"far.{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    name: str,
    sample: KeySample | None = None,
    start: int = 1,
) -> DataFrame:
    """Add consecutive 64-bit row numbers within each group, or across the whole table if `group_cols` is empty."""
    numbered = with_running_aggregates(
        rows, group_cols, order, sample, **{name: sum_preceding(F.lit(1))}
    )
    return numbered.withColumn(name, F.col(name) + start)


def _with_window_aggregates(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window_exprs = {
        name: agg.fold(agg.value).over(_frame(agg, partition_cols, order))
        for name, agg in aggregates.items()
    }
    return rows.withColumns(
        {
            name: aggregates[name].combine(value, F.lit(None))
            for name, value in window_exprs.items()
        }
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _frame(
    aggregate: RunningAggregate, partition_cols: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    # Spark evaluates frames ending at UNBOUNDED FOLLOWING in quadratic time, so reverse the sort to look ahead.
    direction = F.desc if aggregate.looks_ahead else F.asc
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
