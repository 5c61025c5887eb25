"""Skew detection: find hot groups that are too large for one task.

A small sample of the key columns identifies the hot groups and their slice boundaries. It affects only partitioning:
operators that use it return the same rows regardless of what was sampled.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.operators.layout import literal_struct_array, create_literal_df
from aeromart.sources.scratch import materialize

# A slice is the part of a hot group processed by one task. This setting controls its minimum row count.
MIN_SLICE_ROWS_SETTING = "spark.aeromart.minSliceRows"
MIN_SLICE_ROWS = 16_000
SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16

_BOUNDARY_SELECTOR = slice(SAMPLES_PER_SLICE, None, SAMPLES_PER_SLICE)
_MAX_LITERAL_BOUNDARIES = 64


@dataclass(frozen=True)
class KeySample:
    """A sample of about `SAMPLES_PER_SLICE` rows per slice, capped at `MAX_SLICES` slices regardless of table size."""

    rows: Sequence[dict] = ()
    table_size: int | None = None

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], row_count: int | None = None
    ) -> "KeySample":
        """Sample `columns`. Without `row_count`, `df` is scanned twice and should be materialized or cheap to read."""
        conf = df.sparkSession.conf
        row_count = df.count() if row_count is None else row_count
        num_slices = min(
            int(conf.get("spark.sql.shuffle.partitions")) * SLICES_PER_PARTITION,
            row_count // int(conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
            MAX_SLICES,
        )
        if num_slices < 2:
            return cls((), row_count)
        sampled = df.select(*dict.fromkeys(columns)).sample(
            min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0
        )
        return cls(
            [
                json.loads(row[0])
                for row in sampled.select(F.to_json(F.struct("*"))).collect()
            ],
            row_count,
        )

    def hot_groups(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame | None:
        """Return the groups that span multiple slices, with the slice count in `_slices`, or None if there are none."""
        slice_counts = [
            (*key, len(group_rows) // SAMPLES_PER_SLICE)
            for key, group_rows in self._hot(group_cols)
        ]
        return (
            create_literal_df(
                df.sparkSession,
                slice_counts,
                _get_column_types(df, group_cols) | {"_slices": "int"},
            )
            if slice_counts
            else None
        )

    def slicer(
        self, df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that adds `_slice`, a range partition index that follows each hot group's sort order.

        Rows are assigned by binary search over the sampled boundaries. Large literals slow down query planning, so
        only the coarse boundaries are inlined; the fine boundaries between them come from a broadcast table.
        """
        schema = _get_column_types(df, [*group_cols, *order])
        boundaries = [
            row
            for _, group_rows in self._hot(group_cols)
            for row in _sort_nulls_first(group_rows, schema)[_BOUNDARY_SELECTOR]
        ]
        boundaries = [
            [row.get(name) for name in schema]
            for row in _sort_nulls_first(boundaries, schema)
        ]
        stride = len(boundaries) // _MAX_LITERAL_BOUNDARIES + 1
        sort_key = F.struct(*schema)
        coarse_boundaries = F.sort_array(
            literal_struct_array(boundaries[stride - 1 :: stride], schema)
        )
        assign_coarse_slices = partial(
            _with_bisect_index,
            name="_slice",
            values=coarse_boundaries,
            length=len(boundaries) // stride,
            limit=sort_key,
        )
        if stride == 1:
            return assign_coarse_slices

        indexed_boundaries = [
            (*boundary, i // stride) for i, boundary in enumerate(boundaries)
        ]
        fine_boundaries = create_literal_df(
            df.sparkSession, indexed_boundaries, schema | {"_slice": "int"}
        )
        fine_boundaries = materialize(
            fine_boundaries.groupBy("_slice").agg(
                F.sort_array(F.collect_list(sort_key)).alias("_cuts")
            )
        )

        def assign_fine_slices(rows: DataFrame) -> DataFrame:
            joined = assign_coarse_slices(rows).join(
                F.broadcast(fine_boundaries), "_slice", "left"
            )
            indexed = _with_bisect_index(
                joined, "_fine", F.col("_cuts"), stride, sort_key
            )
            return indexed.select(
                *rows.columns,
                (F.col("_slice") * stride + F.col("_fine")).alias("_slice"),
            )

        return assign_fine_slices

    def _hot(self, group_cols: Sequence[str]) -> list[tuple[tuple, list[dict]]]:
        rows_by_key = defaultdict(list)
        for row in self.rows:
            rows_by_key[tuple(row.get(name) for name in group_cols)].append(row)
        return [
            (key, rows)
            for key, rows in rows_by_key.items()
            if len(rows) >= 2 * SAMPLES_PER_SLICE
        ]


# An empty sample that skips skew detection when groups are known to be small.
NO_HOT_GROUPS = KeySample()


def _get_column_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    dtypes = dict(df.dtypes)
    return {name: dtypes[name] for name in columns}


def _sort_nulls_first(rows: list[dict], columns: Iterable[str]) -> list[dict]:
    return sorted(
        rows,
        key=lambda row: [
            (row.get(name) is not None, row.get(name)) for name in columns
        ],
    )


def _with_bisect_index(
    rows: DataFrame, name: str, values: Column, length: int, limit: Column
) -> DataFrame:
    """Add the count of entries <= `limit` in a sorted array. The binary search is unrolled to allow code generation."""
    index = F.lit(0)
    for bit in reversed(range(max(length, 1).bit_length())):
        candidate = index + (1 << bit)
        rows = rows.withColumn(
            name,
            F.when(F.get(values, candidate - 1) <= limit, candidate).otherwise(index),
        )
        index = F.col(name)
    return rows
