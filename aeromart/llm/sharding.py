"""Write shards in Hilbert curve order so that a filter on any of several metadata columns can skip most files.

Each dimension is quantized into equal-frequency cells, and the curve maps a row's cells to a single index. Exact
partition boundaries are computed from the metadata alone; full rows are then shuffled once, directly to their output
files. A shard is a contiguous range of the curve stored in files of bounded size, and an index records min/max
statistics for each file.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.llm.hilbert import hilbert_index
from aeromart.llm.tables import AliasedTable, search_sorted, sorted_array_literal
from aeromart.llm.workers import ship_library
from aeromart.operators.ordered import (
    sum_preceding,
    with_row_number,
    with_running_aggregates,
)
from aeromart.sources.scratch import materialize, scratch_scope

_SORT_KEY = ["curve", "tie"]


@dataclass(frozen=True)
class ShardLayout:
    """The number of `shards` and the clustering columns (`dimensions`), each quantized into 2 ** `bits` cells.

    Shards with more than `file_rows` rows are split across multiple files.
    """

    shards: int
    dimensions: Sequence[str]
    bits: int = 8
    file_rows: int = 100_000

    def __post_init__(self):
        if (
            self.shards < 1
            or not 0 < self.bits <= 16
            or not 0 < self.bits * len(self.dimensions) <= 63
        ):
            raise ValueError(
                "There must be a shard, a dimension, 1 to 16 bits for each and at most 63 in all"
            )


def write_shards(
    docs: DataFrame, path: str, layout: ShardLayout, id_column: str = "doc_id"
) -> DataFrame:
    """Write all rows to a new directory and return them as stored, with `shard`, `part` and `slot` columns.

    Shard row counts differ by at most one, even with duplicate metadata or ids. `slot` is the zero-based row index
    within a shard in curve order, and `part` is the file index. Rows within a cell are ordered by a hash of the id.
    Nulls sort first in each dimension. If there are fewer rows than shards, some shards are empty. Input columns are
    written unchanged, except that existing columns with those three names are overwritten.
    """
    spark = docs.sparkSession
    ship_library(spark)
    table = AliasedTable(docs)
    dimensions = [table.slot(name) for name in layout.dimensions]
    with scratch_scope(spark):
        sort_key = {
            "curve": _curve_index(table.rows, dimensions, layout.bits),
            "tie": F.xxhash64(table.slot(id_column)),
        }
        sharded_df = _assign_shards(table.rows.withColumns(sort_key), layout)
        output_df = table.restore(
            sharded_df, "slot", "shard", "part"
        ).sortWithinPartitions("shard", "part", "slot")
        output_df.write.parquet(
            f"{path}/rows", partitionBy=None if docs.isEmpty() else ["shard", "part"]
        )
    ranges = (
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in layout.dimensions
    )
    by_file = spark.read.parquet(f"{path}/rows").groupBy("shard", "part")
    by_file.agg(
        F.count("*").alias("rows"), F.struct(*ranges).alias("ranges")
    ).write.parquet(f"{path}/index")
    return read_shards(spark, path)


def find_matching_files(
    spark: SparkSession, path: str, filters: Mapping[str, tuple]
) -> DataFrame:
    """Return the index rows of files that may match `filters`, a mapping of dimension to inclusive (low, high) range."""
    overlaps = (
        (F.col("ranges")[name]["low"] <= high) & (F.col("ranges")[name]["high"] >= low)
        for name, (low, high) in filters.items()
    )
    return spark.read.parquet(f"{path}/index").filter(
        reduce(and_, overlaps, F.lit(True))
    )


def read_shards(
    spark: SparkSession, path: str, filters: Mapping[str, tuple] | None = None
) -> DataFrame:
    """Read all stored rows, or only those matching `filters`, using `find_matching_files` to prune files."""
    df = spark.read.parquet(f"{path}/rows")
    if not filters:
        return df
    file_key = F.concat_ws("/", "shard", "part")
    matching_keys = [
        row[0]
        for row in find_matching_files(spark, path, filters).select(file_key).collect()
    ]
    return df.filter(
        reduce(
            and_,
            (F.col(name).between(*bounds) for name, bounds in filters.items()),
            file_key.isin(matching_keys),
        )
    )


def _curve_index(df: DataFrame, dimensions: list[str], bits: int) -> Column:
    """Return each row's Hilbert index. A value's cell is determined by the midpoint rank of the rows that have it."""
    values = df.withColumn("axis", F.explode(F.lit(list(range(len(dimensions))))))
    values = values.withColumns(
        {
            name: F.when(F.col("axis") == i, F.col(name))
            for i, name in enumerate(dimensions)
        }
    )
    counts = materialize(
        values.groupBy("axis", *dimensions).agg(F.count("*").alias("rows"))
    )
    ranked = with_running_aggregates(
        counts, ["axis"], dimensions, before=sum_preceding(F.col("rows"))
    )
    cell = F.expr(f"(2 * before + rows) * {1 << bits - 1} div {max(1, df.count())}")
    min_values = (F.min_by(name, "before").alias(name) for name in dimensions)
    cells = materialize(ranked.groupBy("axis", cell.alias("cell")).agg(*min_values))

    def lookup_cell(axis: int, name: str) -> Column:
        lower_bounds = sorted_array_literal(
            cells.filter(F.col("axis") == axis).select(name, "cell")
        )
        insertion_point = search_sorted(
            lower_bounds, F.struct(name, F.lit(1 << bits).cast("long").alias("cell"))
        )
        return F.zeroifnull(F.get(lower_bounds, insertion_point - 1)["cell"])

    @F.arrow_udf("long")
    def compute_hilbert_index(coordinates: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                np.asarray(coordinates.flatten()).reshape(-1, len(dimensions)), bits
            )
        )

    return compute_hilbert_index(
        F.array(*(lookup_cell(axis, name) for axis, name in enumerate(dimensions)))
    )


def _assign_shards(df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Add `shard`, `part` and `slot`. With N rows in R sorted runs, one per file, run r starts at rank ceil(r * N / R)."""
    num_rows = df.count()
    parts_per_shard = max(1, ceil(num_rows / layout.shards / layout.file_rows))
    num_runs = layout.shards * parts_per_shard

    def get_start_rank(run_expr: str) -> Column:
        return F.expr(
            f"(CAST({run_expr} AS decimal(38)) * {num_rows} + {num_runs - 1}) div {num_runs}"
        )

    def get_run_id(rank_expr: str) -> Column:
        return F.expr(
            f"CAST(CAST({rank_expr} AS decimal(38)) * {num_runs} div {max(1, num_rows)} AS int)"
        )

    keys = materialize(df.groupBy(*_SORT_KEY).agg(F.count("*").alias("copies")))
    keys = with_running_aggregates(
        keys, [], _SORT_KEY, before=sum_preceding(F.col("copies"))
    )
    keys = keys.withColumn("run", get_run_id("before + copies - 1"))
    boundary_keys = materialize(keys.filter(get_start_rank("run") >= F.col("before")))
    bounds = sorted_array_literal(boundary_keys.select(*_SORT_KEY, "run"))
    run_id = F.get(
        bounds,
        search_sorted(bounds, F.struct(*_SORT_KEY, F.lit(num_runs).alias("run"))) - 1,
    )["run"]
    assigned_df = df.withColumn("run", run_id)

    # When rows with the same key span a boundary, row numbers are needed to decide which run each belongs to.
    split_keys = F.broadcast(
        boundary_keys.filter(get_run_id("before") < F.col("run")).select(
            *_SORT_KEY, "before"
        )
    )
    if not split_keys.isEmpty():
        tied_df = materialize(
            df.join(split_keys, _SORT_KEY).withColumn(
                "serial", F.monotonically_increasing_id()
            )
        )
        tied_df = with_row_number(
            tied_df, _SORT_KEY, ["serial"], "copy", start=0
        ).withColumn("run", get_run_id("before + copy"))
        assigned_df = assigned_df.join(split_keys, _SORT_KEY, "left_anti").unionByName(
            tied_df.select(*assigned_df.columns)
        )

    assigned_df = assigned_df.repartitionById(num_runs, "run")
    assigned_df = assigned_df.selectExpr(
        "*",
        f"int(run div {parts_per_shard}) AS shard",
        f"run % {parts_per_shard} AS part",
    )
    offset_in_run = (
        F.row_number().over(Window.partitionBy("run").orderBy(*_SORT_KEY)) - 1
    )
    return assigned_df.withColumn(
        "slot",
        get_start_rank("run")
        - get_start_rank(f"shard * {parts_per_shard}")
        + offset_in_run,
    )
