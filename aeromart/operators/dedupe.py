"""Deduplication and top-N selection by key. All key comparisons are null-safe.

Spark pushes a filter on `row_number` below the shuffle as a per-key limit in each map task. A key with billions of
duplicates therefore reaches its reducer as a few rows per map task, and unused columns are still pruned from the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.operators.key_filter import KeyFilter
from aeromart.operators.layout import union_all
from aeromart.sources.scratch import materialize

MAX_BROADCAST_HASHES = 1_000_000


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`."""
    # Putting the key hash first lets the sort compare one number instead of several strings.
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = ("record_id",)
) -> DataFrame:
    """Keep the first row per key by `order`; `dropDuplicates` would keep an arbitrary one."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Keep the last row per key by `order`."""
    return keep_first(rows, keys, [F.desc(name) for name in order])


def deduplicate_mostly_unique(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("record_id",),
    eager: bool = False,
) -> DataFrame:
    """Apply `keep_first` to materialized rows with few duplicates, shuffling only a hash for most unique keys.

    If `eager`, duplicate keys are computed once up front instead of in every job that reads the result.
    """
    duplicate_filter = KeyFilter.of_repeated(rows, keys)
    if eager:
        duplicate_filter = duplicate_filter.stored()
    return duplicate_filter.others(rows).union(
        keep_first(duplicate_filter.passing(rows), keys, order)
    )


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    return F.expr(
        " AND ".join(f"{left_alias}.`{key}` <=> {right_alias}.`{key}`" for key in keys)
    )


def filter_by_key_hash(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    size: int | None = None,
    exact: bool = True,
) -> DataFrame:
    """Keep rows whose 64-bit key hash appears in `lookup`, which has at most `size` rows.

    Rows are filtered during the scan, so a load does not shuffle the full history. With `exact=False`, false positives
    may remain and `rows` is never shuffled. If `size` is omitted, `lookup` is counted and should be materialized.
    """
    hashes = lookup.select(F.xxhash64(*keys).alias("_hash"))
    if (lookup.count() if size is None else size) <= MAX_BROADCAST_HASHES:
        hashes = F.broadcast(hashes)
    else:
        rows = KeyFilter.of(lookup, keys).passing(rows)
        if not exact:
            return rows
        # Materializing the distinct hashes leaves a plain join, whose skewed partitions AQE can split.
        hashes = materialize(hashes.distinct())
    return rows.join(hashes, F.xxhash64(*keys) == F.col("_hash"), "left_semi")


def get_new_rows(
    batch: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("record_id",),
    batch_size: int | None = None,
) -> DataFrame:
    """Return the first row for each key in `batch` that is not already in `existing`.

    Given `batch_size`, an upper bound on the batch's row count, `existing` is prefiltered with `filter_by_key_hash`.
    """
    existing_keys = (
        existing.select(*keys)
        if batch_size is None
        else filter_by_key_hash(existing.select(*keys), batch, keys, batch_size)
    )
    combined = union_all(
        batch.withColumn("_is_new", F.lit(True)),
        existing_keys.withColumn("_is_new", F.lit(False)),
    )
    return (
        deduplicate_mostly_unique(combined, keys, ["_is_new", *order])
        .filter("_is_new")
        .drop("_is_new")
    )
