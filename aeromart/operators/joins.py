"""Joins that handle key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions.times import minutes_between
from aeromart.operators.dedupe import null_safe_join_condition
from aeromart.operators.layout import union_all
from aeromart.operators.ordered import first_after, last_before, with_running_aggregates
from aeromart.operators.skew import KeySample
from aeromart.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 8 << 20
_NUMBERS_PER_ARRAY = 4096


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the JSON-serialized size of `df` is at most `limit_bytes`."""
    return (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= limit_bytes


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("record_id",),
    sample: KeySample | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting each hot key of `left` to spread it over several tasks.

    Left rows are salted with a hash of `spread_by`. Only right rows with hot keys are replicated, once per salt.
    If no key `sample` is given, `left` is sampled and should be materialized.
    """
    hot_keys = (sample or KeySample.of(left, keys)).hot_groups(left, keys)
    if hot_keys is None:
        return left.join(right, list(keys), how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.alias("side").join(
            F.broadcast(hot_keys).alias("hot"),
            null_safe_join_condition("side", "hot", keys),
            "left",
        )
        return joined.select("side.*", salt.alias("_salt"))

    num_salts = F.coalesce("hot._slices", F.lit(1))
    salted_left = with_salt(
        left,
        F.pmod(F.xxhash64(*(f"side.{name}" for name in spread_by)), num_salts).cast(
            "int"
        ),
    )
    replicated_right = with_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str] = ("record_id",),
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left join to a lookup table, using a broadcast join if it fits in `limit_bytes` and a salted join otherwise."""
    if fits_broadcast(lookup, limit_bytes):
        return left.join(F.broadcast(lookup), list(keys), "left")
    return salted_join(left, lookup, keys, "left", spread_by=spread_by)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    *,
    forward: bool = False,
    within_minutes: int | None = None,
    spread_by: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Add a `match` struct to each left row with the non-key columns of the nearest right row at or before its time.

    With `forward`, match the nearest row at or after its time. `right` must be unique by key and time; null keys and
    times never match. Both sides are unioned and sorted by time, which avoids generating candidate pairs.
    """
    payload = F.struct(*(name for name in right.columns if name not in keys))
    right_events = right.dropna(subset=[*keys, right_time_col]).select(
        *keys,
        F.col(right_time_col).alias("_time"),
        F.lit(forward).alias("_side"),
        payload.alias("_offer"),
    )
    left_events = left.withColumns(
        {"_time": F.col(left_time_col), "_side": F.lit(not forward)}
    )
    nearest = first_after if forward else last_before
    timeline = with_running_aggregates(
        materialize(union_all(left_events, right_events)),
        keys,
        ["_time", "_side", *spread_by],
        match=nearest(F.col("_offer")),
    )
    gap_minutes = F.abs(
        minutes_between(F.col("_time"), F.col(f"match.{right_time_col}"))
    )
    within_tolerance = (
        gap_minutes.isNotNull()
        if within_minutes is None
        else gap_minutes <= within_minutes
    )
    left_rows = timeline.filter(F.col("_side") != forward)
    return left_rows.select(
        *left.columns, F.when(within_tolerance, F.col("match")).alias("match")
    )


def full_outer_join_all(key: str, *dfs: DataFrame) -> DataFrame:
    """Perform a null-safe full outer join in one shuffle. Each DataFrame must have at most one row per key."""
    combined = union_all(*dfs)
    return combined.groupBy(key).agg(
        *(F.max(name).alias(name) for name in combined.columns if name != key)
    )


def explode_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last`, inclusive.

    Ranges are split into chunks to bound memory use, and the chunks are repartitioned before they are expanded.
    """
    chunks = df.filter(first <= last).withColumn(
        name, F.explode(F.sequence(first, last, F.lit(_NUMBERS_PER_ARRAY)))
    )
    chunks = chunks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    chunk_end = F.least(F.col(name) + _NUMBERS_PER_ARRAY - 1, last)
    return chunks.withColumn(name, F.explode(F.sequence(F.col(name), chunk_end)))
