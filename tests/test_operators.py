"""Tests that compare the generic operators with brute-force results on skewed data."""

import random
import statistics
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aeromart.operators import ordered, quantiles
from aeromart.operators.dedupe import keep_first, get_new_rows
from aeromart.operators.joins import asof_join, explode_range, lookup_join, salted_join
from aeromart.operators.skew import NO_HOT_GROUPS, KeySample
from aeromart.operators.sliding import with_sliding_aggregates
from tests.comparing import assert_same_rows, collect_column, collect_rows

SCHEMA = "record_id bigint, key string, time timestamp_ntz, value bigint"
START = datetime(2024, 3, 9, 20)


def make_skewed_rows(count: int, seed: int = 0) -> list[dict]:
    rng = random.Random(seed)
    return [
        {
            "record_id": i,
            "key": rng.choice(["hot"] * 6 + [None] * 2 + ["", f"k{i % 9}"]),
            "time": START + timedelta(minutes=rng.randrange(600)),
            "value": rng.choice([None, None, None, rng.randrange(-5, 20)]),
        }
        for i in rng.sample(range(10 * count), count)
    ]


def make_df(spark, rows: list[dict], schema: str = SCHEMA):
    columns = [field.split()[0] for field in schema.split(", ")]
    return spark.createDataFrame(
        pa.table({name: [row[name] for row in rows] for name in columns}), schema
    )


def deduplicate_by_key_and_time(rows: list[dict]) -> list[dict]:
    return list({(row["key"], row["time"]): row for row in rows}.values())


UNREPRESENTATIVE_SAMPLE = KeySample(
    [{"key": key, "record_id": -i} for key in ("k1", "absent") for i in range(100)]
)
DENSE_SAMPLE = KeySample(
    [row | {"time": row["time"].isoformat()} for row in make_skewed_rows(20_000)]
)


@pytest.mark.parametrize("group", [["key"], []])
@pytest.mark.parametrize(
    "sample",
    [None, NO_HOT_GROUPS, UNREPRESENTATIVE_SAMPLE, DENSE_SAMPLE],
    ids=["own", "none", "misleading", "dense"],
)
def test_running_aggregates_are_independent_of_key_sample(spark, group, sample):
    rows = make_skewed_rows(700)
    value_col = F.col("value")
    result_df = ordered.with_running_aggregates(
        make_df(spark, rows),
        group,
        ["time", "record_id"],
        sample,
        before=ordered.sum_preceding(value_col),
        after=ordered.sum_following(value_col),
        highest=ordered.max_preceding(value_col),
        previous=ordered.last_before(F.when(value_col > 17, value_col)),
        following=ordered.first_after(value_col),
    )

    sorted_rows = sorted(rows, key=lambda row: (row["time"], row["record_id"]))

    def build_expected_row(index: int, row: dict) -> dict:
        preceding, following = (
            [
                other["value"]
                for other in window_rows
                if other["value"] is not None and all(other[k] == row[k] for k in group)
            ]
            for window_rows in (sorted_rows[:index], sorted_rows[index + 1 :])
        )
        return row | {
            "before": sum(preceding),
            "after": sum(following),
            "highest": max(preceding, default=None),
            "previous": next((v for v in reversed(preceding) if v > 17), None),
            "following": next(iter(following), None),
        }

    assert_same_rows(
        collect_rows(result_df),
        [build_expected_row(index, row) for index, row in enumerate(sorted_rows)],
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_gapless_regardless_of_partitioning(spark, partitions):
    df = make_df(spark, make_skewed_rows(900)).repartition(partitions)
    numbered_df = ordered.with_row_number(df, [], ["record_id"], "n", start=2**40)
    assert collect_column(numbered_df, "n") == list(range(2**40, 2**40 + 900))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text(max_size=3), min_size=80, max_size=200))
def test_strings_are_numbered_in_code_point_order(spark, texts):
    df = make_df(
        spark,
        [{"record_id": i, "key": text} for i, text in enumerate(texts)],
        "record_id bigint, key string",
    )
    numbered_df = ordered.with_row_number(df, [], ["key", "record_id"], "n")
    assert collect_column(numbered_df, "key", order="n") == sorted(
        texts, key=lambda text: (text is not None, text or "")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, how):
    left_df = make_df(spark, make_skewed_rows(600))
    right_df = make_df(spark, make_skewed_rows(8, seed=3)).select(
        "key", F.col("record_id").alias("other")
    )
    assert_same_rows(
        collect_rows(salted_join(left_df, right_df, ["key"], how)),
        collect_rows(left_df.join(right_df, "key", how)),
    )


def test_lookup_join_uses_salting_above_broadcast_limit(spark):
    left_df = make_df(spark, make_skewed_rows(600))
    lookup_df = make_df(spark, make_skewed_rows(8, seed=3)).select(
        "key", F.col("record_id").alias("other")
    )
    broadcast_df = lookup_join(left_df, lookup_df, ["key"])
    salted_df = lookup_join(left_df, lookup_df, ["key"], limit_bytes=10)
    assert "_salt" in str(salted_df._jdf.queryExecution()) and "_salt" not in str(
        broadcast_df._jdf.queryExecution()
    )
    assert_same_rows(collect_rows(salted_df), collect_rows(broadcast_df))


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_row_within_tolerance(spark, forward):
    left_rows = make_skewed_rows(500)
    right_rows = deduplicate_by_key_and_time(make_skewed_rows(60, seed=1))
    left_rows[0]["time"] = right_rows[0]["time"] = None
    input_dfs = make_df(spark, left_rows), make_df(spark, right_rows)
    result_df = asof_join(
        *input_dfs, ["key"], "time", "time", forward=forward, within_minutes=9
    )

    def find_nearest_match(row: dict) -> dict | None:
        by_time = {
            other["time"]: other
            for other in right_rows
            if other["key"] == row["key"] and row["key"] is not None
        }
        times = (
            [row["time"] + timedelta(minutes=m if forward else -m) for m in range(10)]
            if row["time"]
            else []
        )
        return next(
            (
                {c: by_time[t][c] for c in ("record_id", "time", "value")}
                for t in times
                if t in by_time
            ),
            None,
        )

    assert_same_rows(
        collect_rows(result_df),
        [row | {"match": find_nearest_match(row)} for row in left_rows],
    )


@pytest.mark.parametrize("start, end", [(0, 59), (-180, 0), (-7, 7)])
def test_sliding_windows_span_midnight(spark, start, end):
    rows = deduplicate_by_key_and_time(make_skewed_rows(300))

    def count_rows_in_window(row: dict) -> int:
        offsets = (
            (other["time"] - row["time"]).total_seconds() / 60
            for other in rows
            if other["key"] == row["key"]
        )
        return sum(start <= offset <= end for offset in offsets)

    result_df = with_sliding_aggregates(
        make_df(spark, rows), ["key"], "time", start, end, near=F.count("*")
    )
    assert_same_rows(
        collect_rows(result_df),
        [row | {"near": count_rows_in_window(row)} for row in rows],
    )


def test_order_statistics_are_exact(spark):
    rows = [row | {"value": row["record_id"] % 701} for row in make_skewed_rows(900)]
    ranked_df = quantiles.with_ranks(
        make_df(spark, rows).groupBy("key", "value").count(), ["key"], "value"
    )
    stats_df = ranked_df.groupBy("key").agg(
        quantiles.median("value"), quantiles.percentile("value", 90)
    )
    for key, median, p90 in stats_df.collect():
        values = sorted(row["value"] for row in rows if row["key"] == key)
        assert (median, p90) == (
            statistics.median(values),
            values[-(-9 * len(values) // 10) - 1],
        )


def test_deduplication_is_null_safe(spark):
    keys = [None, "", "a", None, "", "b"]
    rows = [{"record_id": 9 - i, "key": key} for i, key in enumerate(keys)]
    batch_df = make_df(spark, rows, "record_id bigint, key string")
    assert collect_column(keep_first(batch_df, ["key"]), "record_id") == [4, 5, 6, 7]
    stored_df = batch_df.filter("key IS NULL OR key = 'a'")
    for batch_size in (None, len(rows)):
        assert collect_column(
            get_new_rows(batch_df, stored_df, ["key"], batch_size=batch_size), "key"
        ) == ["b", ""]


def test_explode_range_handles_long_and_empty_ranges(spark):
    ranges_df = spark.sql(
        "SELECT * FROM VALUES (3L, 10000L), (5L, 5L), (7L, 6L) AS t(low, high)"
    )
    exploded_df = explode_range(ranges_df, F.col("low"), F.col("high"), "n")
    assert collect_column(exploded_df, "n", order="n") == sorted([*range(3, 10001), 5])
