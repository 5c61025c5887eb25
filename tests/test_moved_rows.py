"""Tests that sorts and joins process only the required rows and columns. All records are synthetic."""

from unittest import mock

from aeromart.jobs import inputs
from aeromart.loading import batches
from aeromart.operators import dedupe, key_filter
from aeromart.operators.layout import Load
from aeromart.plans import cleaning, dimensions, quality
from aeromart.schemas import FLIGHTS, PASSENGERS
from aeromart.sources.scratch import materialize
from tests.comparing import collect_column
from tests.made_up import make_feed_df


def spy_on(module, name: str):
    return mock.patch.object(module, name, wraps=getattr(module, name))


def make_distinct_passengers(count: int, **values) -> list[dict]:
    return [{"first_name": f"Stranger {i:03}"} | values for i in range(count)]


def test_undersized_key_filter_splits_rows_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "PAGES", 1)
    df = spark.range(2000).selectExpr("id AS record_id", "nullif(id, 0) AS key")
    bloom_filter = key_filter.KeyFilter.of(df.filter("record_id < 300"), ["key"])
    candidate_ids = collect_column(bloom_filter.passing(df), "record_id")
    excluded_ids = collect_column(bloom_filter.others(df), "record_id")
    assert candidate_ids[:300] == list(range(300)) and 300 < len(candidate_ids) < 1000
    assert sorted(candidate_ids + excluded_ids) == list(range(2000))


def test_only_duplicate_bookings_are_joined_to_their_first_records(spark):
    feed_df = make_feed_df(
        spark,
        PASSENGERS,
        {"dob": None},
        {"dob": None, "reward_points": "77"},
        *make_distinct_passengers(20),
    )
    with spy_on(quality, "salted_join") as join_spy:
        duplicates_df = quality.find_discarded_duplicates(feed_df).select(
            "record_id", "kept_record_id", "changed_fields"
        )
    assert duplicates_df.collect() == [(2, 1, "reward_points")]
    assert collect_column(join_spy.call_args_list[0].args[0], "record_id") == [1, 2]


def test_only_duplicate_bookings_are_sorted_before_typing(spark, tmp_path):
    make_feed_df(
        spark, PASSENGERS, {}, {}, *make_distinct_passengers(20)
    ).write.parquet(str(tmp_path / "passenger_feed.parquet"))
    with spy_on(dedupe, "top_per_key") as sort_spy:
        assert collect_column(inputs.bookings(spark, str(tmp_path)), "record_id") == [
            1,
            *range(3, 23),
        ]
    assert collect_column(sort_spy.call_args.args[0], "record_id") == [1, 2]


def test_filter_by_key_hash_filters_during_scan_above_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(dedupe, "MAX_BROADCAST_HASHES", 0)
    for exact in (True, False):
        with spy_on(dedupe, "materialize") as materialize_spy:
            matched_df = dedupe.filter_by_key_hash(
                spark.range(100), spark.range(95, 105), ["id"], exact=exact
            )
        assert (
            collect_column(matched_df, "id", "id") == list(range(95, 100))
            and materialize_spy.called == exact
        )


def test_get_new_rows_sorts_only_duplicate_or_existing_keys(spark):
    batch_df = spark.range(50).selectExpr(
        "id AS record_id", "nullif(least(id, 48), 0) AS key"
    )
    with spy_on(dedupe, "top_per_key") as sort_spy:
        assert collect_column(
            dedupe.get_new_rows(batch_df, batch_df.filter("record_id < 2"), ["key"]),
            "record_id",
        ) == list(range(2, 49))
    assert {row.key for row in sort_spy.call_args.args[0].collect()} == {None, 1, 48}


def build_star_inputs(spark, *records: dict) -> tuple:
    """Return materialized DataFrames of typed bookings, one flight report and the passenger dimension."""
    bookings_df = materialize(
        cleaning.type_bookings(make_feed_df(spark, PASSENGERS, *records))
    )
    flights_df = materialize(cleaning.type_flights(make_feed_df(spark, FLIGHTS, {})))
    return (
        bookings_df,
        flights_df,
        materialize(dimensions.build_passenger_dimension(bookings_df, Load())),
    )


def test_large_load_is_split_into_multiple_files(spark, monkeypatch):
    monkeypatch.setattr(batches, "ROWS_PER_FILE", 10)
    load = batches.split_by_load(
        spark.range(30, numPartitions=1).selectExpr("id", "1 AS load_nbr")
    )[1]
    assert (load.rows.count(), len(load.rows.inputFiles())) == (30, 3)
