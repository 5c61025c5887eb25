"""Tests for replayed, out-of-order and interrupted loads. All records are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from aeromart.jobs import inputs, typed
from aeromart.loading import increments
from aeromart.operators.layout import Load
from aeromart.plans import cleaning
from aeromart.schemas import (
    DIM_PASSENGER,
    FEEDS,
    FLIGHTS,
    PASSENGERS,
    PASSENGERS_QUARANTINE,
    PASSENGERS_TYPED,
    Table,
)
from aeromart.sources.feeds import read_feed
from aeromart.sources.scratch import materialize
from tests.comparing import (
    assert_same_rows,
    collect_column,
    collect_rows,
    run_reference_sql,
)
from tests.made_up import format_csv_line, make_feed_df, records
from tests.stopping import stopped_before


def write_delivery(folder, *bookings: dict, flights=({"delay_code": "D01"},)) -> str:
    for feed in FEEDS:
        rows = records(feed, *{PASSENGERS: bookings, FLIGHTS: flights}.get(feed, [{}]))
        lines = [
            ",".join(feed.fields),
            *(format_csv_line(row[name] for name in feed.fields) for row in rows),
        ]
        (folder / feed.name).mkdir(parents=True)
        (folder / feed.name / "delivery.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


def test_strict_typing_raises_on_first_invalid_value(spark):
    staged_df = make_feed_df(
        spark, PASSENGERS, {"dob": "31.01.1990"}, {"dob": "", "reward_points": "12.0"}
    )
    assert collect_column(
        cleaning.type_bookings(staged_df, dob_format="dd.MM.yyyy"), "dob"
    ) == [date(1990, 1, 31)]
    with pytest.raises(
        Exception, match="Booking record 2 has an unreadable date or number"
    ):
        cleaning.type_bookings(staged_df, dob_format="dd.MM.yyyy", strict=True).count()


def test_every_deduplicated_booking_is_typed_or_quarantined(spark, data, warehouse):
    typed.clean_passengers(spark, data("awkward"), warehouse.root)
    ids = [
        i
        for table in (PASSENGERS_TYPED, PASSENGERS_QUARANTINE)
        for i in collect_column(warehouse.read(table), "record_id")
    ]
    assert sorted(ids) == sorted(
        {
            row["first_record_id"]
            for row in run_reference_sql(data("awkward"), "parsed_bookings")
        }
    )


def test_incremental_booking_loads_tolerate_interruption_and_replay(
    spark, data, warehouse
):
    feed_df = read_feed(spark, data("awkward"), PASSENGERS)
    increments.apply_booking_load(warehouse, feed_df, 1)
    first_load_files = set(warehouse.read(DIM_PASSENGER).inputFiles())
    with stopped_before(DIM_PASSENGER):
        increments.apply_booking_load(warehouse, feed_df, 2)
    for load_nbr in (2, 2, 4, 1, 7):
        increments.apply_booking_load(warehouse, feed_df, load_nbr)

    assert_same_rows(
        collect_rows(warehouse.read(DIM_PASSENGER)),
        run_reference_sql(data("awkward"), "load_bookings_incrementally"),
    )
    assert warehouse.loads(DIM_PASSENGER) == [1, 2, 4, 7]
    assert (
        warehouse.read(DIM_PASSENGER).select("etl_loaded_date").distinct().count() == 4
    )
    assert first_load_files < set(warehouse.read(DIM_PASSENGER).inputFiles())


def test_merge_departures_is_idempotent_and_order_independent(spark, data, warehouse):
    def merge_load(load_nbr: int) -> int:
        flights_df = inputs.flights(spark, data("awkward")).filter(
            F.col("load_nbr") == load_nbr
        )
        return increments.merge_departures(warehouse, flights_df).count()

    inserted_count = merge_load(4)
    with stopped_before(increments.DEPARTURES):
        merge_load(7)
    assert warehouse.read(increments.DEPARTURES).count() == inserted_count
    assert [merge_load(load_nbr) > 0 for load_nbr in (7, 1, 4, 2)] == [
        True,
        True,
        False,
        True,
    ]
    assert_same_rows(
        collect_rows(warehouse.read(increments.DEPARTURES)),
        run_reference_sql(data("awkward"), "upsert_flight_status"),
    )


def test_merge_travellers_is_idempotent_and_preserves_surrogate_keys(
    spark, data, warehouse
):
    bookings_df = materialize(inputs.bookings(spark, data("awkward")))
    surrogate_keys = {}
    for load_nbr in (1, 2, 2, 4, 7, 1):
        increments.merge_travellers(warehouse, bookings_df, load_nbr)
        for row in collect_rows(warehouse.read(increments.TRAVELLERS)):
            natural_key = (row["first_name"], row["last_name"], row["dob"])
            assert (
                surrogate_keys.setdefault(natural_key, row["traveller_sk"])
                == row["traveller_sk"]
            )
    stored_df = warehouse.read(increments.TRAVELLERS).drop(
        "traveller_sk", "last_record_id"
    )
    assert_same_rows(
        collect_rows(stored_df),
        run_reference_sql(data("awkward"), "travellers_without_keys"),
    )


def test_late_or_modified_booking_load_is_rejected(spark, warehouse):
    feed_df = make_feed_df(
        spark, PASSENGERS, *({"first_name": str(n), "load_nbr": n} for n in (1, 2, 3))
    )
    bookings_df = cleaning.type_bookings(feed_df)
    for apply_load, df in (
        (increments.apply_booking_load, feed_df),
        (increments.merge_travellers, bookings_df),
    ):
        apply_load(warehouse, df.filter("load_nbr <> 2"), 3)
        with pytest.raises(ValueError, match="Load 2 cannot be added"):
            apply_load(warehouse, df, 3)
        with pytest.raises(
            ValueError, match="Load 1 of .* is already stored from other input"
        ):
            apply_load(warehouse, df.withColumn("gender", F.lit("Other")), 1)
