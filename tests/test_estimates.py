"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from aeromart.jobs import estimates
from aeromart.loading.increments import sketch_new_loads
from aeromart.plans import sketches
from aeromart.schemas import PASSENGERS
from aeromart.sources.feeds import read_feed
from tests.comparing import (
    assert_same_rows,
    query_duckdb,
    collect_rows,
    run_reference_sql,
)

IDENTIFIED_BOOKINGS_SQL = (
    "passenger_feed WHERE first_name <> '' AND last_name <> '' AND dob <> ''"
)
TRAVELLER_COUNT_SQL = "count(DISTINCT (first_name, last_name, dob))"


@pytest.fixture(params=["awkward", "sf0.01", "empty"])
def folder(request, data):
    return data(request.param)


def close_to(expected: int):
    return pytest.approx(expected, rel=0.05, abs=2)


def count_exact_travellers(folder: str, first_load: int, last_load: int) -> int:
    result = query_duckdb(
        folder,
        f"SELECT {TRAVELLER_COUNT_SQL} FROM {IDENTIFIED_BOOKINGS_SQL} AND load_nbr BETWEEN {first_load} AND {last_load}",
    )
    return result[0][0].as_py()


def test_travellers_per_flight(spark, folder):
    exact = query_duckdb(
        folder,
        f"SELECT flight_id, count(*) n, {TRAVELLER_COUNT_SQL} people FROM {IDENTIFIED_BOOKINGS_SQL} GROUP BY ALL",
    ).to_pylist()
    estimated = {
        row.flight_id: row[1:]
        for row in estimates.approx_travellers_per_flight(spark, folder).collect()
    }
    assert estimated == {
        row["flight_id"]: (row["n"], close_to(row["people"])) for row in exact
    }


def test_traveller_growth(spark, folder):
    load_counts = query_duckdb(
        folder, f"SELECT load_nbr, count(*) FROM {IDENTIFIED_BOOKINGS_SQL} GROUP BY ALL"
    ).to_pylist()
    assert {
        row.load_nbr: row[1:]
        for row in estimates.approx_traveller_growth(spark, folder).collect()
    } == {
        n: (
            record_count,
            close_to(count_exact_travellers(folder, n, n)),
            close_to(count_exact_travellers(folder, 0, n)),
        )
        for n, record_count in map(dict.values, load_counts)
    }


def test_load_range_is_estimated_from_stored_sketches(spark, data, warehouse):
    feed_df = read_feed(spark, data("sf0.01"), PASSENGERS)
    sketch_new_loads(warehouse, feed_df.filter("load_nbr <= 6"))
    sketches_df = sketch_new_loads(warehouse, feed_df.filter("load_nbr > 6"))
    assert (
        sketches_df.count() == 12
        and max(len(row.sketch) for row in sketches_df.collect()) < 17_000
    )
    assert sketches.estimate_travellers_in_loads(sketches_df, 4, 9).first()[
        0
    ] == close_to(count_exact_travellers(data("sf0.01"), 4, 9))


def test_sketch_is_built_for_late_arriving_load(spark, data, warehouse):
    feed_df = read_feed(spark, data("sf0.001"), PASSENGERS)
    sketch_new_loads(warehouse, feed_df.filter("load_nbr <> 3"))
    assert sorted(
        row.load_nbr for row in sketch_new_loads(warehouse, feed_df).collect()
    ) == list(range(1, 13))


def test_fare_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    fares = defaultdict(list)
    for booking in run_reference_sql(folder, "bookings_with_flights"):
        if booking["airline"]:
            fares[booking["airline"], booking["travel_class"]].append(
                booking["total_fare"]
            )
    rows = estimates.approx_fare_quantiles(spark, folder).collect()
    assert {(row.airline, row.travel_class): row.bookings for row in rows} == {
        k: len(v) for k, v in fares.items()
    }
    for row in rows:
        sorted_fares = sorted(fares[row.airline, row.travel_class])
        tolerance = 1 + row.bookings / 1000
        for name, quantile in sketches.FARE_QUANTILES.items():
            min_rank = bisect_left(sorted_fares, row[name]) + 1
            max_rank = bisect_right(sorted_fares, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.bookings
                <= max_rank + tolerance
            )


def test_busiest_flights_are_counted_exactly(spark, folder):
    count_sql = "SELECT flight_id, count(*) AS records FROM passenger_feed WHERE flight_id <> '' GROUP BY flight_id"
    exact = query_duckdb(
        folder, f"{count_sql} QUALIFY records * 1000 >= sum(records) OVER ()"
    ).to_pylist()
    assert_same_rows(
        collect_rows(estimates.approx_busiest_flights(spark, folder)), exact
    )
