"""Jobs that assign passengers to departures and report on seat allocation."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.jobs import inputs
from aeromart.operators.layout import Load
from aeromart.plans import departures, dimensions, facts, rebooking
from aeromart.rules import LOOKUP_KEY_WITH_POINTS
from aeromart.sources.scratch import materialize


def departure_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each flight's reports by schedule; the fact table fills each slot up to cabin capacity."""
    return departures.slots(inputs.flights(spark, data_dir))


def fact_departure_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each fact row to its booking, its booking rank and the flight report it is assigned to."""
    bookings = inputs.materialize_bookings(spark, data_dir, "gender")
    flights = inputs.flights(spark, data_dir)
    matched_bookings, matches = facts.numbered_matches(
        bookings, materialize(dimensions.build_passenger_dimension(bookings, Load()))
    )
    allocation = materialize(
        facts.allocate(matched_bookings, flights).drop(
            *LOOKUP_KEY_WITH_POINTS, "gender"
        )
    )
    pair_columns = [
        "passenger_sk",
        "flight_id",
        "travel_class",
        "booking_rank",
        "bucket",
    ]
    pairs = materialize(
        facts.seated_pairs(allocation, matches).select("record_id", *pair_columns)
    )
    linked = facts.with_departures(pairs, departures.slots(flights))
    return linked.select(
        "booking_record_id", *pair_columns, "departure_record_id", "scheduled_departure"
    )


def assign_seats_by_cabin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each booking one seat, filling its cabin on the flight's non-cancelled departures in booking order."""
    return departures.assign_seats(
        inputs.bookings(spark, data_dir), inputs.departures(spark, data_dir)
    )


def departure_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report seats, passengers and fares per cabin for each non-cancelled departure."""
    return departures.compute_load_factors(
        inputs.bookings(spark, data_dir), inputs.departures(spark, data_dir)
    )


def meal_orders_by_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count meal orders by departure, cabin and meal type."""
    return departures.count_meal_orders(
        inputs.bookings(spark, data_dir), inputs.departures(spark, data_dir)
    )


def rebook_cancelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebook passengers from cancelled departures for the earliest available arrival, with any number of connections."""
    return rebooking.rebook(
        inputs.bookings(spark, data_dir), inputs.departures(spark, data_dir)
    )
