"""Departure timetables, seat assignments and cabin occupancy derived from flight reports and bookings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions.capacity import cabin_seats, capacity_bucket, seat_number
from aeromart.functions.text import blank_to_null, all_non_empty, all_not_null
from aeromart.operators.dedupe import keep_last
from aeromart.operators.layout import with_column_computed_once
from aeromart.operators.ordered import with_row_number
from aeromart.rules import CABIN_SEATS, CANCELLED, DEPARTURE_KEY
from aeromart.sources.scratch import materialize


def get_latest_reports(flights: DataFrame) -> DataFrame:
    """Return the latest report for each departure, dropping reports with no flight ID or departure time."""
    reports = with_column_computed_once(
        flights, "scheduled_departure", F.col("scheduled_departure")
    )
    return keep_last(
        reports.filter(
            all_non_empty("flight_id") & all_not_null("scheduled_departure")
        ),
        DEPARTURE_KEY,
    )


def is_flown() -> Column:
    """Return a predicate matching non-cancelled departures, including those with a null status."""
    return ~F.col("status").eqNullSafe(CANCELLED)


def get_flight_attributes(flights: DataFrame, *columns: str) -> DataFrame:
    """Return the given string columns from each flight's latest report, dropping flights where any is null or empty."""
    latest = keep_last(flights.filter(all_non_empty("flight_id")), ["flight_id"])
    return latest.filter(all_non_empty(*columns)).select("flight_id", *columns)


def slots(flights: DataFrame) -> DataFrame:
    """Number each flight's reports by scheduled departure as `date_order`, with null times last."""
    reports = flights.select(
        "record_id",
        *DEPARTURE_KEY,
        F.col("scheduled_departure").isNull().alias("untimed")
    )
    numbered = with_row_number(
        reports,
        ["flight_id"],
        ["untimed", "scheduled_departure", "record_id"],
        "date_order",
    )
    flight_date = F.col("scheduled_departure").cast("date")
    return numbered.select(
        "record_id", *DEPARTURE_KEY, flight_date.alias("flight_date"), "date_order"
    )


def build_timetable(departures: DataFrame, *columns: str) -> DataFrame:
    """Number each flight's departures chronologically as `departure_nbr`, keeping the given extra columns."""
    materialized = materialize(departures.select(*DEPARTURE_KEY, *columns))
    return with_row_number(
        materialized, ["flight_id"], ["scheduled_departure"], "departure_nbr"
    )


def assign_queue_positions(
    bookings: DataFrame, *columns: str, seats: Mapping[str, int] = CABIN_SEATS
) -> DataFrame:
    """Assign `departure_nbr` and `seat_nbr` to bookings in known cabins on a first-come, first-served basis."""
    cabin_key = ["flight_id", "travel_class"]
    materialized = materialize(
        bookings.filter(F.col("travel_class").isin(*seats)).select(
            "record_id", *cabin_key, *columns
        )
    )
    position = F.col("position")
    capacity = cabin_seats(F.col("travel_class"), seats)
    assignments = {
        "departure_nbr": capacity_bucket(position, capacity),
        "seat_nbr": seat_number(position, capacity),
    }
    return (
        with_row_number(materialized, cabin_key, ["record_id"], "position")
        .withColumns(assignments)
        .drop("position")
    )


def explode_cabins(
    departures: DataFrame, seats: Mapping[str, int] = CABIN_SEATS
) -> DataFrame:
    """Explode each departure into one row per cabin, adding `travel_class` and `seats`."""
    cabins = departures.withColumn("travel_class", F.explode(F.lit(list(seats))))
    return cabins.withColumn("seats", cabin_seats(F.col("travel_class"), seats))


def assign_seats(
    bookings: DataFrame, departures: DataFrame, seats: Mapping[str, int] = CABIN_SEATS
) -> DataFrame:
    """Assign each booking a departure and seat. Both are null if its cabin is full on all of the flight's departures."""
    timetable = build_timetable(departures.filter(is_flown()))
    assigned = assign_queue_positions(bookings, seats=seats).join(
        timetable, ["flight_id", "departure_nbr"], "left"
    )
    seat = F.when(all_not_null("scheduled_departure"), F.col("seat_nbr"))
    return assigned.select(
        "record_id",
        "flight_id",
        "travel_class",
        "scheduled_departure",
        seat.alias("seat_nbr"),
    )


def compute_load_factors(
    bookings: DataFrame, departures: DataFrame, seats: Mapping[str, int] = CABIN_SEATS
) -> DataFrame:
    """Compute the load factor and total fare per cabin and flown departure. Seating matches `assign_seats`."""
    cabin_key = ["flight_id", "departure_nbr", "travel_class"]
    occupancy = (
        assign_queue_positions(bookings, "total_fare", seats=seats)
        .groupBy(*cabin_key)
        .agg(F.count("*").alias("seated"), F.sum("total_fare").alias("total_fare"))
    )
    capacity = explode_cabins(
        build_timetable(departures.filter(is_flown()), "airline"), seats
    )
    cabins = capacity.join(occupancy, cabin_key, "left").fillna(
        0, ["seated", "total_fare"]
    )
    load_factor = (F.col("seated") / F.col("seats")).alias("load_factor")
    return cabins.select(
        *DEPARTURE_KEY,
        "travel_class",
        "airline",
        "seats",
        "seated",
        load_factor,
        "total_fare"
    )


def count_meal_orders(bookings: DataFrame, departures: DataFrame) -> DataFrame:
    """Count meals per departure, cabin and preference (null if blank). Seating matches `assign_seats`."""
    meal = blank_to_null(F.col("meal_preference")).alias("meal_preference")
    assigned = assign_queue_positions(bookings, "meal_preference")
    meal_counts = assigned.groupBy(
        "flight_id", "departure_nbr", "travel_class", meal
    ).count()
    flown_meals = meal_counts.join(
        build_timetable(departures.filter(is_flown())), ["flight_id", "departure_nbr"]
    )
    return flown_meals.select(
        *DEPARTURE_KEY, "travel_class", "meal_preference", F.col("count").alias("meals")
    )
