"""Impact of cancellations, diversions and delays on trips and fares, computed from the star schema and tickets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.parsing import parse_date, parse_timestamp
from aeromart.functions.times import month_start
from aeromart.plans.facts import with_booking_names
from aeromart.rules import BOOKING_KEY, CANCELLED, DELAYED, DEPARTURE_KEY, DIVERTED

# Ordered by descending severity: a departure takes the most severe status found in any of its reports.
OUTCOMES = (CANCELLED, DIVERTED, DELAYED)


def compute_disruption_impact(
    fact: DataFrame, passengers: DataFrame, dim_flight: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Aggregate trips and fares by airline, travel month and outcome, with the `share` of the airline's monthly trips.

    A trip is one passenger on one flight, regardless of its fact row count. Its departure time comes from its latest
    ticket. Trips with no reported departure are excluded. Each side is aggregated to one row per key before joining.
    """
    passenger_facts = fact.join(with_booking_names(passengers), "passenger_sk")
    trips = passenger_facts.groupBy(*BOOKING_KEY).agg(
        F.min("total_fare_amount").alias("fare")
    )
    departure_time = parse_timestamp(
        F.max_by("scheduled_departure", "record_id")
    ).alias("scheduled_departure")
    latest_tickets = (
        tickets.withColumn("dob", parse_date(F.col("dob")))
        .groupBy(*BOOKING_KEY)
        .agg(departure_time)
    )
    trips_per_departure = (
        trips.join(latest_tickets, list(BOOKING_KEY))
        .groupBy(*DEPARTURE_KEY)
        .agg(F.count("*").alias("trips"), F.sum("fare").alias("fare"))
    )

    reported_statuses = (
        F.when(F.bool_or(F.col("status_txt") == status), status) for status in OUTCOMES
    )
    departures = dim_flight.groupBy(
        F.col("flight_id_txt").alias("flight_id"), "scheduled_departure"
    ).agg(
        F.min("airline_txt").alias("airline"),
        F.coalesce(*reported_statuses, F.lit("Other")).alias("outcome"),
    )
    totals = (
        trips_per_departure.join(departures, list(DEPARTURE_KEY))
        .groupBy(
            "airline",
            month_start(F.col("scheduled_departure")).alias("month_start"),
            "outcome",
        )
        .agg(F.sum("trips").alias("trips"), F.sum("fare").alias("total_fare"))
    )
    return totals.withColumn(
        "share",
        F.col("trips")
        / F.sum("trips").over(Window.partitionBy("airline", "month_start")),
    )
