"""Reports on punctuality, traffic and the route network."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aeromart.jobs import inputs, star
from aeromart.operators.layout import Load
from aeromart.plans import disruptions, network, punctuality, revenue
from aeromart.rules import OVERALL_SCORE_COLUMN
from aeromart.schemas import DIM_FLIGHT, DIM_PASSENGER, FACT, TICKETS
from aeromart.session import run_concurrently
from aeromart.sources.feeds import read_received
from aeromart.sources.warehouse import Warehouse


def delay_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the delay dashboard table: flight dimension counts and shares by airline, route, status and reason."""
    summary_df = punctuality.summary(inputs.dim_flight(spark, data_dir, Load()))
    return Warehouse.at(spark, warehouse_dir).publish("delay_summary", summary_df)


def disruption_impact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the trips and fares affected by cancellations, diversions and delays, by airline and travel month.

    Reads the fact and dimension tables from the warehouse and the tickets from `data_dir`. If the warehouse tables are
    missing, they are first loaded from `data_dir`.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    if not (warehouse.loads(FACT) and warehouse.loads(DIM_FLIGHT)):
        load_jobs = (star.load_booking_fact, star.load_dim_flight)
        run_concurrently(
            spark, *(partial(job, spark, data_dir, warehouse.root) for job in load_jobs)
        )
    star_dfs = map(warehouse.read, (FACT, DIM_PASSENGER, DIM_FLIGHT))
    return warehouse.publish(
        "disruption_impact",
        disruptions.compute_disruption_impact(
            *star_dfs, read_received(spark, data_dir, TICKETS)
        ),
    )


def monthly_delay_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank delay codes within each month by number of delayed departures."""
    return punctuality.summarize_monthly_delay_reasons(
        inputs.departures(spark, data_dir), inputs.delays(spark, data_dir)
    )


def worst_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 10 routes per airline by rate of delays and cancellations."""
    return punctuality.find_most_disrupted_routes(inputs.departures(spark, data_dir))


def rolling_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delays per airport, both daily and over a rolling 7-day window."""
    return punctuality.compute_rolling_delay_rates(inputs.departures(spark, data_dir))


def disruption_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List streaks of three or more consecutive delayed or cancelled departures of the same flight."""
    return punctuality.find_disruption_streaks(inputs.departures(spark, data_dir))


def airport_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour with the most take-offs and landings for each airport and month."""
    return punctuality.find_peak_hours(inputs.departures(spark, data_dir))


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace delays caused by a late inbound aircraft back to the root delay of each chain."""
    return punctuality.trace_delay_propagation(inputs.departures(spark, data_dir))


def flight_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table and the flight and operations dimensions to one row per flight number."""
    fact_df = inputs.weighted_fact(spark, data_dir, "total_fare", OVERALL_SCORE_COLUMN)
    load = Load()
    return revenue.build_flight_scorecard(
        fact_df,
        inputs.dim_flight(spark, data_dir, load),
        inputs.dim_operations(spark, data_dir, load),
    )


def fewest_legs_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length, in flight legs, from each airport to every other reachable airport."""
    return network.compute_min_legs(inputs.departures(spark, data_dir))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the graph of flown departures."""
    return network.rank_hubs(inputs.departures(spark, data_dir))
