"""Approximate aggregations over all bookings."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.jobs import inputs
from aeromart.loading import increments
from aeromart.plans import sketches
from aeromart.schemas import PASSENGERS
from aeromart.sources.feeds import read_feed
from aeromart.sources.warehouse import Warehouse


def approx_travellers_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct travellers per flight number from the raw feed, without type conversion."""
    return sketches.estimate_travellers_per_flight(
        read_feed(spark, data_dir, PASSENGERS)
    )


def approx_traveller_growth(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build sketches for loads that have none stored, then estimate per-load and cumulative distinct travellers."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    return sketches.estimate_traveller_growth(
        increments.sketch_new_loads(warehouse, read_feed(spark, data_dir, PASSENGERS))
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of fares per airline and travel class."""
    return sketches.estimate_fare_quantiles(
        inputs.bookings(spark, data_dir), inputs.flights(spark, data_dir)
    )


def approx_busiest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flight numbers that make up at least 0.1% of the booking feed."""
    return sketches.find_busiest_flights(read_feed(spark, data_dir, PASSENGERS))
