"""Input readers shared by most jobs.

If the data directory is a warehouse, its typed and star schema tables are read. Otherwise the equivalent DataFrames
are derived from the raw records on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.loading.steps import TYPE_CONVERTERS
from aeromart.operators.dedupe import deduplicate_mostly_unique
from aeromart.operators.layout import Load
from aeromart.plans import dimensions, facts, ground
from aeromart.plans.departures import get_latest_reports
from aeromart.rules import CAPACITY_GROUP, LOOKUP_KEY_WITH_POINTS
from aeromart.schemas import (
    DELAYS,
    DIM_FLIGHT,
    DIM_OPERATIONS,
    DIM_PASSENGER,
    FACT,
    FLIGHTS,
    OPERATIONS,
    PASSENGERS,
    TYPED_TABLES,
    Feed,
)
from aeromart.sources.feeds import read_feed, find_warehouse_with_table
from aeromart.sources.scratch import materialize


def typed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Return a feed's typed rows. Staged loads not yet in the typed layer are converted using the default rules."""
    if warehouse := find_warehouse_with_table(
        spark, data_dir, feed, TYPED_TABLES[feed]
    ):
        pending_loads = set(warehouse.loads(feed.staged)) - set(
            warehouse.loads(TYPED_TABLES[feed])
        )
        return warehouse.read(TYPED_TABLES[feed]).union(
            TYPE_CONVERTERS[feed](warehouse.read_load(feed.staged, *pending_loads))
        )
    raw_df = read_feed(spark, data_dir, feed)
    return TYPE_CONVERTERS[feed](
        deduplicate_mostly_unique(raw_df, feed.key, eager=True) if feed.key else raw_df
    )


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, typed bookings."""
    return typed(spark, data_dir, PASSENGERS)


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed flight reports."""
    return typed(spark, data_dir, FLIGHTS)


def departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each departure."""
    return get_latest_reports(flights(spark, data_dir))


def operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed operation records."""
    return typed(spark, data_dir, OPERATIONS)


def read_distinct_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated operations with parsed timestamps."""
    return ground.deduplicate_operations(operations(spark, data_dir))


def delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delay reason records, including duplicates."""
    return typed(spark, data_dir, DELAYS)


def materialize_bookings(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Return bookings with the columns needed for fact allocation, plus `extra_cols`.

    The result is materialized for cheap reuse unless it is read from a warehouse's typed table.
    """
    required_cols = dict.fromkeys(
        ("record_id", *LOOKUP_KEY_WITH_POINTS, *CAPACITY_GROUP, *extra_cols)
    )
    df = bookings(spark, data_dir).select(*required_cols)
    return (
        df
        if find_warehouse_with_table(
            spark, data_dir, PASSENGERS, TYPED_TABLES[PASSENGERS]
        )
        else materialize(df)
    )


def count_fact_rows_per_booking(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Return each booking with `extra_cols` and its row count in the fact table."""
    return facts.allocate(
        materialize_bookings(spark, data_dir, *extra_cols), flights(spark, data_dir)
    )


def weighted_fact(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Return fact rows weighted by the row count in `copies`, with at least the booking columns in `extra_cols`."""
    if warehouse := find_warehouse_with_table(spark, data_dir, PASSENGERS, FACT):
        return warehouse.read(FACT).withColumn("copies", F.lit(1).cast("bigint"))
    return facts.weighted_fact(
        count_fact_rows_per_booking(spark, data_dir, *extra_cols)
    )


def build_passenger_dim_and_fact(
    spark: SparkSession, data_dir: str, load: Load
) -> tuple[DataFrame, DataFrame]:
    """Read the passenger dimension and fact table from the warehouse, or build them from the feeds."""
    if warehouse := find_warehouse_with_table(spark, data_dir, PASSENGERS, FACT):
        return warehouse.read(DIM_PASSENGER), warehouse.read(FACT)
    bookings_df = materialize(bookings(spark, data_dir))
    dim_passenger_df = materialize(
        dimensions.build_passenger_dimension(bookings_df, load)
    )
    return dim_passenger_df, facts.booking_fact(
        bookings_df, flights(spark, data_dir), dim_passenger_df, load
    )


def dim_flight(spark: SparkSession, data_dir: str, load: Load) -> DataFrame:
    """Read the flight dimension from the warehouse, or build it from the feeds."""
    if warehouse := find_warehouse_with_table(spark, data_dir, FLIGHTS, DIM_FLIGHT):
        return warehouse.read(DIM_FLIGHT)
    return dimensions.build_flight_dimension(
        flights(spark, data_dir), delays(spark, data_dir), load
    )


def dim_operations(spark: SparkSession, data_dir: str, load: Load) -> DataFrame:
    """Read the operations dimension from the warehouse, or build it from the feed."""
    if warehouse := find_warehouse_with_table(
        spark, data_dir, OPERATIONS, DIM_OPERATIONS
    ):
        return warehouse.read(DIM_OPERATIONS)
    return dimensions.build_operation_dimension(operations(spark, data_dir), load)
