"""Jobs that maintain the tables updated by each load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.jobs import inputs
from aeromart.loading import increments
from aeromart.loading.facts import load_facts, stored_changes
from aeromart.loading.withdrawal import withdraw_bookings
from aeromart.plans import identities, reconciliation, travellers
from aeromart.schemas import DIM_PASSENGER, FACT, FLIGHTS, FLIGHTS_TYPED, PASSENGERS
from aeromart.session import run_concurrently
from aeromart.sources.feeds import read_feed, read_received
from aeromart.sources.warehouse import Warehouse


def load_bookings_incrementally(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load and return the passenger dimension, preserving existing surrogate keys."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    increments.type_received(
        warehouse, PASSENGERS, read_feed(spark, data_dir, PASSENGERS)
    )
    return warehouse.read(DIM_PASSENGER)


def refresh_booking_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the latest booking load to the fact table and return the inserted and deleted booking-passenger pairs."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    latest_load = _load_bookings_and_flights(warehouse, data_dir)
    latest_booking_load = max(warehouse.loads(DIM_PASSENGER), default=latest_load)
    if all(fact_load < latest_booking_load for fact_load in warehouse.loads(FACT)):
        load_facts(warehouse, latest_booking_load - 1, [FACT])
    load_facts(warehouse, latest_load, [FACT])
    return stored_changes(warehouse, FACT, latest_load).selectExpr(
        "booking_record_id",
        "passenger_sk",
        "change",
        "flight_id",
        "travel_class_txt AS travel_class",
        "total_fare_amount AS total_fare",
    )


def roll_back_booking_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_nbr: int | None = None,
) -> DataFrame:
    """Roll back a booking load (the first by default) and return the fact totals for each passenger dimension row.

    `data_dir` must contain the raw booking feed. If the warehouse has no fact loads, it is first loaded from there.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    raw_bookings = read_received(spark, data_dir, PASSENGERS)
    if not warehouse.loads(FACT):
        load_facts(warehouse, _load_bookings_and_flights(warehouse, data_dir), [FACT])
    for target_load in (
        warehouse.loads(DIM_PASSENGER)[:1] if load_nbr is None else [load_nbr]
    ):
        withdraw_bookings(warehouse, target_load, raw_bookings)
    return reconciliation.passenger_totals(
        warehouse.read(DIM_PASSENGER, lineage=True), warehouse.read(FACT)
    )


def upsert_flight_status(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert flight reports into a table holding the latest report per departure, and return the table.

    The merge is order-independent, so all loads before the latest are merged in one pass.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    flights = inputs.flights(spark, data_dir)
    is_latest_load = F.col("load_nbr") == increments.get_latest_load_nbr(flights)
    for load_filter in (~is_latest_load, is_latest_load):
        increments.merge_departures(warehouse, flights.filter(load_filter))
    return warehouse.read(increments.DEPARTURES)


def upsert_travellers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert bookings into a dimension with one row and a stable key per traveller, and return the dimension."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    increments.merge_travellers(warehouse, inputs.bookings(spark, data_dir))
    return warehouse.read(increments.TRAVELLERS).drop("last_record_id")


def traveller_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each traveller's type and points balance, with validity periods."""
    versions = travellers.build_scd2_history(inputs.bookings(spark, data_dir))
    return Warehouse.at(spark, warehouse_dir).publish("traveller_history", versions)


def deduplicate_operations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the first record of each ground operation, with its parsed timestamp and occurrence count."""
    operations = inputs.read_distinct_operations(spark, data_dir)
    return Warehouse.at(spark, warehouse_dir).publish("operations_distinct", operations)


def resolve_traveller_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the same person id to name variants that share a birth date and differ only by typos."""
    return identities.resolve(inputs.bookings(spark, data_dir))


def _load_bookings_and_flights(warehouse: Warehouse, data_dir: str) -> int:
    """Incrementally load the fact table's source tables and return the latest load number."""
    spark = warehouse.spark
    ingest_feed = partial(increments.type_received, warehouse)
    run_concurrently(
        spark,
        *(
            partial(ingest_feed, feed, read_feed(spark, data_dir, feed))
            for feed in (PASSENGERS, FLIGHTS)
        )
    )
    return warehouse.next_load(DIM_PASSENGER, FLIGHTS_TYPED) - 1
