"""Jobs that append to the typed layer, following the rules in `appending`. Each job returns the rows of its load."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.jobs.appending import append_typed, is_warehouse_dir
from aeromart.loading.steps import update_typed_table
from aeromart.schemas import DELAYS, FLIGHTS, OPERATIONS, PASSENGERS, TYPED_TABLES, Feed
from aeromart.sources.scratch import scratch_scope
from aeromart.sources.warehouse import Warehouse


def clean_delays(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_nbr: int | None = None,
) -> DataFrame:
    """Copy the delay reasons to the typed layer unchanged."""
    return _clean(Warehouse.at(spark, warehouse_dir), data_dir, DELAYS, load_nbr)


def clean_flights(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_nbr: int | None = None,
) -> DataFrame:
    """Parse the timestamps and numeric duration of each flight report, setting unparseable values to null."""
    return _clean(Warehouse.at(spark, warehouse_dir), data_dir, FLIGHTS, load_nbr)


def clean_operations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_nbr: int | None = None,
) -> DataFrame:
    """Normalize the phone number of each operation record."""
    return _clean(Warehouse.at(spark, warehouse_dir), data_dir, OPERATIONS, load_nbr)


def clean_passengers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_nbr: int | None = None,
) -> DataFrame:
    """Parse each booking's first record, and quarantine it if its birth date or any numeric field is unparseable."""
    return _clean(Warehouse.at(spark, warehouse_dir), data_dir, PASSENGERS, load_nbr)


def _clean(
    warehouse: Warehouse, data_dir: str, feed: Feed, load_nbr: int | None
) -> DataFrame:
    if is_warehouse_dir(warehouse, data_dir):
        return update_typed_table(warehouse, feed, load_nbr)
    with scratch_scope(warehouse.spark):
        return warehouse.read_load(
            TYPED_TABLES[feed], append_typed(warehouse, data_dir, feed, load_nbr)
        )
