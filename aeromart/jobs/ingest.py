"""CSV ingestion into staging. Archived deliveries are written back to files and then read like live deliveries.

If no load number is given, an already staged delivery is treated as a rerun and a new one gets the next load number.
"""

from pyspark.sql import DataFrame, SparkSession

from aeromart.loading.staging import stage_delivery
from aeromart.operators.layout import Load
from aeromart.schemas import DELAYS, FLIGHTS, OPERATIONS, PASSENGERS, Feed
from aeromart.sources.csv_files import read_records
from aeromart.sources.feeds import read_archived_delivery, read_feed
from aeromart.sources.replay import deliver_csv
from aeromart.sources.scratch import new_scratch_path, scratch_scope
from aeromart.sources.warehouse import Warehouse


def ingest_delays(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_nbr: int | None = None,
) -> DataFrame:
    """Stage the delivered delay reasons as strings and return the added rows with their source file names."""
    return _ingest(Warehouse.at(spark, warehouse_dir), data_dir, DELAYS, load_nbr)


def ingest_flights(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_nbr: int | None = None,
) -> DataFrame:
    """Stage the delivered flight reports as strings and return the added rows with their source file names."""
    return _ingest(Warehouse.at(spark, warehouse_dir), data_dir, FLIGHTS, load_nbr)


def ingest_operations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_nbr: int | None = None,
) -> DataFrame:
    """Stage the delivered ground operations as strings and return the added rows with their source file names."""
    return _ingest(Warehouse.at(spark, warehouse_dir), data_dir, OPERATIONS, load_nbr)


def ingest_passengers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_nbr: int | None = None,
) -> DataFrame:
    """Stage only previously unseen bookings from the delivery and return them with their source file names."""
    history_df = read_feed(spark, data_dir, PASSENGERS)
    return _ingest(
        Warehouse.at(spark, warehouse_dir), data_dir, PASSENGERS, load_nbr, history_df
    )


def _ingest(
    warehouse: Warehouse,
    data_dir: str,
    feed: Feed,
    load_nbr: int | None,
    history_df: DataFrame | None = None,
) -> DataFrame:
    spark = warehouse.spark
    load = None if load_nbr is None else Load(load_nbr)
    with scratch_scope(spark):
        delivery_dir = new_scratch_path(spark, "delivery")
        deliver_csv(read_archived_delivery(spark, data_dir, feed), feed, delivery_dir)
        staged_df = stage_delivery(
            warehouse, feed, read_records(spark, delivery_dir), load, history=history_df
        )
    return staged_df.select("file_name", *feed.fields)
