"""Readers for job inputs: raw feed records and archived deliveries in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.schemas import Feed, Table
from aeromart.sources.folders import exists
from aeromart.sources.warehouse import Warehouse


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all received records of a feed as unvalidated strings.

    `data_dir` contains either Parquet tables such as `flight_feed.parquet` or a warehouse with staging tables.
    """
    if warehouse := find_warehouse_with_table(spark, data_dir, feed, feed.staged):
        return warehouse.read(feed.staged).select(*feed.received.columns)
    return read_received(spark, data_dir, feed)


def read_received(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw Parquet table. Unlike the staging table, it includes duplicate bookings."""
    return spark.read.schema(feed.received.ddl).parquet(
        _table_path(data_dir, feed.received)
    )


def find_warehouse_with_table(
    spark: SparkSession, data_dir: str, feed: Feed, table: Table
) -> Warehouse | None:
    """Return the warehouse at `data_dir` if it has loads for `table` and the feed has no Parquet table, else None."""
    warehouse = Warehouse.at(spark, data_dir)
    return (
        warehouse
        if not exists(spark, _table_path(data_dir, feed.received))
        and warehouse.loads(table)
        else None
    )


def read_archived_delivery(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read an archived delivery, such as `flight_csv.parquet`, with one row per CSV record."""
    return spark.read.schema(feed.archived.ddl).parquet(
        _table_path(data_dir, feed.archived)
    )


def _table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"
