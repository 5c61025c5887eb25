"""Backfill jobs for the streaming tables.

Each job replays archived data through a streaming query in batches, restarting the query between batches, and returns
the query's output table. The inbox is stored in the warehouse, so an interrupted backfill can be resumed and rerunning
a completed one is idempotent. For live processing, start the queries in `aeromart.streaming`.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.times import epoch_minutes
from aeromart.jobs import inputs
from aeromart.operators.layout import union_all
from aeromart.plans.reconciliation import file_totals
from aeromart.schemas import (
    DIM_FLIGHT,
    FEEDS,
    FLIGHTS,
    OPERATIONS,
    PASSENGERS,
    PASSENGERS_TYPED,
    Feed,
    Table,
)
from aeromart.session import run_concurrently
from aeromart.sources.feeds import read_archived_delivery, read_feed
from aeromart.sources.replay import (
    INSTALMENT,
    deliver_csv,
    file_instalments,
    instalments,
    with_instalment,
)
from aeromart.sources.warehouse import Warehouse
from aeromart.streaming import ingest, monitors
from aeromart.streaming.runner import REPLAY_BATCHES, QueryStarter, replay


def stream_feed_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the files of all four feeds into staging and return row and text totals per file."""
    warehouse = Warehouse.at(spark, warehouse_dir)

    def write_batches(feed: Feed, archived_df: DataFrame, output_dir: str) -> None:
        deliver_csv(
            with_instalment(archived_df, file_instalments(archived_df, REPLAY_BATCHES)),
            feed,
            output_dir,
        )

    def replay_and_stage(feed: Feed) -> DataFrame:
        records_by_feed = {feed: read_archived_delivery(spark, data_dir, feed)}
        replay(
            records_by_feed,
            write_batches,
            warehouse,
            "files",
            partial(ingest.stage_files, feeds=[feed]),
        )
        return file_totals(warehouse.read(feed.staged), feed)

    return union_all(
        *run_concurrently(spark, *(partial(replay_and_stage, feed) for feed in FEEDS))
    )


def stream_first_bookings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the typed booking table from a stream, dropping duplicates regardless of how late they arrive."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    order_col = F.col("record_id")
    return _backfill(
        warehouse,
        data_dir,
        [PASSENGERS],
        ingest.type_first_bookings,
        PASSENGERS_TYPED,
        order_col,
    )


def stream_dim_flight(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the flight dimension from a stream of flight reports and a static lookup of delay reasons."""
    start_query = partial(
        ingest.extend_flight_dimension, delays=inputs.delays(spark, data_dir)
    )
    return _backfill(
        Warehouse.at(spark, warehouse_dir),
        data_dir,
        [FLIGHTS],
        start_query,
        DIM_FLIGHT,
        F.col("record_id"),
    )


def stream_airport_status_board(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain daily departure counts by airport and status from a stream of flight reports and corrections."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    return _backfill(
        warehouse,
        data_dir,
        [FLIGHTS],
        monitors.keep_status_board,
        monitors.STATUS_BOARD,
    )


def stream_hourly_operations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of records and distinct operations, accepting data up to one day late."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    return _backfill(
        warehouse,
        data_dir,
        [OPERATIONS],
        monitors.count_hourly_operations,
        monitors.HOURLY_OPERATIONS,
    )


def stream_poor_feedback_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for each flight and week with five or more overall ratings, of which at least 40% are poor."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    return _backfill(
        warehouse,
        data_dir,
        [PASSENGERS],
        monitors.raise_feedback_alerts,
        monitors.FEEDBACK_ALERTS,
    )


def stream_disrupted_flight_operations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join two streams to count ground operations in the three hours before each delayed or cancelled departure."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    table = monitors.DISRUPTED_FLIGHT_OPERATIONS
    return _backfill(
        warehouse, data_dir, [FLIGHTS, OPERATIONS], monitors.explain_disruptions, table
    )


def _backfill(
    warehouse: Warehouse,
    data_dir: str,
    feeds: list[Feed],
    start_query: QueryStarter,
    table: Table,
    order_col: Column | None = None,
) -> DataFrame:
    """Replay the feeds in batches ordered by the numeric `order_col` (arrival time by default), then read `table`."""
    records_by_feed = {
        feed: read_feed(warehouse.spark, data_dir, feed) for feed in feeds
    }
    order_col = epoch_minutes(F.col("received_at")) if order_col is None else order_col
    batch_conditions = instalments(
        list(records_by_feed.values()), order_col, REPLAY_BATCHES
    )

    def write_batches(_: Feed, df: DataFrame, output_dir: str) -> None:
        with_instalment(df, batch_conditions).write.partitionBy(INSTALMENT).parquet(
            output_dir
        )

    replay(records_by_feed, write_batches, warehouse, table.name, start_query)
    return warehouse.read(table)
