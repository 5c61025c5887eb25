"""Streaming ingestion that applies the batch load steps to each micro-batch."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeromart.loading.batches import Batch
from aeromart.loading.staging import stage_batch, stage_delivery
from aeromart.loading.steps import update_typed_table
from aeromart.operators.layout import Load
from aeromart.plans.cleaning import type_flights
from aeromart.plans.dimensions import build_flight_dimension
from aeromart.schemas import (
    DELAYS_TYPED,
    DIM_FLIGHT,
    FEEDS,
    FLIGHTS,
    PASSENGERS,
    PASSENGERS_QUARANTINE,
    TYPED_TABLES,
    Feed,
)
from aeromart.sources.csv_files import hidden_files, records_of, watch_lines
from aeromart.sources.warehouse import Warehouse
from aeromart.streaming.runner import start, read_feed_stream

log = logging.getLogger(__name__)


def stage_files(
    warehouse: Warehouse,
    inbox: str,
    every: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
    line_end: str | None = None,
) -> list[StreamingQuery]:
    """Stage CSV files as they arrive in each feed's inbox folder.

    Files whose names start with `_` or `.` count as uploads in progress. They are logged, and read once renamed.
    """

    def start_feed_query(feed: Feed) -> StreamingQuery:
        def log_hidden_files() -> None:
            if hidden := hidden_files(warehouse.spark, f"{inbox}/{feed.name}"):
                log.warning(
                    "These %s files are not read until they are renamed: %s",
                    feed.name,
                    ", ".join(hidden),
                )

        def write_batch(lines_df: DataFrame, load_nbr: int) -> None:
            log_hidden_files()
            stage_delivery(
                warehouse, feed, records_of(lines_df, line_end), Load(load_nbr)
            )

        stream_df = watch_lines(warehouse.spark, f"{inbox}/{feed.name}", line_end)
        log_hidden_files()
        return start(
            stream_df, warehouse, feed.staged, write_batch, every, [feed.rejected]
        )

    return [start_feed_query(feed) for feed in feeds]


def type_first_bookings(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate bookings and append the first record of each to the typed table.

    A duplicate can arrive at any time, so no watermark could ever evict a key from the state store. The staging table
    serves as the state instead; it also includes bookings that failed type conversion. Each micro-batch reads only
    the key columns of the buckets that its own keys fall into.
    """

    def write_batch(batch_df: DataFrame, load_nbr: int) -> None:
        stage_batch(warehouse, PASSENGERS, Batch(batch_df, "stream"), load_nbr)
        update_typed_table(warehouse, PASSENGERS, load_nbr)

    stream_df = read_feed_stream(warehouse.spark, inbox, PASSENGERS)
    return [
        start(
            stream_df,
            warehouse,
            PASSENGERS.staged,
            write_batch,
            every,
            [TYPED_TABLES[PASSENGERS], PASSENGERS_QUARANTINE],
        )
    ]


def extend_flight_dimension(
    warehouse: Warehouse,
    inbox: str,
    every: str | None = None,
    delays: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Append incoming flight reports to the flight dimension, tagged with their load number.

    If `delays` is omitted, each micro-batch reads the current delay reasons from the warehouse's typed layer.
    """

    def write_batch(flights_df: DataFrame, load_nbr: int) -> None:
        delays_df = warehouse.read(DELAYS_TYPED) if delays is None else delays
        dim_df = build_flight_dimension(
            flights_df, delays_df, Load(load_nbr)
        ).withColumn("etl_load_nbr", F.col("load_nbr"))
        warehouse.append(DIM_FLIGHT, dim_df, load_nbr)

    return [
        start(
            type_flights(read_feed_stream(warehouse.spark, inbox, FLIGHTS)),
            warehouse,
            DIM_FLIGHT,
            write_batch,
            every,
        )
    ]
