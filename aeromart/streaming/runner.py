"""Helpers to start streaming queries that write to the warehouse and to replay archived data through them.

Each micro-batch becomes one numbered load. Spark retries an uncommitted batch with the same id and input, and the
warehouse skips loads that are already committed, which gives exactly-once semantics.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aeromart.loading.batches import fingerprint
from aeromart.schemas import Feed, Table
from aeromart.session import derive_session, run_concurrently
from aeromart.sources.folders import make_folder
from aeromart.sources.replay import Shipment
from aeromart.sources.scratch import scratch_scope
from aeromart.sources.warehouse import Warehouse

REPLAY_BATCHES = 3

# Starts the queries that update a set of warehouse tables from an inbox folder.
QueryStarter = Callable[[Warehouse, str], list[StreamingQuery]]


def read_feed_stream(spark: SparkSession, inbox: str, feed: Feed) -> DataFrame:
    """Read the Parquet files arriving in the feed's inbox folder as a stream."""
    folder = f"{inbox}/{feed.name}"
    make_folder(spark, folder)
    return spark.readStream.schema(feed.received.ddl).parquet(
        folder, recursiveFileLookup=True
    )


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
    extra_tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Start a query that calls `write_batch(batch_df, load_nbr)` per micro-batch, continuing `table`'s load numbers.

    `every` is the trigger interval, such as "1 minute". Without it, the query processes the available data and stops.
    Small folders in `table`, and in any `extra_tables` that the batches write to, are compacted as they accumulate.
    """
    first_load = int(
        warehouse.remember(
            f"{table.name}_first_streamed_load", str(warehouse.next_load(table))
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            write_batch(batch_df, first_load + batch_id)
        for output_table in (table, *extra_tables):
            warehouse.merge_recent(output_table)

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{table.name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
        .start()
    )


def start_upserts(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    every: str | None = None,
    withdrawn: Column | None = None,
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregate, including open windows, into a keyed table."""

    def upsert_batch(updates_df: DataFrame, load_nbr: int) -> None:
        if load_nbr in warehouse.loads(table):
            # The load is already committed, but the aggregation only saves its state if the batch is computed.
            updates_df.write.format("noop").mode("append").save()
        else:
            warehouse.append(table, updates_df, load_nbr, withdrawn)

    return start(stream_df, warehouse, table, upsert_batch, every)


def finish(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def replay(
    records_by_feed: Mapping[Feed, DataFrame],
    write_files: Callable[[Feed, DataFrame, str], None],
    warehouse: Warehouse,
    name: str,
    start_queries: QueryStarter,
) -> None:
    """Replay archived records into the warehouse's `_inbox/<name>` in batches, restarting the queries for each one.

    `write_files(feed, df, folder)` writes the files of a `Shipment`. Records that were already delivered are skipped.
    """
    spark = warehouse.spark
    inbox = f"{warehouse.root}/_inbox/{name}"
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    streaming_warehouse = Warehouse(derive_session(spark, settings), warehouse.root)

    def prepare_files(feed: Feed) -> Shipment:
        outbox = f"{warehouse.root}/_outbox/{name}/{feed.name}-{fingerprint(records_by_feed[feed]).result()}"
        return Shipment.prepare(
            spark, outbox, partial(write_files, feed, records_by_feed[feed])
        )

    shipments = run_concurrently(
        spark, *(partial(prepare_files, feed) for feed in records_by_feed)
    )
    for batch_index in range(REPLAY_BATCHES):
        for feed, shipment in zip(records_by_feed, shipments):
            shipment.hand_over(batch_index, f"{inbox}/{feed.name}")
        finish(start_queries(streaming_warehouse, inbox))
