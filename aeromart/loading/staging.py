"""Load deliveries and received records into the staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.times import timestamp_ntz_literal
from aeromart.loading.batches import Batch, fingerprint
from aeromart.operators.dedupe import get_new_rows, filter_by_key_hash
from aeromart.operators.layout import Load, union_all
from aeromart.plans.staging import accepted_records, check_records, rejected_records
from aeromart.schemas import FILE_POSITION_COLUMNS, Feed, Table
from aeromart.session import run_concurrently
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse


def stage_delivery(
    warehouse: Warehouse,
    feed: Feed,
    records: DataFrame,
    load: Load | None = None,
    *,
    history: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage a delivery's valid records, write invalid ones to the rejected table, and return the staged rows.

    If `load` is omitted, an already staged delivery is treated as a rerun and a new one gets the next load number.
    `history` holds records that were staged before this warehouse existed.
    """
    # Parse each record once, and keep the raw text only for rejected records.
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("record_text"))
    checked_df = materialize(
        check_records(records, feed).withColumn("record_text", rejected_text)
    )
    if strict:
        accepted_records(checked_df, feed, strict).count()
    source = fingerprint(checked_df)
    load = load or Load(warehouse.load_for(feed.staged, source))
    accepted_df = with_load_metadata(
        warehouse, feed, accepted_records(checked_df, feed), load
    )
    staged_df, _ = run_concurrently(
        warehouse.spark,
        lambda: stage_batch(
            warehouse, feed, Batch(accepted_df, source), load.number, history
        ),
        lambda: warehouse.append(
            feed.rejected,
            rejected_records(checked_df, feed),
            load.number,
            source=source,
        ),
    )
    return staged_df


def stage_received(
    warehouse: Warehouse, feed: Feed, batch: Batch, load_nbr: int
) -> DataFrame:
    """Run `stage_batch` for a load of received records, offsetting their IDs only if any collide with an earlier load."""
    df = batch.rows.withColumn("load_nbr", F.lit(load_nbr))
    if id_offset := compute_id_offset(warehouse, feed.staged, df, load_nbr):
        if not filter_by_key_hash(
            warehouse.read(feed.staged, before=load_nbr), df, ["record_id"]
        ).isEmpty():
            df = df.withColumn("record_id", F.col("record_id") + id_offset)
    return stage_batch(warehouse, feed, Batch(df, batch.source), load_nbr)


def compute_id_offset(
    warehouse: Warehouse, table: Table, records: DataFrame, load_nbr: int
) -> int:
    """Return the offset needed to make every record ID greater than those in the table's earlier loads."""
    if not any(existing_nbr < load_nbr for existing_nbr in warehouse.loads(table)):
        return 0
    min_id = records.agg(F.min("record_id")).first()[0]
    return (
        0
        if min_id is None
        else max(0, warehouse.highest(table, "record_id", before=load_nbr) + 1 - min_id)
    )


def stage_batch(
    warehouse: Warehouse,
    feed: Feed,
    batch: Batch,
    load_nbr: int,
    history: DataFrame | None = None,
) -> DataFrame:
    """Append records to staging unchanged and return the appended rows.

    Keyed feeds are deduplicated: only the first record per key is added, and only if the key is absent from earlier
    loads and `history`. Later loads are ignored, so a rerun gives the same result as the first run.
    """
    df = batch.rows.withColumns(
        {
            name: F.lit(None)
            for name in FILE_POSITION_COLUMNS
            if name not in batch.rows.columns
        }
    )
    if feed.key and load_nbr not in warehouse.loads(feed.staged):
        existing_df = warehouse.read(
            feed.staged, before=load_nbr, matching=df, on=feed.key, exact=False
        )
        if history is not None:
            existing_df = union_all(
                existing_df, filter_by_key_hash(history, df, feed.key)
            )
        df = get_new_rows(df, materialize(existing_df.select(*feed.key)), feed.key)
    return warehouse.append(feed.staged, df, load_nbr, source=batch.source)


def with_load_metadata(
    warehouse: Warehouse, feed: Feed, records: DataFrame, load: Load
) -> DataFrame:
    """Add the load number and timestamp, and offset the positive record IDs by the highest ID from earlier loads."""
    return records.withColumns(
        {
            "record_id": F.col("record_id")
            + warehouse.highest(feed.staged, "record_id", before=load.number),
            "load_nbr": F.lit(load.number),
            "received_at": timestamp_ntz_literal(load.time),
        }
    )
