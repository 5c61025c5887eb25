"""Input and load number resolution for jobs that append to a single table.

If the data directory is the warehouse itself, the job loads its table incrementally from the upstream layer. Any other
directory is treated as one batch. If no load number is given, a batch already in the table is treated as a rerun and
a new batch gets the table's next load number. Reusing a load number for different input is an error.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.jobs import inputs
from aeromart.loading.batches import fingerprint
from aeromart.loading.staging import compute_id_offset
from aeromart.loading.steps import DIMENSION_STEPS
from aeromart.operators.layout import Load
from aeromart.plans.cleaning import get_rejected_bookings
from aeromart.schemas import (
    PASSENGERS,
    PASSENGERS_QUARANTINE,
    TYPED_TABLES,
    Feed,
    Table,
)
from aeromart.session import run_concurrently
from aeromart.sources.feeds import read_feed
from aeromart.sources.folders import is_same_path
from aeromart.sources.warehouse import Warehouse


def is_warehouse_dir(warehouse: Warehouse, data_dir: str) -> bool:
    """Return whether `data_dir` is the warehouse root."""
    return is_same_path(warehouse.spark, warehouse.root, data_dir)


def append_typed(
    warehouse: Warehouse,
    data_dir: str,
    feed: Feed,
    load_nbr: int | None,
    min_load_nbr: int = 1,
) -> int:
    """Append a feed's records from `data_dir` to the typed layer and return the load number.

    A newly assigned load number is at least `min_load_nbr`. Record IDs are preserved unless they could collide with
    existing IDs, in which case they are all increased by the same offset.
    """
    spark, table = warehouse.spark, TYPED_TABLES[feed]
    raw_df = read_feed(spark, data_dir, feed)
    source_fingerprint = fingerprint(raw_df)
    resolved_load_nbr = (
        warehouse.load_for(table, source_fingerprint, min_load_nbr)
        if load_nbr is None
        else load_nbr
    )
    id_offset = compute_id_offset(warehouse, table, raw_df, resolved_load_nbr)

    def append_with_offset(target: Table, df: DataFrame) -> None:
        warehouse.append(
            target,
            df.withColumn("record_id", F.col("record_id") + id_offset),
            resolved_load_nbr,
            source=source_fingerprint,
        )

    write_tasks = [
        lambda: append_with_offset(table, inputs.typed(spark, data_dir, feed))
    ]
    if feed is PASSENGERS:
        write_tasks.append(
            lambda: append_with_offset(
                PASSENGERS_QUARANTINE, get_rejected_bookings(raw_df)
            )
        )
    run_concurrently(spark, *write_tasks)
    return resolved_load_nbr


def append_dimension(
    warehouse: Warehouse,
    data_dir: str,
    feed: Feed,
    load_nbr: int | None,
    build_dimension: Callable[[Load], DataFrame],
) -> DataFrame:
    """Append to a feed's dimension and return the load's rows.

    `build_dimension` builds the rows when `data_dir` is not the warehouse.
    """
    step = DIMENSION_STEPS[feed]
    if is_warehouse_dir(warehouse, data_dir):
        return step.catch_up(warehouse, load_nbr)
    source_fingerprint = fingerprint(read_feed(warehouse.spark, data_dir, feed))
    resolved_load_nbr = (
        warehouse.load_for(step.table, source_fingerprint)
        if load_nbr is None
        else load_nbr
    )
    return warehouse.append(
        step.table,
        build_dimension(warehouse.begin(resolved_load_nbr)),
        resolved_load_nbr,
        source=source_fingerprint,
    )
