"""Apply new loads to warehouse tables incrementally, writing only new or changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.loading.batches import split_by_load
from aeromart.loading.staging import stage_received
from aeromart.loading.steps import DIMENSION_STEPS, update_typed_table
from aeromart.plans import departures, sketches, travellers
from aeromart.rules import DEPARTURE_KEY, TRAVELLER_KEY
from aeromart.schemas import FLIGHTS_TYPED, PASSENGERS, Feed, Table, count_columns, text
from aeromart.sources.scratch import materialize, scratch_scope
from aeromart.sources.warehouse import Warehouse

DEPARTURES = Table(
    "departures",
    FLIGHTS_TYPED.columns,
    key=DEPARTURE_KEY,
    cluster="unix_date(date(scheduled_departure))",
)
TRAVELLERS = Table(
    "travellers",
    {"traveller_sk": "bigint"}
    | text("first_name", "last_name")
    | {"dob": "date"}
    | text("gender", "passenger_type")
    | count_columns("reward_points", "bookings")
    | {"first_load_nbr": "int", "last_load_nbr": "int", "last_record_id": "bigint"},
    key=TRAVELLER_KEY,
)
MERGED_TABLES = (DEPARTURES, TRAVELLERS)
LOAD_SKETCHES = Table(
    "traveller_sketches", {"load_nbr": "int", "records": "bigint", "sketch": "binary"}
)


def get_latest_load_nbr(feed: DataFrame) -> int:
    """Return the highest load number in the feed, or 1 if it is empty."""
    return feed.agg(F.coalesce(F.max("load_nbr"), F.lit(1))).first()[0]


def type_received(warehouse: Warehouse, feed: Feed, records: DataFrame) -> None:
    """Stage and type a feed's records one load at a time, in ascending order, preserving their load numbers.

    Bookings also populate the passenger dimension. Completed loads are skipped and interrupted loads are resumed.
    Deduplication and key assignment depend on load order, so out-of-order loads are rejected.
    """
    with scratch_scope(warehouse.spark):
        for load_nbr, batch in split_by_load(records).items():
            stage_received(warehouse, feed, batch, load_nbr)
            update_typed_table(warehouse, feed, load_nbr)
            if feed is PASSENGERS:
                DIMENSION_STEPS[feed].catch_up(warehouse, load_nbr)


def apply_booking_load(warehouse: Warehouse, feed: DataFrame, load_nbr: int) -> None:
    """Run `type_received` for one booking load, processing any earlier pending loads first."""
    type_received(warehouse, PASSENGERS, feed.filter(F.col("load_nbr") <= load_nbr))


def merge_travellers(
    warehouse: Warehouse, bookings: DataFrame, up_to: int | None = None
) -> None:
    """Merge each load of typed bookings into the travellers table, stopping after load `up_to` if given.

    Previously merged loads are not double-counted, and out-of-order loads are rejected.
    """
    with scratch_scope(warehouse.spark):
        selected_df = (
            bookings if up_to is None else bookings.filter(F.col("load_nbr") <= up_to)
        )
        for load_nbr, batch in split_by_load(
            selected_df.select(*travellers.SUMMARY_INPUT_COLUMNS)
        ).items():
            existing_df = warehouse.read(TRAVELLERS, matching=batch.rows)
            merged_df = travellers.merge_summaries(
                existing_df, travellers.summarize(batch.rows)
            )
            warehouse.append(TRAVELLERS, merged_df, load_nbr, source=batch.source)


def merge_departures(warehouse: Warehouse, flights: DataFrame) -> DataFrame:
    """Upsert typed flight reports into the departures table and return the inserted or updated rows.

    A report only replaces an older one, so the merge is idempotent and loads can be applied in any order.
    """
    with scratch_scope(warehouse.spark):
        return upsert_reports(
            warehouse, flights, DEPARTURES, warehouse.next_load(DEPARTURES)
        )[0]


def upsert_reports(
    warehouse: Warehouse, flights: DataFrame, table: Table, load_nbr: int
) -> tuple[DataFrame, DataFrame]:
    """Upsert new or more recent reports into a departures table. Return the upserted rows and the rows they replace."""
    latest_df = materialize(departures.get_latest_reports(flights))
    existing_df = materialize(
        warehouse.read(table, before=load_nbr, matching=latest_df)
    )
    join_keys = list(DEPARTURE_KEY)
    joined_df = latest_df.join(
        existing_df.select(*join_keys, F.col("record_id").alias("stored_id")),
        join_keys,
        "left",
    )
    upserted_df = warehouse.append(
        table, joined_df.filter("stored_id IS NULL OR record_id > stored_id"), load_nbr
    )
    return upserted_df, existing_df.join(upserted_df, join_keys, "left_semi")


def sketch_new_loads(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Store a traveller sketch for each booking load without one, including late arrivals, and return all sketches."""
    sketched_loads = [
        row.load_nbr
        for row in warehouse.read(LOAD_SKETCHES).select("load_nbr").collect()
    ]
    new_sketches = sketches.traveller_sketches(
        feed.filter(~F.col("load_nbr").isin(sketched_loads)), "load_nbr"
    )
    warehouse.append(LOAD_SKETCHES, new_sketches, warehouse.next_load(LOAD_SKETCHES))
    return warehouse.read(LOAD_SKETCHES)
