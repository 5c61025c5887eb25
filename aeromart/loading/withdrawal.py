"""Roll back a bad booking load from the warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.parsing import ISO_DATE_FORMAT
from aeromart.loading.facts import repair_facts
from aeromart.operators.dedupe import (
    keep_first,
    filter_by_key_hash,
    null_safe_join_condition,
)
from aeromart.operators.layout import Load, union_all
from aeromart.plans import cleaning, dimensions
from aeromart.rules import BOOKING_KEY
from aeromart.schemas import (
    DIM_PASSENGER,
    PASSENGERS,
    PASSENGERS_QUARANTINE,
    PASSENGERS_TYPED,
    Table,
)
from aeromart.session import run_concurrently
from aeromart.sources.warehouse import Warehouse

WITHDRAWN_LOADS = Table("withdrawn_booking_loads", {"load_nbr": "int"})

_ARRIVAL_ORDER = ("load_nbr", "record_id")


def withdraw_bookings(
    warehouse: Warehouse,
    load_nbr: int,
    received_df: DataFrame,
    dob_format: str = ISO_DATE_FORMAT,
) -> None:
    """Delete a load's bookings from every table, restore records dropped as their duplicates, and reassign their seats.

    Staging is deduplicated, so replacements come from `received_df`, the booking feed. A replacement keeps its load
    number and gets a new passenger surrogate key; other keys are never changed or reused. Removed and replacement rows
    are persisted before the tables are rewritten, so an interrupted withdrawal can be completed by rerunning it.
    """
    if load_nbr not in warehouse.loads(
        DIM_PASSENGER
    ) or load_nbr not in warehouse.loads(PASSENGERS.staged):
        raise ValueError(f"Booking load {load_nbr} is not in the warehouse")
    if warehouse.loads(PASSENGERS.staged) != warehouse.loads(DIM_PASSENGER):
        raise ValueError(
            "Finish the booking loads that have stopped before withdrawing one"
        )
    reason = f"without{load_nbr}".replace("-", "minus")
    in_load = F.col("load_nbr") == load_nbr

    def save_snapshot(table: Table, suffix: str, df: DataFrame) -> DataFrame:
        return warehouse.append(
            replace(table, name=f"withdrawal_{load_nbr}_{suffix}"), df
        )

    log_entry_df = warehouse.spark.range(1).select(F.lit(load_nbr).alias("load_nbr"))
    warehouse.append(
        WITHDRAWN_LOADS,
        log_entry_df,
        warehouse.load_for(WITHDRAWN_LOADS, reason),
        source=reason,
    )
    removed_df = save_snapshot(
        PASSENGERS_TYPED, "removed", warehouse.read(PASSENGERS_TYPED).filter(in_load)
    )
    replacements = save_snapshot(
        PASSENGERS.received,
        "admitted",
        _find_replacement_records(warehouse, load_nbr, received_df),
    )

    typed_df = cleaning.type_bookings(replacements, dob_format=dob_format)
    first_key = warehouse.highest(DIM_PASSENGER, "passenger_sk") + 1
    dimension_df = dimensions.build_passenger_dimension(
        typed_df, Load(), first_key=first_key, order=_ARRIVAL_ORDER
    )

    def replace_load_rows(
        table: Table, new_df: DataFrame, load_column: str = "load_nbr"
    ) -> None:
        retained_df = warehouse.read(table, lineage=True).filter(
            F.col(load_column) != load_nbr
        )
        warehouse.amend(table, union_all(retained_df, new_df), reason)

    run_concurrently(
        warehouse.spark,
        lambda: replace_load_rows(PASSENGERS.staged, replacements),
        lambda: replace_load_rows(PASSENGERS_TYPED, typed_df),
        lambda: replace_load_rows(
            PASSENGERS_QUARANTINE, cleaning.untypable_bookings(replacements, dob_format)
        ),
        lambda: replace_load_rows(
            DIM_PASSENGER,
            dimension_df.withColumn("etl_load_nbr", F.col("load_nbr")),
            "etl_load_nbr",
        ),
    )
    repair_facts(warehouse, removed_df, reason)


def _find_replacement_records(
    warehouse: Warehouse, load_nbr: int, received_df: DataFrame
) -> DataFrame:
    """For each booking key staged by the withdrawn load, return its earliest record in the remaining active loads."""
    withdrawn_loads = {
        row.load_nbr for row in warehouse.read(WITHDRAWN_LOADS).collect()
    }
    in_active_load = F.col("load_nbr").isin(
        [n for n in warehouse.loads(PASSENGERS.staged) if n not in withdrawn_loads]
    )
    withdrawn_df = warehouse.read(PASSENGERS.staged).filter(
        F.col("load_nbr") == load_nbr
    )
    candidates = filter_by_key_hash(
        received_df.filter(in_active_load), withdrawn_df, BOOKING_KEY, exact=False
    )
    earliest_df = keep_first(candidates, BOOKING_KEY, _ARRIVAL_ORDER)
    return earliest_df.alias("next").join(
        withdrawn_df.alias("freed"),
        null_safe_join_condition("next", "freed", BOOKING_KEY),
        "left_semi",
    )
