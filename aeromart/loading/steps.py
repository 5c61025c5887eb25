"""Load steps from staging to the typed layer, and from the typed layer to the dimensions.

Each step reads the persisted upstream layer and can run independently. A load keeps its number and source across layers.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from aeromart.functions.parsing import ISO_DATE_FORMAT
from aeromart.operators.layout import Load
from aeromart.plans import cleaning, dimensions
from aeromart.schemas import (
    DELAYS,
    DELAYS_TYPED,
    DIM_FLIGHT,
    DIM_OPERATIONS,
    DIM_PASSENGER,
    FLIGHTS,
    FLIGHTS_TYPED,
    OPERATIONS,
    OPERATIONS_TYPED,
    PASSENGERS,
    PASSENGERS_QUARANTINE,
    PASSENGERS_TYPED,
    TYPED_TABLES,
    Feed,
    Table,
)
from aeromart.session import run_concurrently
from aeromart.sources.warehouse import Warehouse

TYPE_CONVERTERS = {
    PASSENGERS: cleaning.type_bookings,
    FLIGHTS: cleaning.type_flights,
    OPERATIONS: cleaning.type_operations,
    DELAYS: cleaning.type_delays,
}


@dataclass(frozen=True)
class LoadStep:
    """A step that populates `table` by applying `build` to each load of the upstream table `layer`."""

    table: Table
    layer: Table
    build: Callable[[Warehouse, DataFrame, Load], DataFrame]

    def catch_up(self, warehouse: Warehouse, up_to: int | None = None) -> DataFrame:
        """Append pending loads, through `up_to` if given. Return the rows of those loads and of load `up_to`."""
        loaded_sources = warehouse.sources(self.table)
        upstream_sources = warehouse.sources(self.layer)
        pending_loads = [
            n
            for n, source in upstream_sources.items()
            if loaded_sources.get(n) != source and (up_to is None or n <= up_to)
        ]
        for load_nbr in pending_loads:
            df = self.build(
                warehouse,
                warehouse.read_load(self.layer, load_nbr),
                warehouse.begin(load_nbr),
            )
            warehouse.append(
                self.table, df, load_nbr, source=upstream_sources[load_nbr]
            )
        return warehouse.read_load(self.table, *pending_loads, up_to)


def update_typed_table(
    warehouse: Warehouse,
    feed: Feed,
    up_to: int | None = None,
    *,
    dob_format: str = ISO_DATE_FORMAT,
    strict: bool = False
) -> DataFrame:
    """Apply pending staged loads to a feed's typed table. Quarantine invalid bookings, or fail if `strict`."""
    conversions = [(TYPED_TABLES[feed], TYPE_CONVERTERS[feed])]
    if feed is PASSENGERS:
        conversions = [
            (
                PASSENGERS_TYPED,
                partial(cleaning.type_bookings, dob_format=dob_format, strict=strict),
            ),
            (
                PASSENGERS_QUARANTINE,
                partial(cleaning.untypable_bookings, dob_format=dob_format),
            ),
        ]

    def run_conversion(
        table: Table, converter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return LoadStep(
            table, feed.staged, lambda _, staged_df, __: converter(staged_df)
        ).catch_up(warehouse, up_to)

    steps = [partial(run_conversion, *conversion) for conversion in conversions]
    return (
        [step() for step in steps]
        if strict
        else run_concurrently(warehouse.spark, *steps)
    )[0]


def _build_passenger_rows(
    warehouse: Warehouse, bookings: DataFrame, load: Load
) -> DataFrame:
    first_key = warehouse.highest(DIM_PASSENGER, "passenger_sk", before=load.number) + 1
    return dimensions.build_passenger_dimension(bookings, load, first_key=first_key)


def _build_flight_rows(
    warehouse: Warehouse, flights: DataFrame, load: Load
) -> DataFrame:
    return dimensions.build_flight_dimension(
        flights, warehouse.read(DELAYS_TYPED, before=load.number + 1), load
    )


def _build_operation_rows(_: Warehouse, operations: DataFrame, load: Load) -> DataFrame:
    return dimensions.build_operation_dimension(operations, load)


# Passenger surrogate keys continue from earlier loads. Flights join to delay reasons from the same or earlier loads.
DIMENSION_STEPS = {
    PASSENGERS: LoadStep(DIM_PASSENGER, PASSENGERS_TYPED, _build_passenger_rows),
    FLIGHTS: LoadStep(DIM_FLIGHT, FLIGHTS_TYPED, _build_flight_rows),
    OPERATIONS: LoadStep(DIM_OPERATIONS, OPERATIONS_TYPED, _build_operation_rows),
}
