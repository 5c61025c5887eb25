"""The four dimensions of the star schema, built from the typed layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.text import blank_to_null
from aeromart.functions.times import is_weekend
from aeromart.operators.joins import lookup_join
from aeromart.operators.layout import Load, with_audit_columns
from aeromart.operators.ordered import with_row_number
from aeromart.rules import FLIGHT_SOURCE, OPERATION_SOURCE, PASSENGER_SOURCE
from aeromart.schemas import DIM_FLIGHT, DIM_OPERATIONS, DIM_PASSENGER, Table


def get_text_column_mapping(table: Table) -> dict[str, str]:
    """Map typed-layer column names to the `_txt` columns of a star schema table, excluding `filename_txt`."""
    text_columns = (
        name
        for name in table.columns
        if name.endswith("_txt") and name != "filename_txt"
    )
    return {name.removesuffix("_txt"): name for name in text_columns}


def build_operation_dimension(operations: DataFrame, load: Load) -> DataFrame:
    """Build the operations dimension with one row per typed operation record."""
    renamed = operations.withColumnsRenamed(get_text_column_mapping(DIM_OPERATIONS))
    return with_audit_columns(renamed, load, OPERATION_SOURCE).select(
        *DIM_OPERATIONS.columns
    )


def build_passenger_dimension(
    bookings: DataFrame,
    load: Load,
    *,
    first_key: int = 1,
    order: tuple[str, ...] = ("record_id",),
) -> DataFrame:
    """Build the passenger dimension from materialized bookings, with one row per booking rather than per person.

    The surrogate key `passenger_sk` is a gapless sequence sorted by the `order` columns, which are kept in the output.
    """
    keyed = with_row_number(bookings, [], order, "passenger_sk", start=first_key)
    renamed = keyed.withColumnsRenamed(get_text_column_mapping(DIM_PASSENGER))
    return with_audit_columns(renamed, load, PASSENGER_SOURCE).select(
        *DIM_PASSENGER.columns, *order
    )


def with_delay_reason(flights: DataFrame, delays: DataFrame) -> DataFrame:
    """Add `description` with a null-safe join on delay code. Duplicate lookup codes produce one row per match."""
    join_key = {
        "_code": F.coalesce("delay_code", F.lit("")),
        "_has_code": F.col("delay_code").isNotNull(),
    }
    reasons = delays.withColumns(join_key).select(*join_key, "description")
    return lookup_join(flights.withColumns(join_key), reasons, list(join_key)).drop(
        *join_key
    )


def build_flight_dimension(
    flights: DataFrame, delays: DataFrame, load: Load
) -> DataFrame:
    """Build the flight dimension with one row per typed flight report and matching delay code entry.

    Empty strings become null. The report's `record_id` and `load_nbr` are kept in the output.
    """
    text_columns = {
        target: blank_to_null(F.col(source))
        for source, target in get_text_column_mapping(DIM_FLIGHT).items()
    }
    derived_columns = {
        "travel_duration_hours_dc": F.col("travel_duration_hours"),
        "date": F.col("scheduled_departure").cast("date"),
    }
    enriched = with_delay_reason(flights, delays).withColumns(
        text_columns | derived_columns
    )
    return with_audit_columns(enriched, load, FLIGHT_SOURCE).select(
        *DIM_FLIGHT.columns, "record_id", "load_nbr"
    )


def get_departure_years(flights: DataFrame) -> DataFrame:
    """Return the distinct non-null departure years of the typed flights."""
    return (
        flights.select(F.year("scheduled_departure").alias("year")).dropna().distinct()
    )


def build_date_dimension(years: DataFrame) -> DataFrame:
    """Build the date dimension with one row per day of each year in the `year` column."""
    year_start, year_end = (
        F.make_date("year", F.lit(month), F.lit(day))
        for month, day in ((1, 1), (12, 31))
    )
    date = F.col("date")
    days = years.select(
        F.explode(F.sequence(F.unix_date(year_start), F.unix_date(year_end))).alias(
            "epoch_day"
        )
    )
    return days.select(F.date_from_unix_date("epoch_day").alias("date")).select(
        (F.year(date) * 10_000 + F.month(date) * 100 + F.day(date)).alias("date_key"),
        date,
        F.year(date).alias("year"),
        F.quarter(date).alias("quarter"),
        F.month(date).alias("month"),
        F.day(date).alias("day"),
        F.weekofyear(date).alias("iso_week"),
        (F.weekday(date) + 1).alias("iso_weekday"),
        is_weekend(date).alias("is_weekend"),
    )
