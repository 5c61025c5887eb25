"""The typed layer: parse staged strings into dates, numbers and scores."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions.parsing import (
    ISO_DATE_FORMAT,
    assert_condition,
    parse_date,
    parse_integer,
    parse_number,
    parse_timestamp,
)
from aeromart.functions.text import encode_labels, all_non_empty, normalize_phone
from aeromart.operators.dedupe import keep_first, filter_by_key_hash
from aeromart.rules import BOOKING_KEY, FEEDBACK_COLUMNS, FEEDBACK_SCALE
from aeromart.schemas import (
    DELAYS_TYPED,
    FLIGHTS_TYPED,
    OPERATIONS_TYPED,
    PASSENGERS_TYPED,
)
from aeromart.sources.scratch import materialize


def type_delays(delays: DataFrame) -> DataFrame:
    """Select the typed delay columns. Delay reasons are strings and need no conversion."""
    return delays.select(*DELAYS_TYPED.columns)


def type_flights(flights: DataFrame) -> DataFrame:
    """Parse the scheduled times and duration. Unparseable values become null and no records are dropped."""
    parsed_cols = {
        name: parse_timestamp(F.col(name))
        for name in ("scheduled_departure", "scheduled_arrival")
    }
    parsed_cols["travel_duration_hours"] = parse_number(F.col("travel_duration_hours"))
    return flights.withColumns(parsed_cols).select(*FLIGHTS_TYPED.columns)


def type_operations(operations: DataFrame) -> DataFrame:
    """Normalize the operator's phone number. The operation time remains a string."""
    normalized = operations.withColumn(
        "operator_contact", normalize_phone(F.col("operator_contact"))
    )
    return normalized.select(*OPERATIONS_TYPED.columns)


def type_bookings(
    staged: DataFrame, *, dob_format: str = ISO_DATE_FORMAT, strict: bool = False
) -> DataFrame:
    """Parse booking fields and encode feedback labels as scores.

    A valid booking has a parseable fare, points balance and luggage weight, and a parseable birth date if present.
    Invalid bookings are dropped, or fail the job if `strict`.
    """
    is_valid = ~_has_parse_error(dob_format)
    if strict:
        is_valid = assert_condition(
            is_valid,
            F.format_string(
                "Booking record %d has an unreadable date or number", "record_id"
            ),
        )
    score_cols = {
        name: encode_labels(F.col(name), FEEDBACK_SCALE)
        for name in FEEDBACK_COLUMNS.values()
    }
    # The numeric fields have already passed pattern validation, so a cast is sufficient.
    parsed_cols = {
        "dob": parse_date(F.col("dob"), dob_format),
        "total_fare": F.col("total_fare_amount").try_cast("double"),
        "reward_points": F.col("reward_points").try_cast("bigint"),
        "luggage_weight": F.col("luggage_weight").try_cast("double"),
    }
    return (
        staged.filter(is_valid)
        .withColumns(parsed_cols | score_cols)
        .select(*PASSENGERS_TYPED.columns)
    )


def untypable_bookings(
    staged: DataFrame, dob_format: str = ISO_DATE_FORMAT
) -> DataFrame:
    """Return the raw records that `type_bookings` drops as invalid."""
    return staged.filter(_has_parse_error(dob_format))


def clean_bookings(staged: DataFrame) -> DataFrame:
    """Keep the first record per booking and parse it. A later duplicate never replaces an invalid first record."""
    return type_bookings(keep_first(staged, BOOKING_KEY))


def get_rejected_bookings(staged: DataFrame) -> DataFrame:
    """Return each booking's first record if `clean_bookings` rejects it. Only keys of invalid records are shuffled."""
    invalid_records = materialize(untypable_bookings(staged))
    same_key_records = filter_by_key_hash(
        staged.select(*BOOKING_KEY, "record_id"), invalid_records, BOOKING_KEY
    )
    first_ids = same_key_records.groupBy(*BOOKING_KEY).agg(
        F.min("record_id").alias("record_id")
    )
    return invalid_records.join(first_ids, "record_id", "left_semi")


def get_rejected_values(
    rejected: DataFrame, dob_format: str = ISO_DATE_FORMAT
) -> DataFrame:
    """Return one row for each missing or invalid value that caused a record to be rejected."""
    error_structs = [
        F.when(
            has_error,
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")),
        )
        for name, has_error in _booking_parse_errors(dob_format).items()
    ]
    rejected_values = rejected.select(
        "record_id", "load_nbr", F.inline(F.array_compact(F.array(*error_structs)))
    )
    reason = F.when(all_non_empty("raw_value"), "invalid").otherwise("missing")
    return rejected_values.select(
        "record_id", "column_name", "load_nbr", "raw_value", reason.alias("reason")
    )


def _booking_parse_errors(dob_format: str) -> dict[str, Column]:
    return {
        "dob": all_non_empty("dob") & parse_date(F.col("dob"), dob_format).isNull(),
        "total_fare_amount": parse_number(F.col("total_fare_amount")).isNull(),
        "reward_points": parse_integer(F.col("reward_points")).isNull(),
        "luggage_weight": parse_number(F.col("luggage_weight")).isNull(),
    }


def _has_parse_error(dob_format: str) -> Column:
    return reduce(or_, _booking_parse_errors(dob_format).values())
