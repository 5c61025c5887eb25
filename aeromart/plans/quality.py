"""Data quality checks for duplicate, unrecognized, late and inconsistent records in the feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions.parsing import parse_timestamp
from aeromart.functions.text import encode_labels, all_non_empty, all_not_null
from aeromart.functions.times import MINUTES_PER_DAY, minutes_between
from aeromart.operators.joins import salted_join
from aeromart.operators.key_filter import KeyFilter
from aeromart.operators.layout import union_all
from aeromart.operators.ordered import last_before, with_running_aggregates
from aeromart.rules import (
    BOOKING_KEY,
    CABIN_SEATS,
    DEPARTURE_KEY,
    FEEDBACK_COLUMNS,
    FEEDBACK_SCALE,
    ROUTE_KEY,
)
from aeromart.schemas import PASSENGERS, Feed
from aeromart.sources.scratch import materialize

DURATION_TOLERANCE_MINUTES = 2.5


def find_discarded_duplicates(feed_df: DataFrame) -> DataFrame:
    """Return each duplicate booking record with the fields that differ from the first record for its key."""
    compare_columns = [name for name in PASSENGERS.fields if name not in BOOKING_KEY]
    feed_df = materialize(KeyFilter.of_repeated(feed_df, BOOKING_KEY).passing(feed_df))
    # Serializing to JSON gives a single non-null join key that still distinguishes null from an empty string.
    join_key = F.to_json(F.array(*BOOKING_KEY))
    key_counts = feed_df.groupBy(*BOOKING_KEY).agg(
        F.min("record_id").alias("first_id"), F.count("*").alias("records")
    )
    duplicate_keys = key_counts.filter("records > 1").select(
        join_key.alias("booking"), "first_id"
    )
    matched_df = salted_join(
        feed_df.withColumn("booking", join_key), duplicate_keys, ["booking"]
    )
    matched_df = materialize(
        matched_df.select(
            "first_id", "record_id", "load_nbr", "flight_id", *compare_columns
        )
    )

    is_first = F.col("record_id") == F.col("first_id")
    first_records = matched_df.filter(is_first).select(
        "first_id", F.struct("load_nbr", *compare_columns).alias("kept")
    )
    changed_fields = (
        F.when(~F.col(name).eqNullSafe(F.col(f"kept.{name}")), name)
        for name in compare_columns
    )
    return salted_join(
        matched_df.filter(~is_first), first_records, ["first_id"]
    ).select(
        "record_id",
        "load_nbr",
        "flight_id",
        F.col("first_id").alias("kept_record_id"),
        F.col("kept.load_nbr").alias("kept_load_nbr"),
        F.concat_ws(",", *changed_fields).alias("changed_fields"),
    )


def profile_columns(records: DataFrame, feed: Feed) -> DataFrame:
    """Count the null, empty, distinct and over-length values of each feed column in a single scan."""
    unpivoted_df = records.unpivot([], list(feed.fields), "column_name", "value")
    value_counts = unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("records")
    )
    columns_df = records.sparkSession.range(1).select(
        F.explode(F.lit(list(feed.fields))).alias("column_name")
    )

    def count_records_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("records"))))

    length = F.length("value")
    return (
        union_all(value_counts, columns_df)
        .groupBy(F.lit(feed.received.name).alias("table_name"), "column_name")
        .agg(
            count_records_where(F.lit(True)).alias("row_count"),
            count_records_where(length.isNull()).alias("null_count"),
            count_records_where(length == 0).alias("empty_count"),
            F.count("value").alias("distinct_count"),
            F.max(length).alias("max_length"),
            count_records_where(
                length > encode_labels(F.col("column_name"), feed.limits)
            ).alias("over_limit"),
        )
    )


def find_unknown_labels(feed_df: DataFrame) -> DataFrame:
    """Count the non-empty feedback labels and travel classes that are not among the accepted values."""
    valid_labels = dict.fromkeys(FEEDBACK_COLUMNS.values(), FEEDBACK_SCALE) | {
        "travel_class": CABIN_SEATS
    }
    unknown_exprs = {
        name: F.when(~F.col(name).isin("", *labels), F.col(name))
        for name, labels in valid_labels.items()
    }
    return (
        feed_df.withColumns(unknown_exprs)
        .unpivot("load_nbr", list(unknown_exprs), "column_name", "raw_value")
        .dropna(subset="raw_value")
        .groupBy("column_name", "raw_value")
        .agg(
            F.count("*").alias("records"),
            F.min("load_nbr").alias("first_load_nbr"),
            F.max("load_nbr").alias("last_load_nbr"),
        )
    )


def find_orphan_keys(
    bookings: DataFrame, flights: DataFrame, operations: DataFrame, delays: DataFrame
) -> DataFrame:
    """Return the foreign key values that have no match in the referenced feed."""
    flight_ids = flights.select("flight_id")
    checks = {
        "booking_flight": (bookings, "flight_id", flight_ids),
        "operation_flight": (operations, "flight_id", flight_ids),
        "operation_airport": (
            operations,
            "airport_code",
            flights.select(F.explode(F.array(*ROUTE_KEY))),
        ),
        "flight_delay_code": (flights, "delay_code", delays.select("delay_code")),
    }
    return union_all(
        *(_find_unmatched_keys(name, *check) for name, check in checks.items())
    )


def find_schedule_errors(flights: DataFrame) -> DataFrame:
    """Validate the schedules of typed flight reports and return one row per report and failed check."""
    departure = F.col("scheduled_departure")
    arrival = F.col("scheduled_arrival")
    hours = F.col("travel_duration_hours")
    error_conditions = {
        "no_departure_time": departure.isNull(),
        "no_arrival_time": arrival.isNull(),
        "no_duration": hours.isNull(),
        "arrival_not_after_departure": arrival <= departure,
        "duration_mismatch": F.abs(minutes_between(departure, arrival) - 60 * hours)
        > DURATION_TOLERANCE_MINUTES,
    }
    errors = F.array(
        *(F.when(condition, name) for name, condition in error_conditions.items())
    )
    return flights.select(
        "record_id", F.explode(errors).alias("fault"), "flight_id"
    ).dropna(subset="fault")


def summarize_record_lateness(
    records: DataFrame, feed: Feed, event_time_column: str
) -> DataFrame:
    """Count the records per load that arrived before their event time, over a day after it, or without one."""
    lag = F.col("lag")
    parsed_df = records.withColumn(
        "event_time", parse_timestamp(F.col(event_time_column))
    )
    return (
        parsed_df.withColumn(
            "lag", minutes_between(F.col("event_time"), F.col("received_at"))
        )
        .groupBy(F.lit(feed.name).alias("feed"), "load_nbr")
        .agg(
            F.count("*").alias("records"),
            F.count_if(lag.isNull()).alias("untimed"),
            F.count_if(lag < 0).alias("early"),
            F.count_if(lag > MINUTES_PER_DAY).alias("late"),
            F.max(lag).alias("max_lag_minutes"),
        )
    )


def find_status_changes(feed_df: DataFrame) -> DataFrame:
    """Summarize status transitions between consecutive reports for a departure, with the minutes between reports."""
    parsed_df = feed_df.withColumn(
        "scheduled_departure", parse_timestamp(F.col("scheduled_departure"))
    )
    reports = materialize(
        parsed_df.select(
            *DEPARTURE_KEY, "record_id", "received_at", "airline", "status"
        )
    )
    reports = reports.filter(
        all_non_empty("flight_id") & all_not_null("scheduled_departure")
    )
    lagged_df = with_running_aggregates(
        reports,
        DEPARTURE_KEY,
        ["record_id"],
        old=last_before(F.struct("status", "received_at")),
    )
    gap = minutes_between(F.col("old.received_at"), F.col("received_at"))
    return (
        lagged_df.filter(
            all_not_null("old") & ~F.col("status").eqNullSafe(F.col("old.status"))
        )
        .groupBy(
            "airline",
            F.col("old.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("corrections"),
            F.avg(gap).alias("mean_minutes"),
            F.max(gap).alias("max_minutes"),
        )
    )


def _find_unmatched_keys(
    check_name: str, records: DataFrame, column: str, reference_keys: DataFrame
) -> DataFrame:
    key_counts = (
        records.filter(all_non_empty(column))
        .groupBy(F.col(column).alias("missing_value"))
        .agg(F.count("*").alias("records"), F.min("record_id").alias("first_record_id"))
    )
    unmatched_df = key_counts.join(
        reference_keys.toDF("missing_value").distinct(), "missing_value", "left_anti"
    )
    return unmatched_df.select(F.lit(check_name).alias("check_name"), "*")
