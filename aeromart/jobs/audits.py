"""Data quality audits for rejected, dropped and duplicate records and for join fan-out."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.jobs import inputs
from aeromart.operators.layout import union_all
from aeromart.plans import cleaning, quality, reconciliation, staging
from aeromart.schemas import FEEDS, FLIGHTS, OPERATIONS, PASSENGERS, REJECTED_RECORDS
from aeromart.sources.feeds import read_archived_delivery, read_feed
from aeromart.sources.warehouse import Warehouse


def rejected_csv_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine records from all feeds that fail staging validation, with their location and rejection reason."""
    validated_by_feed = {
        feed: staging.check_records(read_archived_delivery(spark, data_dir, feed), feed)
        for feed in FEEDS
    }
    rejected_df = union_all(
        *(staging.rejected_records(df, feed) for feed, df in validated_by_feed.items())
    )
    return Warehouse.at(spark, warehouse_dir).publish(
        REJECTED_RECORDS.name, rejected_df
    )


def rejected_booking_values(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine each missing or invalid value that excludes a booking from the typed layer."""
    rejected_df = cleaning.get_rejected_values(
        cleaning.get_rejected_bookings(read_feed(spark, data_dir, PASSENGERS))
    )
    return Warehouse.at(spark, warehouse_dir).publish(
        "rejected_booking_values", rejected_df
    )


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List booking records dropped as duplicates and the fields in which each differs from the first occurrence."""
    return quality.find_discarded_duplicates(read_feed(spark, data_dir, PASSENGERS))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, distinct and over-length values in each column of each feed."""
    return union_all(
        *(
            quality.profile_columns(read_feed(spark, data_dir, feed), feed)
            for feed in FEEDS
        )
    )


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unrecognized feedback labels and travel classes."""
    return quality.find_unknown_labels(read_feed(spark, data_dir, PASSENGERS))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphan keys: flight numbers, airports and delay codes with no match in the referenced feed."""
    return quality.find_orphan_keys(
        *(read_feed(spark, data_dir, feed) for feed in FEEDS)
    )


def flight_schedule_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flight reports with missing or inconsistent timestamps or durations."""
    return quality.find_schedule_errors(inputs.flights(spark, data_dir))


def late_records_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight and operation records per load that arrived early, over a day late or without an event time."""
    event_time_cols = {FLIGHTS: "scheduled_departure", OPERATIONS: "operation_time"}
    return union_all(
        *(
            quality.summarize_record_lateness(
                read_feed(spark, data_dir, feed), feed, time_col
            )
            for feed, time_col in event_time_cols.items()
        )
    )


def bookings_missing_from_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List typed bookings that are missing from the fact table, with the reason for each."""
    return reconciliation.dropped_bookings(
        inputs.count_fact_rows_per_booking(spark, data_dir, "total_fare")
    )


def passenger_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected join fan-out of each passenger lookup by number of bookings per join key."""
    return reconciliation.lookup_fanout(inputs.bookings(spark, data_dir))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts, booking counts and fares across the seven stages from the raw feed to the fact table."""
    raw_df = read_feed(spark, data_dir, PASSENGERS)
    return reconciliation.funnel(
        raw_df, inputs.count_fact_rows_per_booking(spark, data_dir, "total_fare")
    )


def delay_code_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated delay codes and the join fan-out they cause in the flight dimension."""
    return reconciliation.delay_code_fanout(
        inputs.flights(spark, data_dir), inputs.delays(spark, data_dir)
    )


def flight_status_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departure status transitions per airline and report how long they take."""
    return quality.find_status_changes(read_feed(spark, data_dir, FLIGHTS))
