"""Streaming tables for operational monitoring: flight statuses, ground operations and passenger feedback."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeromart.functions.parsing import parse_timestamp
from aeromart.functions.text import all_non_empty
from aeromart.functions.times import (
    ntz_to_instant,
    instant_to_ntz,
    hour_start,
    timestamp_ntz_literal,
)
from aeromart.loading.increments import DEPARTURES, upsert_reports
from aeromart.operators.layout import union_all
from aeromart.plans.cleaning import type_flights
from aeromart.plans.ground import count_pre_departure_operations
from aeromart.plans.punctuality import BOARD_STATUSES, daily_statuses, is_disrupted
from aeromart.rules import FEEDBACK_SCALE, OVERALL_SCORE_COLUMN
from aeromart.schemas import FLIGHTS, OPERATIONS, PASSENGERS, Table, count_columns, text
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse
from aeromart.streaming.runner import start, start_upserts, read_feed_stream

# A record is timely if it arrives after its event time, and at most this many hours later.
MAX_LATENESS_HOURS = 24
DEDUPE_SALT_BUCKETS = 1024
PREPARATION_MINUTES = 180
ALERT_WINDOW = "7 days"
ALERT_MIN_RESPONSES = 5
ALERT_POOR_PERCENT = 40

_BOARD_COUNTS = ("departures", *BOARD_STATUSES, "other_status")
STATUS_BOARD = Table(
    "airport_status_board",
    {"airport_code": "string", "flight_date": "date"} | count_columns(*_BOARD_COUNTS),
    key=("airport_code", "flight_date"),
    cluster="unix_date(flight_date)",
)
BOARD_DEPARTURES = replace(DEPARTURES, name="airport_status_board_departures")
HOURLY_OPERATIONS = Table(
    "hourly_operations",
    {"airport_code": "string", "hour_start": "timestamp_ntz"}
    | count_columns("records", "operations"),
    key=("airport_code", "hour_start"),
)
UNTIMELY_OPERATIONS = Table("untimely_operations", OPERATIONS.received.columns)
FEEDBACK_ALERTS = Table(
    "poor_feedback_alerts",
    {"flight_id": "string", "window_start": "timestamp_ntz"}
    | count_columns("responses", "poor")
    | {"poor_share": "double"},
    key=("flight_id", "window_start"),
)
DISRUPTION_EVENTS = Table(
    "disruption_events",
    {"record_id": "bigint", "is_flight": "boolean", "time": "timestamp_ntz"}
    | text("flight_id", "airport_code", "status"),
)
DISRUPTED_FLIGHT_OPERATIONS = Table(
    "disrupted_flight_operations",
    {
        "record_id": "bigint",
        "flight_id": "string",
        "scheduled_departure": "timestamp_ntz",
        "status": "string",
    }
    | {"operations": "bigint", "last_operation_time": "timestamp_ntz"},
    key=("record_id",),
)
LIVE_TABLES = (
    STATUS_BOARD,
    BOARD_DEPARTURES,
    HOURLY_OPERATIONS,
    FEEDBACK_ALERTS,
    DISRUPTED_FLIGHT_OPERATIONS,
)


def keep_status_board(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> list[StreamingQuery]:
    """Count each airport's departures per day by status, with corrections replacing earlier reports.

    Each micro-batch adds the counts of the upserted reports and subtracts those of the reports they replace, so only
    the affected status board rows are read and written. Both stored tables are clustered by day.
    """

    def write_batch(flights_df: DataFrame, load_nbr: int) -> None:
        added_df, replaced_df = map(
            daily_statuses,
            upsert_reports(warehouse, flights_df, BOARD_DEPARTURES, load_nbr),
        )
        delta_df = materialize(
            added_df.unionByName(
                replaced_df.withColumns({name: -F.col(name) for name in _BOARD_COUNTS})
            )
        )
        totals_df = (
            union_all(
                delta_df,
                warehouse.read(STATUS_BOARD, before=load_nbr, matching=delta_df),
            )
            .groupBy(*STATUS_BOARD.key)
            .agg(*(F.sum(name).alias(name) for name in _BOARD_COUNTS))
        )
        warehouse.append(
            STATUS_BOARD, totals_df, load_nbr, withdrawn=F.col("departures") == 0
        )

    stream_df = type_flights(read_feed_stream(warehouse.spark, inbox, FLIGHTS))
    return [
        start(
            stream_df, warehouse, STATUS_BOARD, write_batch, every, [BOARD_DEPARTURES]
        )
    ]


def count_hourly_operations(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> list[StreamingQuery]:
    """Count timely records and distinct operations per airport and hour; a second query quarantines untimely records.

    Records must arrive in `received_at` order, which guarantees that no timely record falls behind the watermark.
    """
    records_df = read_feed_stream(warehouse.spark, inbox, OPERATIONS)
    records_df = records_df.withColumn("time", parse_timestamp(F.col("operation_time")))
    timely_df = (
        records_df.filter(_is_timely())
        .select(
            "record_id",
            "airport_code",
            "operation_id",
            ntz_to_instant(hour_start(F.col("time"))).alias("hour"),
        )
        .withWatermark("hour", f"{MAX_LATENESS_HOURS + 2} hours")
    )
    counts_df = timely_df.withColumns(
        {
            "records": F.lit(1),
            "operations": (~all_non_empty("operation_id")).cast("int"),
        }
    )
    dedupe_keys = ["airport_code", "hour", "operation_id"]
    # Streaming deduplication has no map-side step, so deduplicate on a salted key first to avoid skew from resends.
    distinct_operations_df = (
        timely_df.filter(all_non_empty("operation_id"))
        .select(
            *dedupe_keys,
            F.pmod(F.xxhash64("record_id"), F.lit(DEDUPE_SALT_BUCKETS)).alias("salt"),
        )
        .dropDuplicates()
        .dropDuplicates(dedupe_keys)
        .withColumn("operations", F.lit(1))
    )
    hourly_df = (
        union_all(counts_df, distinct_operations_df)
        .groupBy("airport_code", "hour")
        .agg(F.sum("records").alias("records"), F.sum("operations").alias("operations"))
        .withColumn("hour_start", instant_to_ntz(F.col("hour")))
    )

    def quarantine_batch(batch_df: DataFrame, load_nbr: int) -> None:
        warehouse.append(UNTIMELY_OPERATIONS, batch_df, load_nbr)

    return [
        start_upserts(hourly_df, warehouse, HOURLY_OPERATIONS, every),
        start(
            records_df.filter(~_is_timely()),
            warehouse,
            UNTIMELY_OPERATIONS,
            quarantine_batch,
            every,
        ),
    ]


def raise_feedback_alerts(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> list[StreamingQuery]:
    """Alert on flights with too many poor overall ratings in a 7-day sliding window starting at any midnight.

    An alert is raised as soon as the thresholds are met and is deleted if later responses bring the share of poor
    ratings back below the threshold. Records must arrive in `received_at` order, with a tolerance of one day.
    """
    rating = F.col(OVERALL_SCORE_COLUMN)
    response_count = F.col("responses")
    poor_count = F.col("poor")
    windowed_df = (
        read_feed_stream(warehouse.spark, inbox, PASSENGERS)
        .filter(all_non_empty("flight_id") & rating.isin(*FEEDBACK_SCALE))
        .select(
            "flight_id", rating, ntz_to_instant(F.col("received_at")).alias("received")
        )
        .withWatermark("received", "1 day")
        .groupBy("flight_id", F.window("received", ALERT_WINDOW, "1 day"))
        .agg(
            F.count("*").alias("responses"), F.count_if(rating == "Poor").alias("poor")
        )
        .filter((response_count >= ALERT_MIN_RESPONSES) & (poor_count > 0))
        .withColumns(
            {
                "window_start": instant_to_ntz(F.col("window.start")),
                "poor_share": poor_count / response_count,
            }
        )
    )
    is_below_threshold = poor_count * 100 < response_count * ALERT_POOR_PERCENT
    return [
        start_upserts(
            windowed_df, warehouse, FEEDBACK_ALERTS, every, withdrawn=is_below_threshold
        )
    ]


def explain_disruptions(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> list[StreamingQuery]:
    """Count timely pre-departure operations for each timely delay or cancellation report, in any arrival order.

    A stream-stream join would emit every report-operation pair. Instead, both streams go to an event log, and each
    micro-batch recomputes the counts for the time range its events can affect; a time filter prunes older events.
    """
    spark = warehouse.spark
    join_keys = ["flight_id", "airport_code"]
    reports_df = (
        read_feed_stream(spark, inbox, FLIGHTS)
        .filter(is_disrupted())
        .withColumn("is_flight", F.lit(True))
    )
    reports_df = reports_df.withColumnsRenamed(
        {"source_airport_code": "airport_code", "scheduled_departure": "time"}
    )
    operations_df = read_feed_stream(spark, inbox, OPERATIONS).withColumn(
        "is_flight", F.lit(False)
    )
    operations_df = operations_df.withColumnRenamed("operation_time", "time")
    events_df = union_all(reports_df, operations_df).withColumn(
        "time", parse_timestamp(F.col("time"))
    )
    events_df = events_df.filter(_is_timely() & all_non_empty(*join_keys)).select(
        *DISRUPTION_EVENTS.columns
    )

    def write_batch(batch_df: DataFrame, load_nbr: int) -> None:
        appended_df = warehouse.append(DISRUPTION_EVENTS, batch_df, load_nbr)
        min_time, max_time = appended_df.agg(F.min("time"), F.max("time")).first()
        if min_time is None:
            return
        event_time = F.col("time")
        margin = F.make_dt_interval(mins=F.lit(PREPARATION_MINUTES))
        recent_df = warehouse.read(DISRUPTION_EVENTS, before=load_nbr + 1).filter(
            event_time.between(
                timestamp_ntz_literal(min_time) - margin,
                timestamp_ntz_literal(max_time) + margin,
            )
        )
        affected_df = recent_df.filter(
            F.col("is_flight") & (event_time >= timestamp_ntz_literal(min_time))
        )
        counts_df = count_pre_departure_operations(
            affected_df, recent_df.filter("NOT is_flight"), PREPARATION_MINUTES
        )
        warehouse.append(
            DISRUPTED_FLIGHT_OPERATIONS,
            counts_df.withColumn("scheduled_departure", event_time),
            load_nbr,
        )

    return [
        start(
            events_df,
            warehouse,
            DISRUPTION_EVENTS,
            write_batch,
            every,
            [DISRUPTED_FLIGHT_OPERATIONS],
        )
    ]


def _is_timely() -> Column:
    event_time = F.col("time")
    on_time = F.col("received_at").between(
        event_time, event_time + F.make_dt_interval(hours=F.lit(MAX_LATENESS_HOURS))
    )
    return F.coalesce(on_time, F.lit(False))
