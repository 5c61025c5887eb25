"""Delay, cancellation and traffic metrics. All except `summary` expect the latest report for each departure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.text import blank_to_null, all_non_empty, all_not_null
from aeromart.functions.times import epoch_minutes, is_weekend, month_start
from aeromart.operators.dedupe import keep_first, keep_last, top_per_key
from aeromart.operators.graphs import find_roots
from aeromart.operators.joins import asof_join
from aeromart.operators.ordered import sum_preceding, with_running_aggregates
from aeromart.operators.sliding import with_sliding_aggregates
from aeromart.plans.departures import is_flown
from aeromart.rules import (
    CANCELLED,
    DELAYED,
    DEPARTURE_KEY,
    DISRUPTED_STATUSES,
    LATE_INBOUND_CODE,
    ON_TIME,
    ROUTE_KEY,
)
from aeromart.sources.scratch import materialize

BOARD_STATUSES = {"on_time": ON_TIME, "delayed": DELAYED, "cancelled": CANCELLED}


def is_disrupted() -> Column:
    """Return a predicate that is true for delayed or cancelled departures and false otherwise (never null)."""
    return F.coalesce(F.col("status").isin(*DISRUPTED_STATUSES), F.lit(False))


def summary(dim_flight: DataFrame) -> DataFrame:
    """Count flight dimension rows by route, status and delay reason, with shares of the route and airline totals."""
    route_key = [
        "airline_txt",
        "source_airport_code_txt",
        "destination_airport_code_txt",
    ]
    counts = dim_flight.groupBy(*route_key, "status_txt", "description_txt").agg(
        F.count("*").alias("flight_rows")
    )
    row_count = F.col("flight_rows")
    return counts.withColumn(
        "airline_share",
        row_count / F.sum(row_count).over(Window.partitionBy("airline_txt")),
    ).select(
        *counts.columns,
        (row_count / F.sum(row_count).over(Window.partitionBy(*route_key))).alias(
            "route_share"
        ),
        "airline_share",
    )


def summarize_monthly_delay_reasons(
    departures: DataFrame, delays: DataFrame
) -> DataFrame:
    """Build a monthly Pareto table of delay codes, using the latest description of each code."""
    time = F.col("scheduled_departure")
    delay_counts = (
        departures.filter(F.col("status") == DELAYED)
        .groupBy(
            month_start(time).alias("month_start"),
            blank_to_null(F.col("delay_code")).alias("delay_code"),
        )
        .agg(
            F.count("*").alias("delays"),
            F.count_if(is_weekend(time)).alias("weekend_delays"),
        )
    )
    descriptions = keep_last(delays, ["delay_code"]).select("delay_code", "description")
    month_window = Window.partitionBy("month_start")
    rank_window = month_window.orderBy(F.desc("delays"), F.asc_nulls_last("delay_code"))
    return delay_counts.join(descriptions, "delay_code", "left").select(
        "month_start",
        F.row_number().over(rank_window).alias("reason_rank"),
        "delay_code",
        "description",
        "delays",
        "weekend_delays",
        (F.sum("delays").over(rank_window) / F.sum("delays").over(month_window)).alias(
            "cumulative_share"
        ),
    )


def find_most_disrupted_routes(
    departures: DataFrame, top_n: int = 10, min_departures: int = 20
) -> DataFrame:
    """Return each airline's `top_n` routes by disruption rate, among routes with at least `min_departures`."""
    routes = (
        departures.filter(all_non_empty("airline", *ROUTE_KEY))
        .groupBy("airline", *ROUTE_KEY)
        .agg(
            F.count("*").alias("departures"),
            F.count_if(is_disrupted()).alias("disrupted"),
        )
        .filter(F.col("departures") >= min_departures)
        .withColumn("disrupted_share", F.col("disrupted") / F.col("departures"))
    )
    order = [F.desc("disrupted_share"), F.desc("departures"), *ROUTE_KEY]
    ranked = top_per_key(routes, ["airline"], order, top_n, "route_rank")
    return ranked.select(
        "airline",
        "route_rank",
        *ROUTE_KEY,
        "departures",
        "disrupted",
        "disrupted_share",
    )


def daily_statuses(departures: DataFrame) -> DataFrame:
    """Count departures per source airport and day, broken down by status."""
    status = F.col("status")
    return (
        departures.filter(all_non_empty("source_airport_code"))
        .groupBy(
            F.col("source_airport_code").alias("airport_code"),
            F.col("scheduled_departure").cast("date").alias("flight_date"),
        )
        .agg(
            F.count("*").alias("departures"),
            *(
                F.count_if(status == label).alias(name)
                for name, label in BOARD_STATUSES.items()
            ),
            F.count_if(status.isNull() | ~status.isin(*BOARD_STATUSES.values())).alias(
                "other_status"
            ),
        )
    )


def compute_rolling_delay_rates(departures: DataFrame) -> DataFrame:
    """Compute each airport's daily delays and trailing 7-day delay rate. The window runs over daily aggregates."""
    window_7d = (
        Window.partitionBy("airport_code")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    daily_counts = daily_statuses(departures).select(
        "airport_code", "flight_date", "departures", "delayed"
    )
    rolling_counts = daily_counts.withColumns(
        {
            f"{name}_7d": F.sum(name).over(window_7d)
            for name in ("departures", "delayed")
        }
    )
    return rolling_counts.withColumn(
        "delay_rate_7d", F.col("delayed_7d") / F.col("departures_7d")
    )


def find_disruption_streaks(departures: DataFrame, min_length: int = 3) -> DataFrame:
    """Find each flight's streaks of consecutive disruptions, keyed by the count of preceding undisrupted departures."""
    materialized = materialize(departures.select(*DEPARTURE_KEY, "status"))
    runs = with_running_aggregates(
        materialized,
        ["flight_id"],
        ["scheduled_departure"],
        run=sum_preceding((~is_disrupted()).cast("int")),
    )
    return (
        runs.filter(is_disrupted())
        .groupBy("flight_id", "run")
        .agg(
            F.min("scheduled_departure").alias("first_departure"),
            F.max("scheduled_departure").alias("last_departure"),
            F.count("*").alias("departures"),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
        )
        .filter(F.col("departures") >= min_length)
        .drop("run")
    )


def find_peak_hours(departures: DataFrame) -> DataFrame:
    """Find the 60-minute window with the most take-offs and landings per airport and month. Ties go to the earliest."""
    endpoints = zip(ROUTE_KEY, ("scheduled_departure", "scheduled_arrival"))
    movements = F.array(
        *(
            F.struct(F.col(airport).alias("airport_code"), F.col(time).alias("time"))
            for airport, time in endpoints
        )
    )
    per_minute = (
        departures.filter(is_flown())
        .select(F.inline(movements))
        .filter(all_non_empty("airport_code") & all_not_null("time"))
        .groupBy("airport_code", "time")
        .count()
    )
    return (
        with_sliding_aggregates(
            per_minute, ["airport_code"], "time", 0, 59, in_hour=F.sum("count")
        )
        .groupBy("airport_code", month_start(F.col("time")).alias("month_start"))
        .agg(
            F.max_by("time", F.struct("in_hour", -epoch_minutes(F.col("time")))).alias(
                "peak_start"
            ),
            F.max("in_hour").alias("peak_movements"),
            F.sum("count").alias("month_movements"),
        )
    )


def trace_delay_propagation(
    departures: DataFrame, max_wait_minutes: int = 180
) -> DataFrame:
    """Link each delayed departure to the late inbound flight that caused it, if any, and to its chain's root delay.

    The feed has no aircraft ID, so the inbound flight is assumed to be the airline's last delayed arrival at that airport.
    """
    is_valid_delay = (F.col("status") == DELAYED) & (
        F.col("scheduled_arrival") > F.col("scheduled_departure")
    )
    delayed = materialize(departures.filter(is_valid_delay))
    join_key = ["airline", "airport"]
    outbound = delayed.filter(F.col("delay_code") == LATE_INBOUND_CODE).select(
        "record_id",
        "airline",
        F.col("source_airport_code").alias("airport"),
        "scheduled_departure",
    )
    inbound = delayed.select(
        "record_id",
        "airline",
        F.col("destination_airport_code").alias("airport"),
        "scheduled_arrival",
        "delay_code",
    )
    inbound = keep_first(
        inbound.filter(all_non_empty(*join_key)), [*join_key, "scheduled_arrival"]
    )
    edges = (
        asof_join(
            outbound,
            inbound,
            join_key,
            "scheduled_departure",
            "scheduled_arrival",
            within_minutes=max_wait_minutes,
        )
        .filter(all_not_null("match"))
        .selectExpr(
            "record_id AS node",
            "match.record_id AS parent",
            "match.delay_code AS label",
        )
    )
    chains = delayed.join(
        find_roots(edges), F.col("record_id") == F.col("node"), "left"
    )
    return chains.select(
        "record_id",
        "flight_id",
        F.col("parent").alias("parent_record_id"),
        F.coalesce("root", "record_id").alias("root_record_id"),
        F.when(all_not_null("root"), F.col("label"))
        .otherwise(F.col("delay_code"))
        .alias("root_delay_code"),
        F.zeroifnull("depth").cast("int").alias("depth"),
    )
