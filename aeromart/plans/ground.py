"""Ground operations: departure matching, handling times and operator shifts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.parsing import parse_timestamp
from aeromart.functions.text import blank_to_null, all_non_empty, all_not_null
from aeromart.functions.times import epoch_minutes, minutes_between
from aeromart.operators import quantiles
from aeromart.operators.joins import asof_join, salted_join
from aeromart.operators.layout import union_all
from aeromart.operators.skew import NO_HOT_GROUPS
from aeromart.operators.sliding import with_sliding_aggregates
from aeromart.rules import DEPARTURE_KEY
from aeromart.sources.scratch import materialize


def deduplicate_operations(operations: DataFrame) -> DataFrame:
    """Keep the first typed record of each operation, parse its timestamp and add its record count as `copies`.

    Records without an ID cannot be identified as duplicates, so each is treated as a separate operation.
    """
    fallback_key = F.when(~all_non_empty("operation_id"), F.col("record_id"))
    value_columns = [name for name in operations.columns if name != "operation_id"]
    deduplicated = operations.groupBy(
        "operation_id", fallback_key.alias("anonymous")
    ).agg(
        *(F.min_by(name, "record_id").alias(name) for name in value_columns),
        F.count("*").alias("copies")
    )
    parsed = deduplicated.withColumn(
        "operation_time", parse_timestamp(F.col("operation_time"))
    )
    return parsed.select(*operations.columns, "copies")


def summary(dim_operations: DataFrame) -> DataFrame:
    """Count operations, distinct flights and distinct phone numbers by airport and type, including all subtotals."""
    group_key = ["airport_code_txt", "operation_type_txt"]
    distinct_columns = ["flight_id_txt", "operator_contact_txt"]
    level = F.get(
        F.lit(["airport_type", "airport", "type", "all"]), F.grouping_id().cast("int")
    )
    # Pre-aggregate each group by flight and by phone number to reduce the number of rows the cube expands.
    preaggregated = dim_operations.groupingSets(
        [[*group_key, name] for name in distinct_columns], *group_key, *distinct_columns
    ).agg(F.when(F.grouping("flight_id_txt") == 0, F.count("*")).alias("operations"))
    totals = preaggregated.cube(*group_key).agg(
        level.alias("level"),
        F.sum("operations").alias("operations"),
        F.count_distinct(blank_to_null(F.col("flight_id_txt"))).alias("flights"),
        F.count_distinct("operator_contact_txt").alias("contacts"),
    )
    return totals.select("level", *group_key, "operations", "flights", "contacts")


def with_next_departure(
    operations: DataFrame, departures: DataFrame, max_lead_minutes: int = 360
) -> DataFrame:
    """Match each deduplicated operation to its flight's next departure from that airport within `max_lead_minutes`."""
    join_key = ["flight_id", "airport_code"]
    outbound = departures.select(
        *DEPARTURE_KEY, F.col("source_airport_code").alias("airport_code"), "status"
    )
    matched = asof_join(
        operations.select("record_id", *join_key, "operation_time"),
        outbound.filter(all_non_empty(*join_key)),
        join_key,
        "operation_time",
        "scheduled_departure",
        forward=True,
        within_minutes=max_lead_minutes,
    )
    lead_minutes = minutes_between(
        F.col("operation_time"), F.col("match.scheduled_departure")
    ).cast("int")
    return matched.select(
        "record_id",
        *join_key,
        "operation_time",
        "match.*",
        lead_minutes.alias("lead_minutes")
    )


def count_pre_departure_operations(
    reports: DataFrame, operations: DataFrame, lookback_minutes: int
) -> DataFrame:
    """Return reports with operations for the same flight and airport in the `lookback_minutes` up to their `time`.

    Expects materialized `reports`. Adds the `operations` count and `last_operation_time`. Both sides are
    pre-aggregated per minute to avoid the row explosion of a many-to-many join.
    """
    key = ["flight_id", "airport_code"]
    events = union_all(
        reports.select(*key, "time"),
        operations.select(*key, "time", F.col("time").alias("done")),
    )
    per_minute = events.groupBy(*key, "time").agg(
        F.count("done").alias("count"), F.max("done").alias("done")
    )
    aggregates = {"operations": F.sum("count"), "last_operation_time": F.max("done")}
    window_counts = with_sliding_aggregates(
        per_minute, key, "time", -lookback_minutes, 0, **aggregates
    ).select(*key, "time", *aggregates)
    return salted_join(
        reports, window_counts.filter(F.col("operations") > 0), [*key, "time"]
    )


def compute_handling_times(matched_operations: DataFrame) -> DataFrame:
    """Summarize the minutes between each departure's first and last operation, by airport and status."""
    group_key = ["airport_code", "status"]
    span_histogram = (
        matched_operations.filter(all_not_null("scheduled_departure"))
        .groupBy(*DEPARTURE_KEY, *group_key)
        .agg(
            (F.max("lead_minutes") - F.min("lead_minutes")).alias("span"),
            F.count("*").alias("operations"),
        )
        .filter(F.col("operations") >= 2)
        .groupBy(*group_key, "span")
        .agg(F.count("*").alias("count"), F.sum("operations").alias("operations"))
    )
    # Spans are whole minutes bounded by the as-of join tolerance, so histograms are small and need no skew handling.
    return (
        quantiles.with_ranks(span_histogram, group_key, "span", NO_HOT_GROUPS)
        .groupBy(*group_key)
        .agg(
            F.sum("count").alias("departures"),
            F.sum("operations").alias("operations"),
            (F.sum(F.col("span") * F.col("count")) / F.sum("count")).alias(
                "mean_span_minutes"
            ),
            quantiles.percentile("span", 90).alias("p90_span_minutes"),
        )
    )


def sessionize_shifts(operations: DataFrame, break_minutes: int = 240) -> DataFrame:
    """Sessionize deduplicated operations into shifts per airport and operator, splitting on gaps over `break_minutes`.

    Such a gap cannot occur within a time bucket of `break_minutes`, so operations are pre-aggregated per bucket. The
    window then processes only a few rows per operator and day, even when the data is skewed towards one operator.
    """
    operator_key = ["airport_code", "operator_name"]
    time = F.col("operation_time")
    bucketed_operations = materialize(
        operations.filter(all_non_empty(*operator_key) & all_not_null("operation_time"))
        .groupBy(
            *operator_key,
            F.floor(epoch_minutes(time) / break_minutes).alias("period"),
            "flight_id"
        )
        .agg(
            F.min(time).alias("start"),
            F.max(time).alias("end"),
            F.count("*").alias("operations"),
        )
    )
    operator_window = Window.partitionBy(*operator_key).orderBy("period")
    gap_minutes = minutes_between(F.lag("end").over(operator_window), F.col("start"))
    shift_lookup = (
        bucketed_operations.groupBy(*operator_key, "period")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("after_break", gap_minutes > break_minutes)
        .select(
            *operator_key,
            "period",
            F.count_if("after_break").over(operator_window).alias("shift")
        )
    )
    return (
        salted_join(
            bucketed_operations,
            shift_lookup,
            [*operator_key, "period"],
            spread_by=["flight_id"],
        )
        .groupBy(*operator_key, "shift")
        .agg(
            F.min("start").alias("shift_start"),
            F.max("end").alias("shift_end"),
            F.sum("operations").alias("operations"),
            F.count_distinct(blank_to_null(F.col("flight_id"))).alias("flights"),
        )
        .drop("shift")
    )
