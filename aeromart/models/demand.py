"""Forecast the next load's bookings per flight number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.text import all_non_empty
from aeromart.models.training import split_at_latest_load
from aeromart.operators.joins import lookup_join
from aeromart.operators.ordered import sum_following, with_running_aggregates
from aeromart.sources.scratch import materialize

# Exponential decay factor: the weight of each load relative to the next one.
DECAY = 0.9


def forecast_latest_load(bookings: DataFrame, decay: float = DECAY) -> DataFrame:
    """Forecast each flight's bookings in the latest load from earlier loads, alongside its previous and actual counts.

    Assumes each flight keeps its typical share of bookings and the load is the same size as the previous one. The
    share is an exponentially weighted mean that excludes the flight's peak load, because a one-off charter does not
    predict the next month's demand.
    """
    booking_counts = (
        bookings.filter(all_non_empty("flight_id"))
        .groupBy("flight_id", "load_nbr")
        .agg(F.count("*").alias("bookings"))
    )
    history_df, latest_df = split_at_latest_load(booking_counts)

    load_sizes = materialize(
        history_df.groupBy("load_nbr").agg(F.sum("bookings").alias("size"))
    )
    load_weights = with_running_aggregates(
        load_sizes, [], ["load_nbr"], age=sum_following(F.lit(1))
    ).withColumn("weight", F.pow(decay, "age"))
    load_count, total_weight, previous_size = load_weights.agg(
        F.count("*"), F.sum("weight"), F.min_by("size", "age")
    ).first()
    weighted_df = lookup_join(
        history_df, load_weights, ["load_nbr"], spread_by=["flight_id"]
    )

    scaled_bookings = F.col("bookings") / F.col("size") * F.lit(previous_size)
    weight = F.col("weight")
    peak_weight = (
        F.max_by(weight, F.struct(scaled_bookings, "age"))
        if load_count > 2
        else F.lit(0.0)
    )
    trimmed_mean = (
        F.sum(scaled_bookings * weight) - F.max(scaled_bookings) * peak_weight
    ) / (F.lit(total_weight) - peak_weight)
    forecasts = weighted_df.groupBy("flight_id").agg(
        F.sum(F.when(F.col("age") == 0, F.col("bookings")).otherwise(0)).alias(
            "previous_bookings"
        ),
        F.greatest(trimmed_mean, F.lit(0.0)).alias("forecast"),
    )
    return forecasts.join(latest_df, "flight_id", "left").select(
        "flight_id",
        "previous_bookings",
        F.zeroifnull("bookings").alias("actual_bookings"),
        "forecast",
    )
