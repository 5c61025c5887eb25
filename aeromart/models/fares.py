"""Predict the typical fare per flight and cabin by regressing log fare on cabin, airline and flight duration."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.text import all_non_empty
from aeromart.models import training
from aeromart.operators.joins import salted_join
from aeromart.operators.layout import union_all
from aeromart.operators.skew import KeySample
from aeromart.sources.scratch import materialize

FEATURES = ("cabin", "airline", "timed", "log_hours", "log_hours_squared")
_PLAUSIBLE_HOURS = (0.1, 24)
_MAX_LOG_FARE = 700.0


def build_flight_features(flights: DataFrame) -> DataFrame:
    """Build features per flight number from its latest airline and its median duration, which is robust to outliers."""
    hours = F.col("travel_duration_hours")
    log_hours = F.log(
        F.percentile_approx(F.when(hours.between(*_PLAUSIBLE_HOURS), hours), 0.5, 100)
    )
    return (
        flights.filter(all_non_empty("flight_id"))
        .groupBy("flight_id")
        .agg(
            F.max_by("airline", "record_id").alias("airline"),
            log_hours.isNotNull().cast("int").alias("timed"),
            log_hours.alias("log_hours"),
            (log_hours * log_hours).alias("log_hours_squared"),
        )
    )


def score_latest_load(
    bookings: DataFrame, flights: DataFrame
) -> tuple[PipelineModel, DataFrame]:
    """Train on positive fares from earlier loads and score the latest load with an `expected_fare` and a `baseline`.

    The baseline is the median fare for the booking's travel class.
    """
    cabin = F.trim("travel_class").alias("cabin")
    fares = bookings.select(
        "record_id", "load_nbr", "flight_id", "travel_class", cabin, "total_fare"
    )
    train_df, latest_df = training.split_at_latest_load(fares)
    train_df = train_df.filter(F.col("total_fare") > 0)
    flight_features = materialize(build_flight_features(flights))
    model = _fit(train_df, flight_features)

    median_fare = F.percentile_approx("total_fare", 0.5)
    class_medians = train_df.groupBy("travel_class").agg(
        median_fare.alias("class_median")
    )
    key_sample = KeySample.of(latest_df, ["flight_id", "travel_class"])
    enriched_df = salted_join(
        latest_df, flight_features, ["flight_id"], "left", sample=key_sample
    )
    enriched_df = salted_join(
        enriched_df, class_medians, ["travel_class"], "left", sample=key_sample
    )
    log_fare = F.greatest(
        F.least("prediction", F.lit(_MAX_LOG_FARE)), F.lit(-_MAX_LOG_FARE)
    )
    return model, model.transform(enriched_df).select(
        "record_id",
        "total_fare",
        F.exp(log_fare).alias("expected_fare"),
        F.coalesce("class_median", train_df.agg(median_fare).scalar()).alias(
            "baseline"
        ),
    )


def _fit(train_df: DataFrame, flight_features: DataFrame) -> PipelineModel:
    """Fit on the mean log fare per flight and cabin, weighted by row count.

    Rows in a group share the same features, so this is equivalent to fitting on the individual fares.
    """
    grouped_df = train_df.groupBy("flight_id", "cabin").agg(
        F.avg(F.log("total_fare")).alias("label"),
        F.count("*").cast("double").alias("weight"),
    )
    # A prior with negligible weight keeps the fit well defined when there is no training data yet.
    prior_df = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1e-6 AS weight"
    )
    examples = materialize(
        union_all(grouped_df.join(flight_features, "flight_id", "left"), prior_df)
    )
    regression = LinearRegression(
        weightCol="weight", regParam=1e-4, standardization=False, solver="normal"
    )
    return training.fit_hashed_pipeline(examples, FEATURES, regression, width=512)
