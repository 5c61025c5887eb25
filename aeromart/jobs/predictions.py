"""Model jobs. Each prediction job writes its holdout error and a baseline error to the `<model>_errors` table."""

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.jobs import inputs
from aeromart.models import (
    delays,
    demand,
    fares,
    imputation,
    satisfaction,
    segments,
    training,
)
from aeromart.rules import ASPECTS
from aeromart.session import run_concurrently
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DELAY_TRAINING_ENDS = datetime(2024, 11, 1)


def predict_satisfaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict the probability of a good or excellent overall rating for each booking in the latest load."""
    model, scored = satisfaction.score_newest_load(inputs.bookings(spark, data_dir))
    errors = training.compute_error_metrics(
        scored, "satisfied", "probability", "baseline", squared=True
    )
    _save_training_results(
        Warehouse.at(spark, warehouse_dir), "satisfaction", errors, model
    )
    return scored.drop("baseline")


def satisfaction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the overall score on the other seven scores per cabin to show which aspect matters most."""
    return satisfaction.fit_aspect_weights(inputs.bookings(spark, data_dir))


def predict_departure_delay(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = DELAY_TRAINING_ENDS,
) -> DataFrame:
    """Train on departures before the cutoff and predict the delay probability for those at or after it."""
    model, scored = delays.train_and_score_from_cutoff(
        inputs.departures(spark, data_dir), cutoff
    )
    errors = training.compute_error_metrics(
        scored, "delayed", "probability", "baseline", squared=True
    )
    _save_training_results(
        Warehouse.at(spark, warehouse_dir), "departure_delay", errors, model
    )
    return scored.drop("baseline")


def predict_fare(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each fare in the latest load with the expected fare for its cabin and flight, based on earlier loads."""
    model, scored = fares.score_latest_load(
        inputs.bookings(spark, data_dir), inputs.flights(spark, data_dir)
    )
    errors = training.compute_error_metrics(
        scored.filter("total_fare > 0"),
        "total_fare",
        "expected_fare",
        "baseline",
        squared=False,
    )
    _save_training_results(Warehouse.at(spark, warehouse_dir), "fare", errors, model)
    return scored.drop("baseline")


def segment_travellers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster travellers into four segments by their mean scores, and save the segment centroids and sizes."""
    centroids, assignments = segments.segment(inputs.bookings(spark, data_dir))
    Warehouse.at(spark, warehouse_dir).publish("traveller_segments", centroids)
    return assignments


def forecast_flight_bookings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast the latest load's bookings per flight number from earlier loads, and return forecasts with actuals."""
    forecasts = materialize(
        demand.forecast_latest_load(inputs.bookings(spark, data_dir))
    )
    errors = training.compute_error_metrics(
        forecasts, "actual_bookings", "forecast", "previous_bookings", squared=False
    )
    _save_training_results(
        Warehouse.at(spark, warehouse_dir), "booking_forecast", errors
    )
    return forecasts


def fill_missing_feedback(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all eight scores for each booking, imputing missing or invalid ones and listing them in `estimated`.

    The initial fit holds out 10% of the bookings to measure its error. The final imputer uses all bookings.
    """
    feedback = imputation.with_trip_features(
        inputs.bookings(spark, data_dir), inputs.departures(spark, data_dir)
    )
    is_holdout = F.pmod(F.xxhash64("record_id"), F.lit(10)) == 0
    imputer = imputation.Imputer.fit(feedback.filter(~is_holdout))
    errors = training.compute_error_metrics(
        imputer.trial(feedback.filter(is_holdout)),
        "actual",
        "estimate",
        "baseline",
        squared=True,
    )
    _save_training_results(
        Warehouse.at(spark, warehouse_dir), "feedback_imputation", errors
    )
    final_imputer = imputation.Imputer(
        imputer.products + imputation.Imputer.fit(feedback.filter(is_holdout)).products
    )
    return final_imputer.fill(feedback).select(
        "record_id", "flight_id", "travel_class", *ASPECTS, "estimated"
    )


def _save_training_results(
    warehouse: Warehouse,
    name: str,
    errors: DataFrame,
    model: PipelineModel | None = None,
) -> None:
    def publish_metrics() -> None:
        log.info(
            "Model %s: %s",
            name,
            warehouse.publish(f"{name}_errors", errors).first().asDict(),
        )

    if model is None:
        publish_metrics()
    else:
        run_concurrently(
            warehouse.spark,
            publish_metrics,
            lambda: training.save_model(warehouse, name, model),
        )
