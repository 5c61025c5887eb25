"""Predict the probability of a departure delay from schedule features."""

import math
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.times import timestamp_ntz_literal
from aeromart.models import training
from aeromart.rules import DELAYED, DEPARTURE_KEY, ON_TIME
from aeromart.sources.scratch import materialize

_FOURIER_TERMS = [
    (trig_fn, harmonic) for harmonic in (1, 2) for trig_fn in ("sin", "cos")
]
FEATURES = (
    "airline",
    "source_airport_code",
    "part_of_day",
    "hour",
    *(f"{trig_fn}{harmonic}" for trig_fn, harmonic in _FOURIER_TERMS),
)


def build_labeled_examples(departures: DataFrame) -> DataFrame:
    """Return the features and `delayed` label for each departure.

    Seasonality is encoded as annual and semiannual Fourier terms, which generalize to months not seen in training.
    """
    departure_time = F.col("scheduled_departure")
    status = F.col("status")
    seasonal_features = {
        f"{trig_fn}{harmonic}": F.call_function(
            trig_fn, F.month(departure_time) * (harmonic * math.tau / 12)
        )
        for trig_fn, harmonic in _FOURIER_TERMS
    }
    time_features = {
        "hour": F.hour(departure_time) / 12,
        "part_of_day": F.floor(F.hour(departure_time) / 5).cast("string"),
    }
    delayed = F.when(status.isin(DELAYED, ON_TIME), status == DELAYED).alias("delayed")
    return departures.withColumns(seasonal_features | time_features).select(
        *DEPARTURE_KEY, *FEATURES, delayed
    )


def train_and_score_from_cutoff(
    departures: DataFrame, cutoff: datetime
) -> tuple[PipelineModel, DataFrame]:
    """Train on departures before `cutoff` and score the rest with a `probability` and a `baseline`."""
    examples = materialize(build_labeled_examples(departures))
    is_before_cutoff = F.col("scheduled_departure") < timestamp_ntz_literal(cutoff)
    train_df = examples.filter(is_before_cutoff)
    model = training.fit_logistic_regression(
        train_df, FEATURES, "delayed", penalty=10.0
    )
    prediction_cols = {
        "probability": training.predicted_probability(),
        "baseline": training.compute_base_rate(train_df, "delayed"),
    }
    return model, model.transform(examples.filter(~is_before_cutoff)).withColumns(
        prediction_cols
    ).select(*DEPARTURE_KEY, "delayed", *prediction_cols)
