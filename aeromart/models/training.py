"""Shared helpers for training models, saving them and evaluating them on held-out data."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions.times import utc_now
from aeromart.operators.layout import union_all
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Warehouse


def split_at_latest_load(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (earlier loads, latest load), both read from one materialized copy."""
    materialized = materialize(df)
    is_latest_load = F.col("load_nbr") == F.lit(
        materialized.agg(F.max("load_nbr")).first()[0]
    )
    return materialized.filter(~is_latest_load), materialized.filter(is_latest_load)


def fit_hashed_pipeline(
    train_df: DataFrame, feature_cols: Sequence[str], estimator: Estimator, width: int
) -> PipelineModel:
    """Fit on hashed features. Strings are categorical, numbers are numeric, and null or unseen values add nothing."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=width
    )
    return Pipeline(stages=[hasher, estimator]).fit(train_df)


def fit_logistic_regression(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> PipelineModel:
    """Fit a logistic regression on a boolean label, ignoring rows where the label is null.

    Rows with identical features and label become one weighted example, so duplicates add no cost per iteration.
    One example of each class is added as a prior, which keeps the fit defined on small or single-class datasets.
    `penalty` is the precision of a Gaussian (L2) prior on each coefficient; its effect shrinks as the data grows.
    """
    label = F.col(label_col).cast("double").alias("label")
    weighted_examples = (
        df.dropna(subset=label_col)
        .groupBy(*feature_cols, label)
        .agg(F.count("*").alias("weight"))
    )
    prior = df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS weight"
    )
    train_df = materialize(union_all(weighted_examples, prior))
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    regression = LogisticRegression(
        weightCol="weight",
        regParam=penalty / total_weight,
        standardization=False,
        tol=1e-4,
    )
    return fit_hashed_pipeline(train_df, feature_cols, regression, width=1 << 15)


def predicted_probability() -> Column:
    """Return the positive-class probability for rows scored by a model from `fit_logistic_regression`."""
    return vector_to_array(F.col("probability"))[1]


def compute_base_rate(df: DataFrame, label_col: str) -> Column:
    """Return the positive rate of a boolean label, for use as a baseline prediction."""
    return df.agg(F.avg(F.col(label_col).cast("double"))).scalar()


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> str:
    """Save a model to a new timestamped directory and return the path to pass to `PipelineModel.load`."""
    path = f"{warehouse.root}/models/{name}/{utc_now():%Y%m%dT%H%M%S%f}"
    model.save(path)
    return path


def compute_error_metrics(
    predictions: DataFrame,
    label_col: str,
    prediction_col: str,
    baseline_col: str,
    squared: bool,
) -> DataFrame:
    """Return one row with the mean squared or absolute error of the model and the baseline, ignoring null labels."""

    def mean_error(estimate_col: str) -> Column:
        return F.avg(
            F.pow(
                F.abs(F.col(estimate_col) - F.col(label_col).cast("double")),
                2 if squared else 1,
            )
        )

    return predictions.dropna(subset=label_col).agg(
        F.lit("mean_squared_error" if squared else "mean_absolute_error").alias(
            "metric"
        ),
        F.count("*").alias("held_out_rows"),
        mean_error(prediction_col).alias("model_error"),
        mean_error(baseline_col).alias("baseline_error"),
    )
