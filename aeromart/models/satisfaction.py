"""Model overall passenger satisfaction and its drivers."""

from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.text import all_not_null
from aeromart.models import training
from aeromart.operators.layout import create_literal_df
from aeromart.operators.moments import cross_products, to_symmetric_matrix
from aeromart.rules import (
    CABIN_SEATS,
    FEEDBACK_COLUMNS,
    FEEDBACK_SCALE,
    OVERALL_SCORE_COLUMN,
    SERVICE_ASPECTS,
)

FEATURES = (*SERVICE_ASPECTS, "travel_class", "luggage_status")


def build_labeled_examples(bookings: DataFrame) -> DataFrame:
    """Return the features and `satisfied` label for each booking. Missing scores are treated as the scale midpoint."""
    midpoint = sum(FEEDBACK_SCALE.values()) / len(FEEDBACK_SCALE)
    centred_scores = {
        aspect: F.col(FEEDBACK_COLUMNS[aspect]) - midpoint for aspect in SERVICE_ASPECTS
    }
    satisfied = (F.col(OVERALL_SCORE_COLUMN) >= FEEDBACK_SCALE["Good"]).alias(
        "satisfied"
    )
    return bookings.withColumns(centred_scores).select(
        "record_id", "load_nbr", *FEATURES, satisfied
    )


def score_newest_load(bookings: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Train on earlier loads and score the latest load's bookings with a `probability` and a `baseline`."""
    train_df, latest_df = training.split_at_latest_load(
        build_labeled_examples(bookings)
    )
    model = training.fit_logistic_regression(
        train_df, FEATURES, "satisfied", penalty=1.0
    )
    prediction_cols = {
        "probability": training.predicted_probability(),
        "baseline": training.compute_base_rate(train_df, "satisfied"),
    }
    return model, model.transform(latest_df).withColumns(prediction_cols).select(
        "record_id", "satisfied", *prediction_cols
    )


def fit_aspect_weights(bookings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of the overall score on the seven aspect scores per cabin, using complete responses.

    Spark aggregates the normal equations as integers, and they are solved with exact rational arithmetic. A singular
    system, which yields null coefficients, is therefore detected without rounding error.
    """
    terms = {"intercept": "1"} | {
        aspect: FEEDBACK_COLUMNS[aspect] for aspect in SERVICE_ASPECTS
    }
    complete_df = bookings.filter(
        F.col("travel_class").isin(*CABIN_SEATS)
        & all_not_null(*FEEDBACK_COLUMNS.values())
    )
    gram_by_cabin = complete_df.groupBy("travel_class").agg(
        cross_products([*terms.values(), OVERALL_SCORE_COLUMN])
    )
    rows = []
    for travel_class, gram_triangle in gram_by_cabin.collect():
        equations = to_symmetric_matrix(gram_triangle)[:-1]
        rows += [
            (travel_class, term, weight, equations[0][0])
            for term, weight in zip(terms, _solve_normal_equations(equations))
        ]
    schema = {
        "travel_class": "string",
        "term": "string",
        "coefficient": "double",
        "responses": "bigint",
    }
    return create_literal_df(bookings.sparkSession, rows, schema)


def _solve_normal_equations(equations: list[list[int]]) -> list[float | None]:
    """Solve by Gauss-Jordan elimination without pivoting: in normal equations, a zero pivot implies a singular matrix."""
    rows = [[Fraction(value) for value in equation] for equation in equations]
    for i in range(len(rows)):
        if rows[i][i] == 0:
            return [None] * len(rows)
        pivot_row = [value / rows[i][i] for value in rows[i]]
        rows = [
            pivot_row if j == i else [a - row[i] * b for a, b in zip(row, pivot_row)]
            for j, row in enumerate(rows)
        ]
    return [float(row[-1]) for row in rows]
