"""Impute missing passenger feedback scores.

A missing score is predicted by least squares from the booking's other scores, cabin, luggage status and flight delay
rate. A single pass computes the Gram matrix of these values. The regression for every missingness pattern is derived
from that matrix, so imputation is a simple projection.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions.text import all_not_null
from aeromart.operators.joins import salted_join
from aeromart.operators.moments import cross_products, dot_product, to_symmetric_matrix
from aeromart.rules import ASPECTS, DELAYED, FEEDBACK_COLUMNS, FEEDBACK_SCALE
from aeromart.sources.scratch import materialize

TRIP_FEATURES = (
    "constant",
    "is_business",
    "is_first_class",
    "luggage_trouble",
    "has_departures",
    "delay_share",
)
LUGGAGE_ISSUE_STATUSES = ("Delayed", "Damaged", "Lost")

_LOWEST = min(FEEDBACK_SCALE.values())
_HIGHEST = max(FEEDBACK_SCALE.values())
_SCALE_MIDPOINT = (_LOWEST + _HIGHEST) / 2
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class Imputer:
    """A regression imputer holding the Gram matrix of centred scores and trip features over complete responses."""

    products: np.ndarray

    @classmethod
    def fit(cls, responses: DataFrame) -> "Imputer":
        """Fit the imputer on the output of `with_trip_features`."""
        feature_exprs = [
            *(f"double({aspect}) - {_SCALE_MIDPOINT}" for aspect in ASPECTS),
            *TRIP_FEATURES,
        ]
        gram_triangle = (
            responses.filter(all_not_null(*ASPECTS))
            .agg(cross_products(feature_exprs))
            .first()[0]
        )
        return cls(np.array(to_symmetric_matrix(gram_triangle), dtype=float))

    def fill(self, responses: DataFrame) -> DataFrame:
        """Impute missing scores and list the imputed aspects in the `estimated` column."""
        missing_mask = sum(
            F.col(aspect).isNull().cast("int") * (1 << i)
            for i, aspect in enumerate(ASPECTS)
        )
        weights_by_mask = [
            self._weights(mask).tolist() for mask in range(1 << len(ASPECTS))
        ]
        features = F.array(
            *(F.zeroifnull(F.col(aspect) - _SCALE_MIDPOINT) for aspect in ASPECTS),
            *TRIP_FEATURES,
        )

        def predict_score(weights: Column) -> Column:
            return _SCALE_MIDPOINT + dot_product(weights, F.col("_values"))

        weights = F.from_json(
            F.lit(json.dumps(weights_by_mask)), "array<array<array<double>>>"
        )[F.col("_gaps")]
        prepared_df = responses.withColumns(
            {"_gaps": missing_mask, "_values": features}
        )
        predicted_df = prepared_df.withColumn(
            "_guesses", F.when(F.col("_gaps") > 0, F.transform(weights, predict_score))
        )
        scores = {
            aspect: F.coalesce(
                aspect,
                F.least(
                    F.greatest(F.col("_guesses")[i], F.lit(_LOWEST)), F.lit(_HIGHEST)
                ),
            )
            for i, aspect in enumerate(ASPECTS)
        }
        imputed_aspects = F.concat_ws(
            ",", *(F.when(F.col(aspect).isNull(), aspect) for aspect in ASPECTS)
        )
        return predicted_df.withColumns(scores | {"estimated": imputed_aspects}).drop(
            "_gaps", "_values", "_guesses"
        )

    def trial(self, responses: DataFrame) -> DataFrame:
        """Hold out one score per row and return it as `actual`, with its `estimate` and the aspect mean as `baseline`."""
        holdout_idx = F.pmod(F.hash("record_id"), F.lit(len(ASPECTS)))
        intercept_idx = len(ASPECTS)
        means = (
            self.products[intercept_idx, :intercept_idx]
            / max(self.products[intercept_idx, intercept_idx], 1)
            + _SCALE_MIDPOINT
        )
        masked_scores = {
            aspect: F.when(holdout_idx != i, F.col(aspect))
            for i, aspect in enumerate(ASPECTS)
        }
        imputed_df = self.fill(
            responses.withColumns(
                {"actual": F.array(*ASPECTS)[holdout_idx], **masked_scores}
            )
        )
        return imputed_df.select(
            "actual",
            F.array(*ASPECTS)[holdout_idx].alias("estimate"),
            F.lit(means.tolist())[holdout_idx].alias("baseline"),
        )

    def _weights(self, missing_mask: int) -> np.ndarray:
        """Return each aspect's ridge regression coefficients on the features not flagged in `missing_mask`."""
        observed = [i for i in range(len(self.products)) if not missing_mask >> i & 1]
        regularized_gram = self.products[
            np.ix_(observed, observed)
        ] + _RIDGE_PENALTY * np.eye(len(observed))
        weights = np.zeros((len(ASPECTS), len(self.products)))
        weights[:, observed] = np.linalg.solve(
            regularized_gram, self.products[observed, : len(ASPECTS)]
        ).T
        return weights.round(6)


def with_trip_features(bookings: DataFrame, departures: DataFrame) -> DataFrame:
    """Return each booking's scores, one column per aspect, with its numeric trip features."""
    scores = (
        F.col(column).alias(aspect) for aspect, column in FEEDBACK_COLUMNS.items()
    )
    responses = materialize(
        bookings.select(
            "record_id", "flight_id", "travel_class", "luggage_status", *scores
        )
    )
    delay_rates = departures.groupBy("flight_id").agg(
        (F.count_if(F.col("status") == DELAYED) / F.count("*")).alias("share")
    )
    feature_exprs = (
        F.lit(1),
        F.col("travel_class") == "Business",
        F.col("travel_class") == "First Class",
        F.col("luggage_status").isin(*LUGGAGE_ISSUE_STATUSES),
        all_not_null("share"),
        F.col("share"),
    )
    return salted_join(
        responses, materialize(delay_rates), ["flight_id"], "left"
    ).select(
        "record_id",
        "flight_id",
        "travel_class",
        *ASPECTS,
        *(
            F.zeroifnull(expr.cast("double")).alias(name)
            for name, expr in zip(TRIP_FEATURES, feature_exprs)
        ),
    )
