"""Traveller-level views of typed bookings: current state, history, retention and spending.

Bookings with a missing name or birth date cannot be attributed to a traveller and are excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.text import all_not_null
from aeromart.operators.dedupe import top_per_key
from aeromart.operators.joins import salted_join
from aeromart.operators.ordered import (
    first_after,
    last_before,
    sum_preceding,
    with_running_aggregates,
)
from aeromart.operators.skew import KeySample
from aeromart.plans.departures import get_flight_attributes
from aeromart.rules import OVERALL_SCORE_COLUMN, TRAVELLER_KEY
from aeromart.sources.scratch import materialize

_CURRENT_VALUE_COLUMNS = ("gender", "passenger_type", "reward_points")
_SCD_TRACKED_COLUMNS = ("passenger_type", "reward_points")

# Booking columns required by `summarize`.
SUMMARY_INPUT_COLUMNS = (
    "record_id",
    "load_nbr",
    *TRAVELLER_KEY,
    *_CURRENT_VALUE_COLUMNS,
)


def filter_identified_bookings(bookings: DataFrame) -> DataFrame:
    """Return the bookings with no nulls in the traveller key."""
    return bookings.filter(all_not_null(*TRAVELLER_KEY))


def summarize(bookings: DataFrame) -> DataFrame:
    """Return one row per traveller with their latest attribute values.

    The first booking's record id is already unique, so using it as `traveller_sk` avoids a key generation pass.
    """
    return (
        filter_identified_bookings(bookings)
        .groupBy(*TRAVELLER_KEY)
        .agg(
            F.min("record_id").alias("traveller_sk"),
            *(
                F.max_by(name, "record_id").alias(name)
                for name in _CURRENT_VALUE_COLUMNS
            ),
            F.count("*").alias("bookings"),
            F.min("load_nbr").alias("first_load_nbr"),
            F.max("load_nbr").alias("last_load_nbr"),
            F.max("record_id").alias("last_record_id"),
        )
    )


def merge_summaries(existing_summary: DataFrame, new_summary: DataFrame) -> DataFrame:
    """Merge summaries from different loads. Existing travellers keep their surrogate key."""
    return (
        existing_summary.unionByName(new_summary)
        .groupBy(*TRAVELLER_KEY)
        .agg(
            F.min_by("traveller_sk", "first_load_nbr").alias("traveller_sk"),
            *(
                F.max_by(name, "last_record_id").alias(name)
                for name in _CURRENT_VALUE_COLUMNS
            ),
            F.sum("bookings").alias("bookings"),
            F.min("first_load_nbr").alias("first_load_nbr"),
            F.max("last_load_nbr").alias("last_load_nbr"),
            F.max("last_record_id").alias("last_record_id"),
        )
    )


def build_scd2_history(bookings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever a traveller's passenger type or reward points change."""
    events = materialize(
        filter_identified_bookings(bookings).select(
            *TRAVELLER_KEY, *_SCD_TRACKED_COLUMNS, "record_id", "received_at"
        )
    )
    key_sample = KeySample.of(events, [*TRAVELLER_KEY, "record_id"])
    state = F.struct(*_SCD_TRACKED_COLUMNS)
    lagged_df = with_running_aggregates(
        events, TRAVELLER_KEY, ["record_id"], key_sample, previous=last_before(state)
    )
    versions = with_running_aggregates(
        lagged_df.filter(~state.eqNullSafe(F.col("previous"))),
        TRAVELLER_KEY,
        ["record_id"],
        key_sample,
        older=sum_preceding(F.lit(1)),
        valid_to=first_after(F.col("received_at")),
    )
    return versions.select(
        *TRAVELLER_KEY,
        (F.col("older") + 1).cast("int").alias("version"),
        *_SCD_TRACKED_COLUMNS,
        F.col("received_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def compute_retention_rates(bookings: DataFrame) -> DataFrame:
    """Compute the share of travellers who book again in a later load, by their first booking's load and overall score."""
    per_load = (
        filter_identified_bookings(bookings)
        .groupBy(*TRAVELLER_KEY, "load_nbr")
        .agg(
            F.min("record_id").alias("record_id"),
            F.min_by(OVERALL_SCORE_COLUMN, "record_id").alias("score"),
            F.sum("total_fare").alias("fare"),
        )
    )
    # Each window partition has at most one row per load, regardless of how many bookings the traveller has.
    window = Window.partitionBy(*TRAVELLER_KEY).orderBy("record_id")
    cohort = {
        "first_load_nbr": F.first("load_nbr").over(window),
        "first_score": F.first("score").over(window),
    }
    later_fare = F.sum(
        F.when(F.col("load_nbr") > F.col("first_load_nbr"), F.col("fare"))
    )
    per_traveller = (
        per_load.withColumns(cohort)
        .groupBy(*TRAVELLER_KEY, *cohort)
        .agg(later_fare.alias("later_fare"))
    )
    return per_traveller.groupBy(*cohort).agg(
        F.count("*").alias("travellers"),
        F.count("later_fare").alias("returned"),
        (F.count("later_fare") / F.count("*")).alias("return_rate"),
        F.zeroifnull(F.sum("later_fare")).alias("later_fare"),
    )


def find_top_spenders(
    bookings: DataFrame, flights: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return each airline's `top_n` travellers by total fare, with their latest overall score for that airline."""
    fares = materialize(
        filter_identified_bookings(bookings).select(
            "record_id", "flight_id", *TRAVELLER_KEY, "total_fare", OVERALL_SCORE_COLUMN
        )
    )
    totals = (
        salted_join(fares, get_flight_attributes(flights, "airline"), ["flight_id"])
        .groupBy("airline", *TRAVELLER_KEY)
        .agg(
            F.count("*").alias("bookings"),
            F.round(F.sum("total_fare"), 2).alias("total_fare"),
            _latest_known(OVERALL_SCORE_COLUMN).alias("latest_overall"),
        )
    )
    ranked_df = top_per_key(
        totals, ["airline"], [F.desc("total_fare"), *TRAVELLER_KEY], top_n, "spend_rank"
    )
    return ranked_df.select(
        "airline",
        "spend_rank",
        *TRAVELLER_KEY,
        "bookings",
        "total_fare",
        "latest_overall",
    )


def _latest_known(name: str) -> Column:
    return F.max_by(name, F.when(all_not_null(name), F.col("record_id")))
