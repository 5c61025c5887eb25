"""Approximate aggregations using fixed-size sketches, for metrics that do not need to be exact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.text import all_non_empty
from aeromart.operators.joins import salted_join
from aeromart.plans.departures import get_flight_attributes
from aeromart.rules import TRAVELLER_KEY
from aeromart.sources.scratch import materialize

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# Maximum rank error of an approximate quantile, as a fraction of the group size.
RANK_ERROR = 1 / 10_000
FARE_QUANTILES = {"p50_fare": 0.5, "p90_fare": 0.9, "p99_fare": 0.99}


def traveller_sketches(feed_df: DataFrame, group_column: str) -> DataFrame:
    """Count the records with a complete traveller key and build a mergeable HLL `sketch` of those keys per group."""
    traveller_hash = F.xxhash64(*TRAVELLER_KEY)
    return (
        feed_df.filter(all_non_empty(*TRAVELLER_KEY))
        .groupBy(group_column)
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg(traveller_hash, SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_travellers_per_flight(feed_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct travellers per flight number."""
    sketches = traveller_sketches(feed_df, "flight_id")
    return sketches.select(
        "flight_id", "records", F.hll_sketch_estimate("sketch").alias("travellers")
    )


def estimate_traveller_growth(load_sketches: DataFrame) -> DataFrame:
    """Estimate per-load and cumulative distinct travellers. The global window holds only one small sketch per load."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("load_nbr"))
    return load_sketches.select(
        "load_nbr",
        "records",
        F.hll_sketch_estimate("sketch").alias("load_travellers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_travellers"),
    )


def estimate_travellers_in_loads(
    load_sketches: DataFrame, first_load_nbr: int, last_load_nbr: int
) -> DataFrame:
    """Estimate distinct travellers in an inclusive range of loads, using only the stored sketches."""
    sketches_in_range = load_sketches.filter(
        F.col("load_nbr").between(first_load_nbr, last_load_nbr)
    )
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("travellers")
    )


def estimate_fare_quantiles(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 fares per airline and travel class."""
    fares = materialize(
        bookings.select("record_id", "flight_id", "travel_class", "total_fare")
    )
    quantiles = F.percentile_approx(
        "total_fare", list(FARE_QUANTILES.values()), int(1 / RANK_ERROR)
    )
    return (
        salted_join(fares, get_flight_attributes(flights, "airline"), ["flight_id"])
        .groupBy("airline", "travel_class")
        .agg(
            F.count("*").alias("bookings"),
            *(quantiles[i].alias(name) for i, name in enumerate(FARE_QUANTILES)),
        )
    )


def find_busiest_flights(
    feed_df: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return the flight numbers that account for at least `1 / share_denominator` of booking records.

    Counts are exact: each task shuffles one row per flight number, which costs no more than merging sketches.
    """
    counts = (
        feed_df.filter(all_non_empty("flight_id"))
        .groupBy("flight_id")
        .agg(F.count("*").alias("records"))
    )
    return counts.filter(
        F.col("records") * share_denominator >= counts.agg(F.sum("records")).scalar()
    )
