"""Passenger feedback and satisfaction reports.

Reports that need flight attributes pre-aggregate bookings by flight number, so a flight with a large
share of all bookings does not skew the join.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions.capacity import integer_divide
from aeromart.functions.text import all_not_null
from aeromart.operators import quantiles
from aeromart.operators.joins import salted_join
from aeromart.operators.layout import union_all
from aeromart.operators.ordered import (
    sum_following,
    with_row_number,
    with_running_aggregates,
)
from aeromart.plans.departures import get_flight_attributes
from aeromart.rules import (
    ASPECTS,
    CABIN_SEATS,
    DELAYED,
    FEEDBACK_COLUMNS,
    FEEDBACK_SCALE,
    LOOKUP_KEY_WITH_POINTS,
    OVERALL_SCORE_COLUMN,
    SERVICE_ASPECTS,
    TRAVELLER_KEY,
)
from aeromart.schemas import FACT_SCORE_COLUMNS
from aeromart.sources.scratch import materialize

POOR_SCORE = FEEDBACK_SCALE["Poor"]
FACT_SLICES = (
    "flight_id",
    "passenger_type_txt",
    "luggage_status_txt",
    "travel_class_txt",
    "meal_preference_txt",
    "payment_method_txt",
)


def fact_row_weight(fact: DataFrame) -> Column:
    """Return the row weight: `copies` for a weighted fact table, or 1 for a stored fact table."""
    return F.col("copies") if "copies" in fact.columns else F.lit(1)


def weighted_mean(name: str, weight: Column) -> Column:
    """Return the weighted mean of a column, ignoring nulls."""
    return F.sum(F.col(name) * weight) / F.sum(F.when(all_not_null(name), weight))


def summary(fact: DataFrame, slices: tuple[str, ...] = FACT_SLICES) -> DataFrame:
    """Aggregate fact row counts, fares and mean scores by each column in `slices` and overall, in a single pass."""
    weight = fact_row_weight(fact)
    slice_name = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in slices), F.lit("all")
    )
    totals = fact.groupingSets([*([name] for name in slices), []], *slices).agg(
        slice_name.alias("slice_name"),
        F.sum(weight).alias("fact_rows"),
        F.sum(F.col("total_fare_amount") * weight).alias("total_fare"),
        *(
            weighted_mean(score, weight).alias(f"mean_{aspect}")
            for aspect, score in FACT_SCORE_COLUMNS.items()
        ),
    )
    measures = totals.columns[len(slices) + 1 :]
    return totals.select(
        "slice_name", F.coalesce(*slices).alias("slice_value"), *measures
    )


def aggregate_by_demographic(bookings: DataFrame, allocation: DataFrame) -> DataFrame:
    """Aggregate fact measures by passenger gender and birth decade without building the fact table.

    The n-th passenger row for a key joins to exactly the bookings with `pairs_kept` >= n. Both sides are therefore
    unioned and sorted by that number, and each passenger row sums the measures of the bookings that follow it.
    """
    key = LOOKUP_KEY_WITH_POINTS
    passengers = with_row_number(
        bookings.filter(all_not_null(*key)).select(*key, "gender", "record_id"),
        key,
        ["record_id"],
        "n",
    )
    measures = {
        "rows": F.lit(1),
        "rated": all_not_null(OVERALL_SCORE_COLUMN).cast("int"),
        "score": OVERALL_SCORE_COLUMN,
        "fare": "total_fare",
    }
    booking_totals = (
        allocation.filter(F.col("pairs_kept") > 0)
        .groupBy(*key, F.col("pairs_kept").alias("n"))
        .agg(
            *(F.sum(value).alias(name) for name, value in measures.items()),
            F.lit(True).alias("is_booking"),
        )
    )
    aggregates = {f"all_{name}": sum_following(F.col(name)) for name in measures}
    running_totals = with_running_aggregates(
        materialize(union_all(passengers.drop("record_id"), booking_totals)),
        key,
        ["n", "is_booking"],
        **aggregates,
    )

    row_count = F.sum("all_rows")
    return (
        running_totals.filter(F.col("is_booking").isNull() & (F.col("all_rows") > 0))
        .groupBy(
            F.col("gender").alias("gender_txt"),
            (F.year("dob") - F.year("dob") % 10).alias("birth_decade"),
        )
        .agg(
            row_count.alias("fact_rows"),
            F.count_distinct(*TRAVELLER_KEY).alias("travellers"),
            F.try_divide(F.sum("all_score"), F.sum("all_rated")).alias("mean_overall"),
            (F.sum("all_fare") / row_count).alias("mean_fare"),
            (
                F.sum(F.col("reward_points").cast("double") * F.col("all_rows"))
                / row_count
            ).alias("mean_reward_points"),
        )
    )


def compute_score_distribution(bookings: DataFrame) -> DataFrame:
    """Count bookings by travel class, aspect and score. Shares are computed over non-null scores only."""
    scores = _select_aspect_scores(bookings).unpivot(
        "travel_class", list(ASPECTS), "aspect", "score"
    )
    counts = scores.groupBy("travel_class", "aspect", "score").agg(
        F.count("*").alias("bookings")
    )
    valid_count = F.when(all_not_null("score"), F.col("bookings"))
    return counts.withColumn(
        "share",
        valid_count
        / F.sum(valid_count).over(Window.partitionBy("travel_class", "aspect")),
    )


def rank_airlines(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Rank airlines by mean overall score per load, adding each airline's mean from its previous load with ratings."""
    per_flight = (
        bookings.filter(all_not_null(OVERALL_SCORE_COLUMN))
        .groupBy("flight_id", "load_nbr")
        .agg(
            F.count("*").alias("rated"),
            F.sum(OVERALL_SCORE_COLUMN).alias("score"),
            F.count_if(F.col(OVERALL_SCORE_COLUMN) == POOR_SCORE).alias("poor"),
        )
    )
    response_count = F.sum("rated")
    per_airline = (
        per_flight.join(get_flight_attributes(flights, "airline"), "flight_id")
        .groupBy("load_nbr", "airline")
        .agg(
            response_count.alias("responses"),
            (F.sum("score") / response_count).alias("mean_overall"),
            (F.sum("poor") / response_count).alias("poor_share"),
        )
    )
    return per_airline.withColumns(
        {
            "load_rank": F.rank().over(
                Window.partitionBy("load_nbr").orderBy(F.desc("mean_overall"))
            ),
            "previous_mean": F.lag("mean_overall").over(
                Window.partitionBy("airline").orderBy("load_nbr")
            ),
        }
    )


def compute_aspect_correlations(bookings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each aspect pair per cabin, over bookings that scored both aspects.

    Bookings are pre-aggregated by score combination. The sums use exact arithmetic, so a constant score has
    zero variance instead of leaving a rounding error in the denominator.
    """
    cabin_scores = _select_aspect_scores(bookings).filter(
        F.col("travel_class").isin(*CABIN_SEATS)
    )
    combination_counts = cabin_scores.groupBy("travel_class", *ASPECTS).count()
    aspect_pairs = list(combinations(sorted(ASPECTS), 2))
    score_pairs = F.posexplode(
        F.array(
            *(
                F.struct(F.col(a).alias("x"), F.col(b).alias("y"))
                for a, b in aspect_pairs
            )
        )
    )
    pair_counts = (
        combination_counts.select("travel_class", "count", score_pairs)
        .groupBy(
            "travel_class", "pos", F.col("col.x").alias("x"), F.col("col.y").alias("y")
        )
        .agg(F.sum("count").alias("count"))
    )

    def weighted_sum(value: Column | int) -> Column:
        return F.zeroifnull(
            F.sum(F.when(all_not_null("x", "y"), F.col("count") * value))
        ).cast("decimal(18,0)")

    def scaled_covariance(u: Column, v: Column) -> Column:
        return (
            weighted_sum(1) * weighted_sum(u * v) - weighted_sum(u) * weighted_sum(v)
        ).cast("double")

    x, y = F.col("x"), F.col("y")
    correlations = pair_counts.groupBy("travel_class", "pos").agg(
        weighted_sum(1).cast("bigint").alias("responses"),
        F.try_divide(
            scaled_covariance(x, y),
            F.sqrt(scaled_covariance(x, x) * scaled_covariance(y, y)),
        ).alias("correlation"),
    )
    aspect_a, aspect_b = (
        F.get(F.lit(list(names)), "pos") for names in zip(*aspect_pairs)
    )
    labelled = correlations.withColumns({"aspect_a": aspect_a, "aspect_b": aspect_b})
    return labelled.select(
        "travel_class", "aspect_a", "aspect_b", "responses", "correlation"
    )


def find_frequent_complaint_sets(
    bookings: DataFrame, min_percent: int = 1
) -> DataFrame:
    """Find frequent itemsets of aspects scored as poor, with support of at least `min_percent` of rated bookings.

    Seven aspects give only 128 itemsets, so bookings are counted per exact itemset, encoded as a bitmask, and each
    count is then added to all of its subsets.
    """
    aspect_bits = {aspect: 1 << i for i, aspect in enumerate(sorted(SERVICE_ASPECTS))}
    mask = sum(
        F.when(F.col(FEEDBACK_COLUMNS[aspect]) == POOR_SCORE, bit).otherwise(0)
        for aspect, bit in aspect_bits.items()
    )
    mask_counts = (
        bookings.filter(all_not_null(OVERALL_SCORE_COLUMN))
        .groupBy(mask.alias("mask"))
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(F.col(OVERALL_SCORE_COLUMN) == POOR_SCORE).alias("poor"),
        )
    )
    mask_counts = materialize(mask_counts)
    rated_count = mask_counts.agg(F.sum("bookings")).scalar()
    subset = F.col("subset")
    aspect_names = (
        F.when(subset.bitwiseAND(bit) != 0, aspect)
        for aspect, bit in aspect_bits.items()
    )
    return (
        mask_counts.withColumn("subset", F.explode(F.sequence(F.lit(0), "mask")))
        .filter((subset > 0) & (subset.bitwiseAND(F.col("mask")) == subset))
        .groupBy(subset)
        .agg(F.sum("bookings").alias("bookings"), F.sum("poor").alias("poor"))
        .filter(F.col("bookings") * 100 >= rated_count * min_percent)
        .select(
            F.concat_ws(",", *aspect_names).alias("complaints"),
            F.bit_count(subset).alias("set_size"),
            "bookings",
            (F.col("bookings") / rated_count).alias("support"),
            (F.col("poor") / F.col("bookings")).alias("poor_overall_share"),
        )
    )


def summarize_luggage(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute the booking share, exact median weight and mean overall score per airline and luggage status."""
    group_key = ["airline", "luggage_status"]
    luggage = materialize(
        bookings.select(
            "record_id",
            "flight_id",
            "luggage_status",
            "luggage_weight",
            OVERALL_SCORE_COLUMN,
        )
    )
    weight_histogram = (
        salted_join(luggage, get_flight_attributes(flights, "airline"), ["flight_id"])
        .groupBy(*group_key, "luggage_weight")
        .agg(
            F.count("*").alias("count"),
            F.count(OVERALL_SCORE_COLUMN).alias("rated"),
            F.sum(OVERALL_SCORE_COLUMN).alias("score"),
        )
    )
    stats = (
        quantiles.with_ranks(materialize(weight_histogram), group_key, "luggage_weight")
        .groupBy(*group_key)
        .agg(
            F.sum("count").alias("bookings"),
            quantiles.median("luggage_weight").alias("median_weight"),
            F.try_divide(F.sum("score"), F.sum("rated")).alias("mean_overall"),
        )
    )
    share = F.col("bookings") / F.sum("bookings").over(Window.partitionBy("airline"))
    return stats.select(
        *group_key, "bookings", share.alias("share"), "median_weight", "mean_overall"
    )


def aggregate_by_delay_band(bookings: DataFrame, departures: DataFrame) -> DataFrame:
    """Compute mean scores by the booked flight's delay rate, bucketed into ten bands from 0 (under 10%) to 9."""
    band = F.least(
        integer_divide(10 * F.count_if(F.col("status") == DELAYED), F.count("*")),
        F.lit(9),
    )
    delay_bands = departures.groupBy("flight_id").agg(
        band.cast("int").alias("delay_band")
    )
    scores = {
        "timeliness": FEEDBACK_COLUMNS["timeliness"],
        "overall": OVERALL_SCORE_COLUMN,
    }
    per_flight = bookings.groupBy("flight_id").agg(
        F.count("*").alias("bookings"),
        *(F.sum(column).alias(f"{name}_score") for name, column in scores.items()),
        *(F.count(column).alias(f"{name}_rated") for name, column in scores.items()),
    )
    return (
        per_flight.join(delay_bands, "flight_id")
        .groupBy("delay_band")
        .agg(
            F.count("*").alias("flights"),
            F.sum("bookings").alias("bookings"),
            *(
                F.try_divide(F.sum(f"{name}_score"), F.sum(f"{name}_rated")).alias(
                    f"mean_{name}"
                )
                for name in scores
            ),
        )
    )


def _select_aspect_scores(bookings: DataFrame) -> DataFrame:
    return bookings.select(
        "travel_class",
        *(F.col(name).alias(aspect) for aspect, name in FEEDBACK_COLUMNS.items()),
    )
