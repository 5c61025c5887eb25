"""Reports on feedback, loyalty and revenue."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.jobs import inputs
from aeromart.plans import experience, facts, revenue, travellers
from aeromart.plans.dimensions import get_text_column_mapping
from aeromart.rules import FEEDBACK_COLUMNS, OVERALL_SCORE_COLUMN
from aeromart.schemas import FACT
from aeromart.sources.warehouse import Warehouse


def experience_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the main dashboard table: fact row counts, fares and mean scores per attribute and overall."""
    fact_df = inputs.weighted_fact(
        spark,
        data_dir,
        "total_fare",
        *get_text_column_mapping(FACT),
        *FEEDBACK_COLUMNS.values()
    )
    return Warehouse.at(spark, warehouse_dir).publish(
        "experience_summary", experience.summary(fact_df)
    )


def feedback_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score distribution for each feedback aspect and travel class."""
    return experience.compute_score_distribution(inputs.bookings(spark, data_dir))


def experience_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table's overall scores, fares and points by passenger gender and birth decade."""
    bookings_df = inputs.materialize_bookings(
        spark, data_dir, "gender", "total_fare", OVERALL_SCORE_COLUMN
    )
    return experience.aggregate_by_demographic(
        bookings_df, facts.allocate(bookings_df, inputs.flights(spark, data_dir))
    )


def airline_experience_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines within each load by mean overall score, including each airline's previous mean."""
    return experience.rank_airlines(
        inputs.bookings(spark, data_dir), inputs.flights(spark, data_dir)
    )


def feedback_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between feedback aspect scores within each cabin."""
    return experience.compute_aspect_correlations(inputs.bookings(spark, data_dir))


def complaint_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List frequent complaint itemsets (at least 1% of bookings) with their rate of poor overall scores."""
    return experience.find_frequent_complaint_sets(inputs.bookings(spark, data_dir))


def luggage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airline's luggage statuses with their share, median weight and mean overall score."""
    return experience.summarize_luggage(
        inputs.bookings(spark, data_dir), inputs.flights(spark, data_dir)
    )


def route_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fares per cabin by route, by source airport and in total."""
    return revenue.aggregate_fares_by_route(
        inputs.bookings(spark, data_dir), inputs.flights(spark, data_dir)
    )


def delay_effect_on_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare timeliness and overall scores across flights bucketed by delay rate."""
    return experience.aggregate_by_delay_band(
        inputs.bookings(spark, data_dir), inputs.departures(spark, data_dir)
    )


def return_rate_by_first_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traveller retention and spend by cohort, defined by the load and score of the first booking."""
    return travellers.compute_retention_rates(inputs.bookings(spark, data_dir))


def top_travellers_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 100 travellers per airline by total spend."""
    return travellers.find_top_spenders(
        inputs.bookings(spark, data_dir), inputs.flights(spark, data_dir)
    )
