"""Revenue by route and metrics per flight number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions.text import all_non_empty
from aeromart.operators.joins import full_outer_join_all
from aeromart.plans.departures import get_flight_attributes
from aeromart.plans.experience import fact_row_weight, weighted_mean
from aeromart.rules import CANCELLED, DELAYED, ROUTE_KEY
from aeromart.schemas import FACT_SCORE_COLUMNS

_CABIN_FARES = {
    "economy_fare": "Economy",
    "business_fare": "Business",
    "first_class_fare": "First Class",
}


def aggregate_fares_by_route(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Roll up fares per cabin at the route, source airport and network levels."""
    fare = F.col("total_fare")
    travel_class = F.col("travel_class")

    def sum_fares_where(condition: Column) -> Column:
        return F.sum(F.when(condition, fare).otherwise(0.0))

    measures = {
        "bookings": F.count("*"),
        "total_fare": F.sum(fare),
        **{
            name: sum_fares_where(travel_class == cabin)
            for name, cabin in _CABIN_FARES.items()
        },
        "other_fare": sum_fares_where(
            travel_class.isNull() | ~travel_class.isin(*_CABIN_FARES.values())
        ),
    }
    per_flight = bookings.groupBy("flight_id").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    level = F.get(F.lit(["route", "source", "all"]), F.bit_count(F.grouping_id()))
    return (
        per_flight.join(get_flight_attributes(flights, *ROUTE_KEY), "flight_id")
        .rollup(*ROUTE_KEY)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in measures))
        .select("level", *ROUTE_KEY, *measures)
    )


def build_flight_scorecard(
    fact: DataFrame, dim_flight: DataFrame, dim_operations: DataFrame
) -> DataFrame:
    """Compute booking, punctuality and ground operation metrics per flight number.

    All three tables have many rows per flight number, so each is aggregated before the join to avoid fan-out.
    """
    weight = fact_row_weight(fact)
    flight_id = F.col("flight_id_txt").alias("flight_id")
    status = F.col("status_txt")
    metrics = full_outer_join_all(
        "flight_id",
        fact.groupBy("flight_id").agg(
            F.sum(weight).alias("fact_rows"),
            F.sum(F.col("total_fare_amount") * weight).alias("total_fare"),
            weighted_mean(FACT_SCORE_COLUMNS["overall_experience"], weight).alias(
                "mean_overall"
            ),
        ),
        dim_flight.groupBy(flight_id).agg(
            F.count("*").alias("flight_rows"),
            F.count_if(status == DELAYED).alias("delayed_rows"),
            F.count_if(status == CANCELLED).alias("cancelled_rows"),
        ),
        dim_operations.groupBy(flight_id).agg(F.count("*").alias("operations")),
    )
    additive_columns = [
        name for name in metrics.columns if name not in ("flight_id", "mean_overall")
    ]
    return metrics.filter(all_non_empty("flight_id")).fillna(0, additive_columns)
