"""Graph analysis of the airport route network built from flown departures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.text import all_non_empty
from aeromart.operators.graphs import compute_hop_counts, page_rank
from aeromart.operators.joins import full_outer_join_all
from aeromart.plans.departures import is_flown
from aeromart.rules import ROUTE_KEY
from aeromart.sources.scratch import materialize


def build_route_edges(departures: DataFrame) -> DataFrame:
    """Build one directed edge per flown route, excluding self-loops, with the departure count as `weight`."""
    legs = (
        departures.filter(is_flown() & all_non_empty(*ROUTE_KEY))
        .select(*ROUTE_KEY)
        .toDF("source", "target")
    )
    return (
        legs.filter("source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def compute_min_legs(departures: DataFrame) -> DataFrame:
    """Compute the minimum number of legs between each pair of connected airports, ignoring flight times."""
    return compute_hop_counts(build_route_edges(departures)).toDF(
        "from_airport", "to_airport", "legs"
    )


def rank_hubs(departures: DataFrame) -> DataFrame:
    """Compute each airport's departures, arrivals and PageRank, with routes weighted by departure count."""
    edges = materialize(build_route_edges(departures))
    return full_outer_join_all(
        "airport_code",
        edges.groupBy("source").sum("weight").toDF("airport_code", "departures"),
        edges.groupBy("target").sum("weight").toDF("airport_code", "arrivals"),
        page_rank(edges).toDF("airport_code", "hub_score"),
    ).fillna(0)
