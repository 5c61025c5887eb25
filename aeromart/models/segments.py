"""Segment travellers by their service feedback scores."""

from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.operators.layout import create_literal_df
from aeromart.plans.travellers import filter_identified_bookings
from aeromart.rules import FEEDBACK_COLUMNS, SERVICE_ASPECTS, TRAVELLER_KEY
from aeromart.sources.scratch import materialize


def build_traveller_profiles(bookings: DataFrame) -> DataFrame:
    """Return the mean score per service aspect for each traveller who has scored every aspect at least once."""
    mean_scores = (
        F.avg(FEEDBACK_COLUMNS[aspect]).alias(aspect) for aspect in SERVICE_ASPECTS
    )
    return (
        filter_identified_bookings(bookings)
        .groupBy(*TRAVELLER_KEY)
        .agg(F.count("*").alias("bookings"), *mean_scores)
        .dropna()
    )


def segment(bookings: DataFrame, num_segments: int = 4) -> tuple[DataFrame, DataFrame]:
    """Cluster traveller profiles with k-means.

    Returns two DataFrames: the segments with their sizes and centroids, and the travellers with their `segment` and
    `distance` from its centroid.
    """
    profiles = materialize(build_traveller_profiles(bookings))
    # Scores are coarse, so there are far fewer distinct profiles than travellers.
    distinct_profiles = materialize(
        profiles.groupBy(*SERVICE_ASPECTS).agg(F.count("*").alias("weight"))
    )
    num_clusters = min(num_segments, distinct_profiles.count())
    if num_clusters < 2:
        assignments = profiles.withColumn("segment", F.lit(0))
    else:
        assignments = _cluster(
            _with_feature_vector(distinct_profiles), num_clusters
        ).transform(_with_feature_vector(profiles))

    mean_scores = (
        F.avg(aspect).alias(f"centre_{aspect}") for aspect in SERVICE_ASPECTS
    )
    centroids = assignments.groupBy("segment").agg(
        F.count("*").alias("travellers"), *mean_scores
    )
    centroids = create_literal_df(
        bookings.sparkSession, centroids.collect(), dict(centroids.dtypes)
    )
    distance = F.sqrt(
        sum(
            F.pow(F.col(aspect) - F.col(f"centre_{aspect}"), 2)
            for aspect in SERVICE_ASPECTS
        )
    )
    members = assignments.join(F.broadcast(centroids), "segment")
    return centroids, members.select(
        *TRAVELLER_KEY, "bookings", "segment", distance.alias("distance")
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*SERVICE_ASPECTS)))


def _cluster(distinct_profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit weighted k-means, retrying with a new random initialization until no cluster is empty."""
    for seed in count():
        init_mode = "random" if seed else "k-means||"
        kmeans = KMeans(
            k=num_clusters,
            weightCol="weight",
            predictionCol="segment",
            initMode=init_mode,
            seed=seed,
        )
        model = kmeans.setTol(0.001).setMaxIter(200).fit(distinct_profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
