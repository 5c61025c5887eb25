"""Passenger entity resolution using fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.text import all_non_empty
from aeromart.operators.graphs import connected_components
from aeromart.operators.joins import salted_join
from aeromart.rules import TRAVELLER_KEY, UNKNOWN_DOB
from aeromart.sources.scratch import keeps_only_its_result, materialize


@keeps_only_its_result
def resolve(bookings: DataFrame) -> DataFrame:
    """Assign each name spelling and birth date a `person_id`, the lowest record ID among that person's bookings.

    Two spellings match if they share the birth date and either the first or last name, and the other name is within
    edit distance 1, ignoring case and leading or trailing spaces. Matches are transitive.
    """
    spellings = materialize(
        bookings.filter(
            all_non_empty("first_name", "last_name")
            & (F.col("dob") != F.lit(UNKNOWN_DOB).cast("date"))
        )
        .groupBy(*TRAVELLER_KEY)
        .agg(F.count("*").alias("bookings"), F.min("record_id").alias("node"))
    )
    components = connected_components(_build_typo_edges(spellings))
    component_sizes = components.groupBy("root").agg(
        (F.count("*") + 1).alias("spellings")
    )
    roots = component_sizes.withColumn("node", F.col("root"))
    person_lookup = salted_join(
        components, component_sizes, ["root"], spread_by=["node"]
    ).unionByName(roots)
    return spellings.join(person_lookup, "node", "left").select(
        *TRAVELLER_KEY,
        "bookings",
        F.coalesce("root", "node").alias("person_id"),
        F.coalesce("spellings", F.lit(1)).alias("spellings"),
    )


def _build_typo_edges(spellings: DataFrame) -> DataFrame:
    """Build edges that connect spellings within edit distance 1, without pairwise comparisons.

    Each name is expanded into patterns with one wildcard substituted or inserted at every possible position. Two
    names are within one edit if and only if they share a pattern, so every node is linked to the lowest node
    with the same pattern.
    """
    first_name, last_name = (
        F.lower(F.trim(name)) for name in ("first_name", "last_name")
    )
    block_structs = (
        F.struct(
            F.concat_ws("|", F.lit(name_part), "dob", exact_name).alias("block"),
            fuzzy_name.alias("name"),
        )
        for name_part, exact_name, fuzzy_name in (
            ("first", last_name, first_name),
            ("last", first_name, last_name),
        )
    )
    candidates = spellings.select("node", F.inline(F.array(*block_structs)))
    # Most blocking keys have a single row, so drop those before generating wildcard patterns.
    candidates = _filter_shared_keys(materialize(candidates), "block").drop("lowest")

    wildcard_index, name = F.col("gap"), F.col("name")
    prefix_length = F.floor(wildcard_index / 2).cast("int")
    suffix_offset = F.ceil(wildcard_index / 2).cast("int")
    pattern = [
        F.col("block"),
        F.left(name, prefix_length),
        F.substr(name, suffix_offset + 1),
    ]
    exploded = candidates.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), 2 * F.length(name)))
    )
    # Hash each pattern to 128 bits so that shuffle size does not grow quadratically with name length.
    hashes = materialize(
        exploded.select(
            "node",
            F.xxhash64(*pattern).alias("high"),
            F.xxhash64(*pattern[::-1]).alias("low"),
        )
    )
    return (
        _filter_shared_keys(hashes, "high", "low")
        .select("node", "lowest")
        .toDF("a", "b")
    )


def _filter_shared_keys(df: DataFrame, *key: str) -> DataFrame:
    """Filter a materialized DataFrame to rows with duplicate keys, adding each key's minimum node as `lowest`."""
    shared_keys = (
        df.groupBy(*key)
        .agg(F.min("node").alias("lowest"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    return salted_join(df, shared_keys.drop("rows"), key, spread_by=["node"])
