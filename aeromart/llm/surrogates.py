"""Pseudonymize personal data with keyed surrogates of the same type, using only built-in Spark functions.

Each entity maps to one surrogate across the corpus, regardless of spelling, which preserves referential integrity.
Candidates are generated from a keyed hash and checked for collisions: a candidate that matches a real entity in the
corpus, or that another entity holds or claims first, is rejected and the entity retries. The mapping is therefore
one-to-one.

Only documents containing personal data are materialized and shuffled; all others pass through unchanged.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm import personal_data
from aeromart.llm.surrogate_values import SurrogateCandidate, hmac_sha256, match_format
from aeromart.llm.tables import AliasedTable
from aeromart.operators.joins import salted_join
from aeromart.operators.layout import union_all, with_column_computed_once
from aeromart.sources.scratch import keeps_only_its_result, materialize

_INITIAL_ATTEMPTS = 2


def replace_personal_data(
    docs: DataFrame, key: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Replace personal data throughout each text and add `n_replaced`, the number of mentions replaced.

    Names keep their gender and script, numbers keep their format and valid check digits, and addresses and secrets
    keep their structure. Each word of a detected name is also replaced elsewhere in the same document. The same `key`
    maps an entity to the same surrogate across corpora, barring collisions. If no key is given, one is derived from
    all entities, so it can only be reproduced with the full original corpus.

    Null texts, empty texts and texts without personal data are unchanged. Duplicate rows get the same text, and ids
    do not affect the result. All columns are preserved, except that an existing `n_replaced` is overwritten.
    """
    table = AliasedTable(docs)
    text_alias = table.slot(text_column)
    has_pii = F.coalesce(
        F.col(text_alias).rlike(personal_data.MENTION_PATTERN), F.lit(False)
    )
    pii_df = materialize(_with_mentions(table.rows.filter(has_pii), text_alias))
    parts = materialize(_explode_mention_parts(pii_df))
    replacements = _build_replacements(
        parts, assign_surrogates(_aggregate_entities(parts), key)
    )
    fragments = F.zip_with(
        "gaps",
        "replacements",
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    replaced = pii_df.withColumn("n_replaced", F.size("mentions")).join(
        replacements, "row"
    )
    unchanged = table.rows.filter(~has_pii).withColumn("n_replaced", F.lit(0))
    return table.restore(
        union_all(
            unchanged, replaced.withColumn(text_alias, F.array_join(fragments, ""))
        ),
        "n_replaced",
    )


@keeps_only_its_result
def assign_surrogates(entities: DataFrame, key: str | None = None) -> DataFrame:
    """Assign each `value` a unique `surrogate` that does not match any input value.

    Expects distinct (`value`, `kind`, `gender`) rows. In each round, every unassigned entity generates twice as many
    candidates as in the previous round. Collisions are resolved by earliest attempt, then by lowest value.
    """
    entities = materialize(entities)
    if key is None:
        key = str(
            tuple(
                entities.agg(
                    *(F.bit_xor(F.xxhash64(F.lit(i), "value")) for i in range(4))
                ).first()
            )
        )
    pending = entities
    reserved = entities.select(F.col("value").alias("surrogate"))
    assigned = [entities.select("value", F.col("value").alias("surrogate")).limit(0)]
    for round_index in count():
        if pending.isEmpty():
            return union_all(*assigned)
        start, end = (
            _INITIAL_ATTEMPTS * (2**n - 1) for n in (round_index, round_index + 1)
        )
        attempts = pending.withColumn(
            "attempt", F.explode(F.sequence(F.lit(start), F.lit(end - 1)))
        )
        seeded = with_column_computed_once(
            attempts, "seed", hmac_sha256(key, F.concat_ws(" ", "attempt", "value"))
        )
        candidate = SurrogateCandidate(
            *map(F.col, ("value", "kind", "gender", "attempt", "seed"))
        )
        candidates = materialize(
            seeded.select("value", "attempt", candidate.surrogate().alias("surrogate"))
        )
        deduplicated = candidates.groupBy("surrogate").agg(
            F.min(F.struct("attempt", "value")).alias("claim")
        )
        accepted = deduplicated.join(reserved, "surrogate", "left_anti").select(
            "claim.*", "surrogate"
        )
        assigned.append(
            materialize(
                accepted.groupBy("value").agg(
                    F.min_by("surrogate", "attempt").alias("surrogate")
                )
            )
        )
        pending = pending.join(assigned[-1], "value", "left_anti")
        reserved = reserved.union(assigned[-1].select("surrogate"))


def _with_mentions(df: DataFrame, text_column: str) -> DataFrame:
    """Add a row id and split each text into its `mentions` and the `gaps` around them."""
    matches = F.regexp_extract_all(text_column, F.lit(personal_data.MENTION_PATTERN), 0)
    df = with_column_computed_once(
        df, "pattern", personal_data.pattern_with_known_names(matches)
    )
    cols = {
        "mentions": F.regexp_extract_all(text_column, F.col("pattern"), 0),
        "gaps": F.split(text_column, F.col("pattern")),
    }
    return df.withColumns(cols | {"row": F.monotonically_increasing_id()}).drop(
        text_column, "pattern"
    )


def _explode_mention_parts(pii_df: DataFrame) -> DataFrame:
    """Return one row per mention part. Every word of a name except the last is treated as a given name."""
    mention = F.col("mention")
    kind = F.col("kind")
    prefix = F.col("lead")
    mentions = pii_df.select(
        "row", F.posexplode("mentions").alias("position", "mention")
    )
    mentions = mentions.withColumn("kind", personal_data.classify_mention(mention))
    mentions = mentions.withColumn("lead", personal_data.extract_prefix(mention, kind))
    remainder = F.substr(mention, F.length(prefix) + 1)
    fragments = F.when(kind == "person", personal_data.split_name(remainder)).otherwise(
        F.array(remainder)
    )
    parts = mentions.withColumn("pieces", fragments).select(
        "*", F.posexplode_outer("pieces").alias("part", "piece")
    )
    piece = F.col("piece")
    parts = parts.withColumn(
        "body",
        F.when(kind == "person", F.substring_index(piece, " ", -1)).otherwise(piece),
    )
    infix = F.left(piece, F.length(piece) - F.length("body"))
    name_kind = F.when(F.col("part") < F.size("pieces") - 1, "name_given").otherwise(
        "name"
    )
    return parts.select(
        "row",
        "position",
        "part",
        "body",
        F.concat(F.when(F.col("part") == 0, prefix).otherwise(" "), infix).alias(
            "lead"
        ),
        F.when(kind == "person", name_kind).otherwise(kind).alias("kind"),
        personal_data.infer_gender_from_title(prefix).alias("gender"),
        personal_data.normalize_entity_value(F.col("body"), kind).alias("value"),
    )


def _aggregate_entities(parts: DataFrame) -> DataFrame:
    """Aggregate mention parts into one row per entity value.

    A word used as a given name anywhere is treated as one everywhere. Gender is set only if its titles agree.
    """
    gender = F.when(F.min("gender") == F.max("gender"), F.min("gender"))
    return parts.groupBy("value").agg(
        F.max("kind").alias("kind"), gender.alias("gender")
    )


def _build_replacements(parts: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Build the array of mention replacements for each `row`.

    Mentions never contain a newline, so it is safe to use as the delimiter.
    """
    replacement = F.concat(
        F.when(F.col("part") == 0, "\n").otherwise(""),
        "lead",
        match_format(*map(F.col, ("body", "kind", "surrogate"))),
    )
    matched = salted_join(
        parts, surrogates, ["value"], spread_by=["row", "position"]
    ).withColumn("text", replacement)
    concatenated = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "part", "text")))["text"], ""
    )
    return matched.groupBy("row").agg(
        F.split(F.substr(concatenated, F.lit(2)), "\n").alias("replacements")
    )
