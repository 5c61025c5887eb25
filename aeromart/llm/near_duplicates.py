"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate texts with identical shingle sets into a single node.
2. Index every node by each (coordinate, value) pair of its signature and compute the posting list lengths.
3. Apply prefix filtering: a pair with T collisions must co-occur outside the T - 1 longest posting lists of either
   node. Those lists, where shared boilerplate ends up, are skipped. The rest form the node's prefix, which is empty
   for most nodes.
4. Pick the most typical member of each prefix list as its leader and merge lists with the same leader into a candidate
   group. Groups are split into blocks of bounded size. Each task counts collisions within one block plus the leader,
   verifies pairs above the match threshold against their full shingle sets and returns a spanning forest. This
   connects a cluster of near-duplicates of any size in linear time.
5. In multi-block groups, compare the members that are not yet connected to the leader, and share enough shingles to
   have a match, with the other blocks, one tile (pair of blocks) at a time. No match is missed, and candidate pairs
   are never shuffled.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.minhash import MinHash, fingerprints
from aeromart.llm.tables import (
    AliasedTable,
    broadcast_if_small,
    sanitize_text,
    with_components,
)
from aeromart.llm.workers import ship_library
from aeromart.operators.dedupe import keep_first
from aeromart.operators.graphs import connected_components
from aeromart.operators.joins import salted_join
from aeromart.sources.scratch import keeps_only_its_result, materialize

BLOCK_DOCUMENTS = 512

# Longer documents count as several documents, which also bounds the memory used per block.
_SHINGLES_PER_DOCUMENT = 2048
_ROUNDING_MARGIN = 1e-3


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (lowest id in its connected component) and `kept` flag.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text shorter than a shingle yields one shingle.
    Null or blank text yields none and matches nothing. Texts are not truncated, and other columns are ignored.
    Identical rows count as duplicates and are all returned. `component_id` is null only if every id in the component
    is null. `block_documents` bounds the work per task and does not affect the result.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    groups = _compute_groups(texts, minhash, block_documents)
    is_kept = F.col("id").eqNullSafe(F.col("component_id"))
    return groups.select(
        F.col("id").alias(id_column),
        "n_shingles",
        "component_id",
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id in each `near_duplicate_groups` group, preserving all columns.

    Rows with no words are always kept. Ids may be duplicated or null; nulls sort last and ties are broken by text.
    """
    table = AliasedTable(docs)
    doc_id = F.col(table.slot(id_column))
    text = sanitize_text(table.slot(text_column))
    groups = _compute_groups(
        table.rows.select(doc_id.alias("id"), text.alias("text")),
        minhash,
        BLOCK_DOCUMENTS,
    )
    is_duplicate = ~F.col("id").eqNullSafe(F.col("component_id"))
    id_flags = groups.groupBy("id").agg(
        F.bool_or(is_duplicate).alias("lost"), (F.count("*") > 1).alias("ambiguous")
    )
    flagged_ids = materialize(id_flags.filter("lost OR ambiguous"))
    same_id = doc_id.eqNullSafe(F.col("id"))
    unflagged_rows = table.rows.join(
        broadcast_if_small(flagged_ids.select("id")), same_id, "left_anti"
    )
    ambiguous_ids = flagged_ids.filter("ambiguous").select("id")
    if ambiguous_ids.isEmpty():
        return table.restore(unflagged_rows)

    # A non-unique id does not identify which row to drop, so disambiguate these rows by text fingerprint.
    @F.arrow_udf("string")
    def compute_fingerprint(texts: pa.Array) -> pa.Array:
        return fingerprints(minhash.shingle_sets(texts))

    ambiguous_rows = table.rows.join(
        broadcast_if_small(ambiguous_ids), same_id, "left_semi"
    )
    ambiguous_rows = materialize(
        ambiguous_rows.withColumn("own_set", compute_fingerprint(text))
    )
    representatives = keep_first(
        groups.dropna(subset="root"), ["root"], [F.asc_nulls_last("id"), "fingerprint"]
    )
    deduplicated = keep_first(
        ambiguous_rows, [table.slot(id_column), "own_set"], [table.slot(text_column)]
    )
    retained = deduplicated.join(
        representatives,
        same_id & (F.col("own_set") == F.col("fingerprint")),
        "left_semi",
    )
    return table.restore(unflagged_rows).union(
        table.restore(retained.union(ambiguous_rows.filter("own_set IS NULL")))
    )


@keeps_only_its_result
def _compute_groups(
    texts: DataFrame, minhash: MinHash, block_documents: int
) -> DataFrame:
    """Return `id`, `fingerprint`, `n_shingles`, `root` and `component_id` for each (`id`, `text`) row."""
    ship_library(texts.sparkSession)
    sketches = materialize(
        _sketch(texts, minhash).withColumn("node", F.monotonically_increasing_id())
    )
    rows = sketches.drop("signature")
    nodes = materialize(
        keep_first(
            rows.filter("n_shingles > 0"),
            ["fingerprint"],
            [F.asc_nulls_last("id"), "node"],
        )
    )
    signatures = sketches.join(
        broadcast_if_small(nodes.select("node")), "node", "left_semi"
    )
    candidates = materialize(
        _compute_prefixes(signatures, minhash.min_collisions).join(nodes, "node")
    )
    candidate_groups = _build_candidate_groups(candidates, block_documents)
    shingle_sets = materialize(_compute_shingle_sets(texts, candidates, minhash))

    edges = _find_edges(_build_leader_tiles(candidate_groups), shingle_sets, minhash)
    multi_block_groups = materialize(candidate_groups.filter("blocks > 1"))
    if not multi_block_groups.isEmpty():
        roots = connected_components(edges)
        shingle_sets = shingle_sets.join(
            broadcast_if_small(multi_block_groups.select("node")), "node", "left_semi"
        )
        tiles = _build_remaining_tiles(
            _find_unresolved_members(
                multi_block_groups, shingle_sets, roots, minhash.similarity
            )
        )
        edges = _find_edges(tiles, shingle_sets, minhash).union(roots)

    components = with_components(nodes, edges).select(
        "fingerprint", "root", "component_id"
    )
    labelled = salted_join(
        rows, components, ["fingerprint"], "left", spread_by=["node"]
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "id")).drop(
        "node"
    )


def _sketch(texts: DataFrame, minhash: MinHash, with_sets: bool = False) -> DataFrame:
    schema = f"id {dict(texts.dtypes)['id']}, fingerprint string, n_shingles long, signature array<long>"
    return texts.mapInArrow(
        partial(minhash.sketch, with_sets=with_sets),
        schema + ", shingles array<long>" * with_sets,
    )


def _compute_prefixes(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Return `prefix` and `typicality` (total shared posting list length) for nodes with enough shared coordinates."""
    postings = signatures.select("node", F.explode("signature").alias("entry"))
    list_lengths = (
        postings.groupBy("entry").agg(F.count("*").alias("length")).filter("length > 1")
    )
    shared_postings = salted_join(
        postings, list_lengths.hint("shuffle_hash"), ["entry"], spread_by=["node"]
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct("length", "entry")))["entry"]
    by_node = shared_postings.groupBy("node").agg(
        sorted_entries.alias("entries"), F.sum("length").alias("typicality")
    )
    prefix_len = F.size("entries") - (min_collisions - 1)
    return by_node.filter(prefix_len > 0).select(
        "node", "typicality", F.slice("entries", 1, prefix_len).alias("prefix")
    )


def _build_candidate_groups(candidates: DataFrame, block_documents: int) -> DataFrame:
    """Return one row per (`leader`, `node`) with the node's `share` of a block and the group's number of `blocks`."""
    block_share = F.ceil(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT) / block_documents
    postings = candidates.select(
        "node", "typicality", "n_shingles", F.explode("prefix").alias("entry")
    )
    leader = F.max(F.struct("typicality", "node"))["node"]
    leaders = (
        postings.groupBy("entry")
        .agg(leader.alias("leader"), F.count("*").alias("length"))
        .filter("length > 1")
    )
    members = salted_join(postings, leaders, ["entry"], spread_by=["node"]).select(
        "leader", "node", "n_shingles"
    )
    members = materialize(members.distinct()).withColumn("share", block_share)
    block_counts = members.groupBy("leader").agg(
        _block_count(F.lit(True)).alias("blocks")
    )
    return salted_join(members, block_counts, ["leader"], spread_by=["node"])


def _compute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute shingle sets for the candidates, which is much cheaper than storing them for every document."""
    ids = broadcast_if_small(candidates.select(F.col("id").alias("wanted")))
    sketches = _sketch(
        texts.join(ids, F.col("id").eqNullSafe(F.col("wanted")), "left_semi"),
        minhash,
        with_sets=True,
    )
    deduplicated = sketches.dropDuplicates(["fingerprint"])
    return deduplicated.join(candidates, "fingerprint").select(
        "node", "prefix", "signature", "shingles"
    )


def _build_leader_tiles(groups: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the leader to each."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    own_block = F.array(_assign_block("blocks"))
    tiles = groups.withColumn(
        "block",
        F.explode(
            F.when(F.col("node") == F.col("leader"), all_blocks).otherwise(own_block)
        ),
    )
    return tiles.selectExpr(
        "leader", "block AS low", "block AS high", "block", "node", "node AS root"
    )


def _find_unresolved_members(
    groups: DataFrame, shingle_sets: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Return members that may still have a match, with their `root` and whether it differs from the leader's (`apart`).

    Two sets of sizes m and n must share threshold * (m + n) / (1 + threshold) shingles to match. Shingles unique to
    one member cannot contribute, which prunes most heavily edited copies without any pairwise comparison.
    """
    postings = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    doc_frequencies = postings.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("owners")
    )
    unique_counts = (
        doc_frequencies.filter("owners = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    members = groups.join(unique_counts, "node", "left").join(roots, "node", "left")
    size = F.col("n_shingles")
    max_overlap = F.col("n_shingles") - F.zeroifnull("private") + _ROUNDING_MARGIN
    members = materialize(members.withColumn("root", F.coalesce("root", "node")))
    group_stats = members.groupBy("leader").agg(
        F.min(F.when(max_overlap >= threshold * size, size)).alias("smallest"),
        F.min(F.when(F.col("node") == F.col("leader"), F.col("root"))).alias(
            "leading_root"
        ),
    )
    members = salted_join(members, group_stats, ["leader"], spread_by=["node"])
    candidates = members.filter(
        max_overlap * (1 + threshold) >= threshold * (size + F.col("smallest"))
    )
    return materialize(
        candidates.withColumn("apart", F.col("root") != F.col("leading_root"))
    )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare members outside the leader's component with each other and with those inside it."""
    is_outer = F.col("apart")
    block_counts = members.groupBy("leader").agg(
        _block_count(is_outer).alias("outer"), _block_count(~is_outer).alias("inner")
    )
    members = salted_join(
        members, block_counts.filter(F.col("outer") > 0), ["leader"], spread_by=["node"]
    )
    block = F.when(is_outer, _assign_block("outer")).otherwise(
        F.col("outer") + _assign_block("inner")
    )
    partner_blocks = F.sequence(
        F.lit(0), F.col("outer") + F.when(is_outer, F.col("inner")).otherwise(0) - 1
    )
    tiles = members.select(
        "leader",
        "node",
        "root",
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    return tiles.selectExpr(
        "leader",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "node",
        "root",
    )


def _block_count(condition: Column) -> Column:
    return F.ceil(F.sum(F.when(condition, F.col("share")).otherwise(0)))


def _assign_block(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_column))


def _find_edges(
    tiles: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    grouped_tiles = tiles.join(shingle_sets, "node").groupBy("leader", "low", "high")
    return grouped_tiles.applyInArrow(
        lambda tile: minhash.link_tile(tile), "a long, b long"
    )
