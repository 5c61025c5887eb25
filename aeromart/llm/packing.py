"""Pack documents into training sequences using hierarchical residual best-fit.

Pieces are distributed across leaves of bounded size, and each leaf is packed with best-fit decreasing. A leaf emits its
nearly full bins and promotes the underfull ones to its parent, which packs the bins from all its children as items.
This repeats up to the root. Packing shuffles only ids and lengths, never tokens.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm.arrays import lengths_to_offsets, ranges, iter_text_slices
from aeromart.llm.tables import AliasedTable, sanitize_text
from aeromart.llm.tokenizing import (
    ENCODE_SLICE_BYTES,
    default_tokenizer_path,
    load_encoder,
)
from aeromart.llm.workers import ship_library
from aeromart.operators.joins import explode_range
from aeromart.operators.layout import union_all
from aeromart.sources.scratch import materialize

SEQUENCE_TOKENS = 2048


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. A sequence holds `capacity` tokens and is nearly full when at most `slack` are unused.

    Each leaf receives about `leaf_pieces` pieces, and each internal node has `fan_in` children.
    """

    capacity: int = SEQUENCE_TOKENS
    slack: int = 2
    leaf_pieces: int = 65_536
    fan_in: int = 16

    def __post_init__(self):
        if not 2 <= self.fan_in <= self.leaf_pieces:
            raise ValueError(
                "The fan-in must be at least 2 and at most the pieces of a leaf"
            )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split only the texts that exceed `capacity`.

    Each output row has the document id, a zero-based `piece` index, the `start` offset in the document, the `length`,
    and the token `ids` as little-endian uint32. Every piece except the first is full. Null or empty text yields one
    piece containing only `end_id`. Duplicate rows and null ids get no special handling, and other columns are ignored.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    tokenize = partial(
        _tokenize_batches,
        tokenizer=tokenizer or default_tokenizer_path(),
        capacity=capacity,
        end_id=end_id,
    )
    schema = (
        f"id {dict(texts.dtypes)['id']}, piece int, start long, length long, ids binary"
    )
    return texts.mapInArrow(tokenize, schema).withColumnRenamed("id", id_column)


def pack(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    length_column: str = "length",
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within that sequence. Pieces are contiguous from offset 0.

    Rows should be narrow, with atomic column types. All rows are kept, including duplicates, and existing columns with
    those two names are overwritten. Ties are broken by row values, so the result is independent of partitioning. Rows
    whose length is null, below 1 or above the capacity cannot be packed and get nulls.
    """
    ship_library(pieces.sparkSession)
    table = AliasedTable(pieces.drop("sequence_id", "offset"))
    df = materialize(table.rows).withColumn(
        "length", F.col(table.slot(length_column)).cast("long")
    )
    has_valid_length = F.zeroifnull("length").between(1, config.capacity)
    finalized_dfs = [df.filter(~has_valid_length)]
    df = df.filter(has_valid_length)
    num_nodes = max(1, ceil(df.count() / config.leaf_pieces))
    node_offset = 0
    df = _assign_leaves(df, num_nodes)
    while num_nodes > 1:
        df = materialize(_pack_level(df, config, node_offset))
        finalized_dfs.append(df.filter("NOT rises"))
        df = df.filter("rises").withColumn("node", F.expr(f"node div {config.fan_in}"))
        num_nodes, node_offset = (
            ceil(num_nodes / config.fan_in),
            node_offset + num_nodes,
        )
    return table.restore(
        union_all(_pack_level(df, config, node_offset), *finalized_dfs),
        "sequence_id",
        "offset",
    )


def build_packed_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack `tokenize_and_split` output into one row per sequence: `sequence_id`, token `ids` and piece `offsets`."""
    indexed = materialize(
        pieces.select("ids", "length", F.monotonically_increasing_id().alias("number"))
    )
    packed = pack(indexed.drop("ids"), config).join(indexed.drop("length"), "number")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items largest first into the fullest bin that fits them.

    Bins are bucketed by free space, and an integer bitmask tracks which buckets are non-empty.
    """
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    bins_by_free_space = [[] for _ in range(capacity + 1)]
    bucket_mask = 0
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := bucket_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                bucket_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        bucket_mask |= 1 << free_space - size
    return bins, offsets


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(batch["text"], ENCODE_SLICE_BYTES):
            ids, offsets = load_encoder(tokenizer).encode(texts)
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(texts)), piece_counts)
            piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
            end = doc_lengths[doc_idx] - capacity * (
                piece_counts[doc_idx] - 1 - piece_idx
            )
            start = np.maximum(end - capacity, 0)
            byte_offsets = (ids.itemsize * lengths_to_offsets(end - start)).astype(
                np.int32
            )
            token_bytes = pa.Array.from_buffers(
                pa.binary(),
                len(doc_idx),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            )
            columns = [
                batch["id"].take(row_offset + doc_idx),
                piece_idx.astype(np.int32),
                start,
                end - start,
                token_bytes,
            ]
            yield pa.record_batch(
                columns, names=["id", "piece", "start", "length", "ids"]
            )
            row_offset += len(texts)


def _assign_leaves(df: DataFrame, num_leaves: int) -> DataFrame:
    """Assign each row to a leaf by hashing its values. Duplicate rows are distributed round-robin."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    exploded = explode_range(row_counts, F.lit(1).cast("long"), F.col("copies"), "copy")
    leaf = (
        F.pmod(F.xxhash64(*df.columns), F.lit(num_leaves)) + F.col("copy")
    ) % num_leaves
    placeholder_columns = [
        F.lit(None).cast("long").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    ]
    return exploded.select(
        *df.columns,
        leaf.alias("node"),
        *placeholder_columns,
        F.lit(True).alias("rises"),
    )


def _pack_level(df: DataFrame, config: PackingConfig, node_offset: int) -> DataFrame:
    return df.groupBy("node").applyInArrow(
        lambda pieces: _pack_node(pieces, config, node_offset), df.schema
    )


def _pack_node(pieces: pa.Table, config: PackingConfig, node_offset: int) -> pa.Table:
    """Pack the bins from a node's children (individual pieces at a leaf) and flag the bins to promote to its parent."""
    pieces = pieces.sort_by([(name, "ascending") for name in pieces.column_names])
    is_leaf = pieces["sequence_id"].null_count > 0
    item_ids = (
        np.arange(len(pieces))
        if is_leaf
        else np.unique(pieces["sequence_id"], return_inverse=True)[1]
    )
    sizes = np.bincount(item_ids, pieces["length"].to_numpy()).astype(np.int64)
    bins, offsets = best_fit_decreasing(sizes, config.capacity)

    # Best-fit leaves at most one bin half empty, and the others can only merge with such a bin. Promoting only the
    # emptiest bins therefore loses nothing, and ensures the parent receives no more items than a leaf.
    bin_loads = np.bincount(bins, sizes)
    emptiest_bins = np.argsort(bin_loads, kind="stable")[
        : config.leaf_pieces // config.fan_in
    ]
    promoted_bins = emptiest_bins[
        bin_loads[emptiest_bins] < config.capacity - config.slack
    ]
    updated_columns = {
        "sequence_id": (node_offset + pieces["node"][0].as_py() << 32) + bins[item_ids],
        "offset": offsets[item_ids] + pieces["offset"].to_numpy(),
        "rises": np.isin(bins[item_ids], promoted_bins),
    }
    return pa.table(
        {name: updated_columns.get(name, pieces[name]) for name in pieces.column_names}
    )
