"""Detect short benchmark items inside long documents using size-partitioned MinHash containment search.

An item's sketch is the k lowest hashes of its shingles. Jaccard similarity is uninformative for a short item in a long
text, but a document that contains most of an item almost certainly contains one of those k hashes. The required k and
the range of those hashes depend on the item's size, so items are partitioned by size. Each partition has its own k and
maximum hash. A document's sketch for a partition is all its hashes up to that maximum, regardless of document length.
Items whose sketch intersects the document's are verified by exact shingle containment.

The benchmark is broadcast, so the documents are never shuffled.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import product
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.arrays import (
    SortedHashes,
    lengths_to_offsets,
    to_list_array,
    ranges,
    positions_to_rows,
    iter_text_slices,
)
from aeromart.llm.tables import AliasedTable, sanitize_text
from aeromart.llm.words import SHINGLE_WORDS, distinct, split_alphanumeric, shingles
from aeromart.llm.workers import ship_library
from aeromart.sources.scratch import materialize

_BYTES_PER_ITEM = 64


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for the containment search.

    A document leaks an item if it contains at least the fraction `threshold` of the item's distinct shingles of
    `shingle_words` words. The false negative probability is at most `miss_rate`. The benchmark is split into blocks
    of about `block_bytes`, each requiring one pass over the documents. An item shorter than a shingle is matched as
    a single phrase if it has at least `min_phrase_words` words.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    miss_rate: float = 1e-9
    block_bytes: int = 32 << 20
    min_phrase_words: int = 3

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def sketch_size(self, item_size: int) -> int:
        """Return the smallest sketch size k that satisfies `miss_rate` for items of up to `item_size` shingles."""
        max_missing = item_size - floor(self.threshold * item_size)
        size, miss_probability = 0, 1.0
        while miss_probability > self.miss_rate and size < item_size:
            miss_probability *= (max_missing - size) / (item_size - size)
            size += 1
        return size


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Add a `leaks` column with the `item_id` and exact `containment` of each item a document leaks, sorted by id.

    Matching ignores case and punctuation and covers the full text. An item too short to be a phrase, such as "Yes",
    matches only a document with no other words. Documents and items that are null or have no words match nothing, and
    an empty benchmark produces no leaks. Duplicate documents each get their leaks; items are deduplicated. All columns
    are preserved, except that an existing `leaks` column is replaced.
    """
    ship_library(docs.sparkSession)
    items = items.select(
        F.col(item_id_column).alias("item_id"),
        sanitize_text(item_text_column).alias("text"),
    ).distinct()
    benchmark_bytes = (
        items.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    num_blocks = ceil(benchmark_bytes / config.block_bytes)
    table = AliasedTable(docs)
    df = table.rows
    text = sanitize_text(table.slot(text_column))
    for block in range(num_blocks):
        leaks = _find_leaks(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
            ),
            config,
            text,
        )
        df = df.withColumn(
            "leaks", F.sort_array(F.concat("leaks", leaks) if block else leaks)
        )
        if block + 1 < num_blocks:
            df = materialize(df)
    return table.restore(df, "leaks")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    text_column: str = "text",
    **item_columns: str,
) -> DataFrame:
    """Drop the documents in which `with_leaks` finds a benchmark item, preserving all columns."""
    table = AliasedTable(docs)
    annotated = with_leaks(
        table.rows, items, config, table.slot(text_column), **item_columns
    )
    return table.restore(annotated.filter("size(leaks) = 0"))


def _find_leaks(items: DataFrame, config: ContainmentConfig, text: Column) -> Column:
    index = items.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items.toArrow(), config)
    )

    @F.arrow_udf(
        f"array<struct<item_id: {dict(items.dtypes)['item_id']}, containment: double>>"
    )
    def find_leaks_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index.value.leaks(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return find_leaks_udf(text)


@dataclass(frozen=True)
class _SketchPartition:
    """Sorted sketch `hashes` for items of similar size, with the item index of each hash."""

    hashes: np.ndarray
    items: np.ndarray

    @cached_property
    def lookup(self) -> SortedHashes:
        return SortedHashes(self.hashes)

    def sketch(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that form a document's sketch for this partition."""
        return np.flatnonzero(hashes <= self.hashes[-1])


class _BenchmarkIndex:
    """Index of the sketches and full shingle sets for one block of the benchmark."""

    def __init__(self, items: pa.Table, config: ContainmentConfig):
        shingle_sets, word_counts = [np.empty(0, np.uint64)], set()
        for texts in iter_text_slices(items["text"].combine_chunks()):
            words = split_alphanumeric(texts)
            hashes, offsets = shingles(words, config.shingle_words)
            shingle_sets += map(distinct, np.split(hashes, offsets)[1:-1])
            word_counts.update(np.diff(words.bounds).tolist())
        # A phrase is hashed as one shingle of its own width, so documents are also shingled at those widths.
        self._widths = {config.shingle_words} | word_counts & set(
            range(max(1, config.min_phrase_words), config.shingle_words)
        )
        self._rule = config
        self._ids = items["item_id"].combine_chunks()
        self._sizes = np.array([len(hashes) for hashes in shingle_sets[1:]], np.int64)
        self._shingles, self._starts = np.concatenate(shingle_sets), lengths_to_offsets(
            self._sizes
        )
        size_classes = np.frexp(self._sizes)[1]
        self._partitions = [
            self._partition(np.flatnonzero(size_classes == n))
            for n in set(size_classes) - {0}
        ]

    def _partition(self, item_indices: np.ndarray) -> _SketchPartition:
        sketch_sizes = np.minimum(
            self._sizes[item_indices],
            self._rule.sketch_size(self._sizes[item_indices].max()),
        )
        hashes = self._shingles[ranges(self._starts[item_indices], sketch_sizes)]
        order = np.argsort(hashes)
        return _SketchPartition(
            hashes[order], np.repeat(item_indices, sketch_sizes)[order]
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = split_alphanumeric(texts)
        shingles_by_width = [shingles(words, width) for width in self._widths]
        is_candidate = np.zeros(len(texts), bool)
        for partition, (hashes, offsets) in product(
            self._partitions, shingles_by_width
        ):
            sketch = partition.sketch(hashes)
            is_candidate[
                positions_to_rows(
                    offsets, sketch[partition.lookup.find(hashes[sketch])[0]]
                )
            ] = True
        leak_counts = np.zeros(len(texts), np.int64)
        item_indices = []
        scores = []
        for row in np.flatnonzero(is_candidate):
            doc_hashes = np.concatenate(
                [
                    hashes[offsets[row] : offsets[row + 1]]
                    for hashes, offsets in shingles_by_width
                ]
            )
            leaked_items, containment = self._verify(distinct(doc_hashes))
            leak_counts[row] = len(leaked_items)
            item_indices += leaked_items.tolist()
            scores += containment.tolist()
        fields = [
            self._ids.take(pa.array(item_indices, pa.int64())),
            pa.array(scores, pa.float64()),
        ]
        return to_list_array(
            lengths_to_offsets(leak_counts),
            pa.StructArray.from_arrays(fields, ["item_id", "containment"]),
        )

    def _verify(self, doc_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        matches = [
            part.items[part.lookup.occurrences(doc_hashes[part.sketch(doc_hashes)])]
            for part in self._partitions
        ]
        candidates = np.unique(np.concatenate(matches))
        sizes = self._sizes[candidates]
        hit_positions, _ = SortedHashes(doc_hashes).find(
            self._shingles[ranges(self._starts[candidates], sizes)]
        )
        containment = (
            np.diff(np.searchsorted(hit_positions, lengths_to_offsets(sizes))) / sizes
        )
        is_leaked = containment >= self._rule.threshold
        return candidates[is_leaked], containment[is_leaked]
