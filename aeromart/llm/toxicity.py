"""Detect toxic passages with a maximum-scoring segment search over token log-odds.

Lexicon tokens score their log-odds and all other tokens score slightly below zero, so a passage extends as long as
lexicon matches keep occurring. Each maximal segment gets a p-value from the extreme-value distribution of non-toxic
text, which accounts for text length: a long document neither dilutes an insult nor is flagged for its size alone.
Segment surprisals are summed into a document's evidence, which logistic calibration converts to a probability.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm.arrays import (
    SortedHashes,
    to_list_array,
    positions_to_rows,
    iter_text_slices,
)
from aeromart.llm.segments import ExtremeValues, maximal_segments
from aeromart.llm.tables import AliasedTable, sanitize_text
from aeromart.llm.words import Words, split_alphanumeric
from aeromart.llm.workers import ship_library

TOXICITY_THRESHOLD = 0.5
SIGNIFICANCE = 0.05

SEGMENT_DTYPE = np.dtype(
    [("text", np.int64), ("first", np.int64), ("last", np.int64), ("score", np.float64)]
)
_RESULT_SCHEMA = "struct<score: double, passages: array<struct<start: long, end: long, log_odds: double, p_value: double>>>"


@dataclass(frozen=True)
class Lexicon:
    """Sorted `hashes` and `log_odds` of words and stems indicating toxicity, plus the `background` score of others."""

    hashes: np.ndarray
    log_odds: np.ndarray
    background: float

    @cached_property
    def _lookup(self) -> SortedHashes:
        return SortedHashes(self.hashes)

    def segments(self, words: Words) -> np.ndarray:
        """Return all maximal segments in order, as `SEGMENT_DTYPE` records.

        A word missing from the lexicon falls back to the score of its stem.
        """
        scores = np.zeros(len(words.hashes))
        for hashes in (words.stems(), words.hashes):
            indices, entries = self._lookup.find(hashes)
            scores[indices] = self.log_odds[entries]
        hits, results = np.flatnonzero(scores), []
        rows, starts = np.unique(
            positions_to_rows(words.bounds, hits), return_index=True
        )
        for row, (start, end) in zip(rows, pairwise([*starts, len(hits)])):
            # Segments never start or end on background words between two hits, so collapse each run into one step.
            indices = hits[start:end]
            steps = np.empty(2 * len(indices) - 1)
            steps[::2], steps[1::2] = scores[indices], self.background * (
                np.diff(indices) - 1
            )
            results += [
                (row, indices[i // 2], indices[j // 2], score)
                for i, j, score in maximal_segments(steps.tolist())
            ]
        return np.array(results, SEGMENT_DTYPE)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its score distribution on non-toxic text, and a logistic calibration of `compute_evidence`."""

    lexicon: Lexicon
    harmless: ExtremeValues
    intercept: float
    slope: float

    def judge(
        self, texts: pa.Array, significance: float = SIGNIFICANCE
    ) -> pa.StructArray:
        """Return the toxicity `score` and statistically significant `passages` of each text."""
        words = split_alphanumeric(texts)
        segments = self.lexicon.segments(words)
        surprisal = self.harmless.surprise(
            segments["score"], np.diff(words.bounds)[segments["text"]]
        )
        scores = logistic(
            self.intercept
            + self.slope * compute_evidence(segments["text"], surprisal, len(texts))
        )

        is_significant = surprisal >= -np.log(significance)
        segments = segments[is_significant]
        spans = words.spans(segments["text"], segments["first"], segments["last"])
        fields = [*spans, segments["score"], np.exp(-surprisal[is_significant])]
        passages = pa.StructArray.from_arrays(
            fields, ["start", "end", "log_odds", "p_value"]
        )
        offsets = np.searchsorted(segments["text"], np.arange(len(texts) + 1))
        return pa.StructArray.from_arrays(
            [scores, to_list_array(offsets, passages)], ["score", "passages"]
        )


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Add each text's toxicity `score` from 0 to 1 and all `passages` with a p-value of at most `significance`.

    Each passage has `start` and `end` offsets in code points, `log_odds` and a `p_value`. Texts are scanned in full and
    scored independently, so duplicate rows get the same score. Null and empty texts get the minimum score, like any
    text without evidence. All columns are preserved, except that an existing `score` or `passages` is overwritten.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_RESULT_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.judge(chunk, significance)
                for chunk in iter_text_slices(texts)
            ]
        )

    table = AliasedTable(docs)
    scored = table.rows.withColumn(
        "verdict", score_texts(sanitize_text(table.slot(text_column)))
    )
    return table.restore(scored.select("*", "verdict.*"), "score", "passages")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows that `with_toxicity` scores below `threshold`, preserving all input columns."""
    table = AliasedTable(docs)
    return table.restore(
        with_toxicity(table.rows, model, table.slot(text_column)).filter(
            F.col("score") < threshold
        )
    )


def compute_evidence(
    text_indices: np.ndarray, surprisal: np.ndarray, num_texts: int
) -> np.ndarray:
    """Sum the segment surprisals of each text (Fisher's method) and return the totals on a log scale."""
    return np.log1p(np.bincount(text_indices, surprisal, num_texts))


def logistic(values: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -values))
