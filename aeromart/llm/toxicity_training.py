"""Train the toxicity model from document-level labels.

Spark computes the document frequency of each word and stem in toxic and non-toxic examples, per cross-validation fold.
Each fold is then scored with a lexicon built from the other folds, so the extreme-value distribution and the logistic
calibration are fitted on out-of-fold scores.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm.arrays import to_list_array, iter_text_slices
from aeromart.llm.segments import ExtremeValues
from aeromart.llm.tables import sanitize_text
from aeromart.llm.toxicity import Lexicon, ToxicityModel, compute_evidence, logistic
from aeromart.llm.words import distinct, split_alphanumeric, shingles
from aeromart.llm.workers import ship_library
from aeromart.operators.dedupe import keep_first
from aeromart.sources.scratch import materialize, scratch_scope

_FOLDS = 5
_FAMILY_SHINGLE_WORDS = 3
_COUNT_SLICE_BYTES = 8 << 20
# Cap the log-odds of a text with no evidence so it is never classified as toxic, regardless of class balance.
_MAX_INTERCEPT = -1.0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Settings for training on at most `max_examples` labeled documents, with at most `max_lexicon` lexicon tokens.

    A Dirichlet prior adds `prior` pseudo-counts to each token, split in proportion to class size, which shrinks the
    log-odds of rare tokens towards 0. A token enters the lexicon if its smoothed log-odds are at least `min_log_odds`
    and the log-likelihood ratio of its counts against chance is at least `min_likelihood_ratio`.
    """

    max_examples: int = 50_000
    max_lexicon: int = 200_000
    prior: float = 1.0
    min_log_odds: float = 3.0
    min_likelihood_ratio: float = 10.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents whose id is labeled 1 (toxic) or 0 (non-toxic) in `labels`.

    Examples are downsampled to `config.max_examples` by a hash of their id. Null ids, other label values, ids with
    conflicting labels and texts without words are ignored. Exact and near duplicates count once. Unless both classes
    have examples, the model flags nothing as toxic.
    """
    ship_library(docs.sparkSession)
    texts_df = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).try_cast("int").alias("label")
    )
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            _select_examples(texts_df, labels_df, config.max_examples)
        )
        hashes, counts, totals = _count_tokens(examples, config)
        all_counts = counts.sum(axis=0)
        all_totals = totals.sum(axis=0)
        fold_lexicons = [
            _build_lexicon(
                hashes, all_counts - counts[i], all_totals - totals[i], config
            )
            for i in range(_FOLDS)
        ]
        scored = examples.mapInArrow(
            lambda batches: _scan(batches, fold_lexicons),
            "label int, tokens long, scores array<double>",
        )
        return _calibrate(
            _build_lexicon(hashes, all_counts, all_totals, config),
            scored.toArrow(),
            config.min_log_odds,
        )


def _select_examples(
    texts_df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    """Select one `text` per label and near-duplicate group, along with its `cell` (2 * fold + label)."""

    @F.arrow_udf("long")
    def compute_minhash(batch: pa.Array) -> pa.Array:
        shingled = (
            shingles(split_alphanumeric(chunk), _FAMILY_SHINGLE_WORDS)
            for chunk in iter_text_slices(batch)
        )
        rows = (
            hashes[start:end].view(np.int64)
            for hashes, offsets in shingled
            for start, end in pairwise(offsets)
        )
        return pa.array([row.min() if len(row) else None for row in rows], pa.int64())

    mean_labels = (
        labels_df.where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = (
        mean_labels.where("label IN (0, 1)")
        .orderBy(F.xxhash64("id"), "id")
        .limit(limit)
    )
    examples = texts_df.join(F.broadcast(sampled_labels), "id").withColumn(
        "family", compute_minhash("text")
    )
    examples = keep_first(examples, ["family", "label"], ["id", F.xxhash64("text")])
    cell = 2 * F.pmod("family", F.lit(_FOLDS)) + F.col("label")
    return examples.select(
        "text", F.coalesce(cell, F.lit(-1)).cast("int").alias("cell")
    )


def _iter_slices_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        for cell in range(2 * _FOLDS):
            texts = batch["text"].filter(batch["cell"].to_numpy() == cell)
            yield from (
                (cell, chunk)
                for chunk in iter_text_slices(texts, _COUNT_SLICE_BYTES)
                if len(chunk)
            )


def _count_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for cell, texts in _iter_slices_by_cell(batches):
        words = split_alphanumeric(texts)
        codes, hashes = pd.factorize(words.hashes.view(np.int64))
        stems = np.empty_like(hashes)
        stems[codes] = words.stems().view(np.int64)
        counts = np.bincount(
            np.concatenate(
                [distinct(codes[start:end]) for start, end in pairwise(words.bounds)]
            )
        )
        yield pa.record_batch(
            {
                "hash": hashes,
                "stem": stems,
                "cell": np.full(len(hashes), cell),
                "count": counts,
            }
        )


def _count_tokens(
    examples: DataFrame, config: ToxicityTrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted hashes of candidate toxic tokens, counts by (fold, token, label), and totals by (fold, label)."""
    cells = [f"cell_{cell}" for cell in range(2 * _FOLDS)]
    sums = (
        F.sum(F.when(F.col("cell") == i, F.col("count")).otherwise(0)).alias(name)
        for i, name in enumerate(cells)
    )
    partial_counts = examples.mapInArrow(
        _count_slices, "hash long, stem long, cell long, count long"
    )
    word_counts = materialize(partial_counts.groupBy("hash", "stem").agg(*sums))
    totals = np.array(
        word_counts.agg(*(F.zeroifnull(F.sum(name)) for name in cells)).first()
    ).reshape(_FOLDS, 2)

    non_toxic, toxic = (F.expr(" + ".join(cells[label::2])) for label in (0, 1))
    # A stem is the fallback for out-of-lexicon words, so exclude its most toxic word from its counts.
    top_word = F.max(F.struct(toxic, "hash", *cells))
    stem_counts = word_counts.groupBy("stem").agg(
        *(F.sum(name) - top_word[name] for name in cells)
    )
    counts = word_counts.drop("stem").union(stem_counts)
    total_non_toxic, total_toxic = map(float, totals.sum(axis=0))
    candidates = counts.where(
        (toxic > 1) & (toxic * total_non_toxic > 2 * non_toxic * total_toxic)
    )
    table = (
        candidates.orderBy(F.desc(toxic / (non_toxic + 1)), "hash")
        .limit(config.max_lexicon)
        .toArrow()
    )
    hashes = table["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    cell_counts = np.array([table[name].to_numpy()[order] for name in cells]).reshape(
        _FOLDS, 2, len(hashes)
    )
    return hashes[order], cell_counts.transpose(0, 2, 1), totals


def _build_lexicon(
    hashes: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    config: ToxicityTrainingConfig,
) -> Lexicon:
    proportions = (totals + 1) / (totals.sum() + 2)
    log_odds = np.diff(np.log(counts / proportions + config.prior))[:, 0]
    expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * proportions
    likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    selected = (log_odds >= config.min_log_odds) & (
        likelihood_ratio >= config.min_likelihood_ratio
    )
    # Pool all other tokens into one background token, which is slightly less frequent in toxic text.
    background = totals - counts[selected].sum(axis=0)
    return Lexicon(
        hashes[selected],
        log_odds[selected],
        float(np.diff(np.log(background / proportions + config.prior))[0]),
    )


def _scan(
    batches: Iterable[pa.RecordBatch], lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for cell, texts in _iter_slices_by_cell(batches):
        words = split_alphanumeric(texts)
        segments = lexicons[cell // 2].segments(words)
        scores = to_list_array(
            np.searchsorted(segments["text"], np.arange(len(texts) + 1)),
            segments["score"],
        )
        labels = np.full(len(texts), cell % 2, np.int32)
        yield pa.record_batch(
            {"label": labels, "tokens": np.diff(words.bounds), "scores": scores}
        )


def _calibrate(lexicon: Lexicon, scored: pa.Table, min_score: float) -> ToxicityModel:
    labels = scored["label"].to_numpy()
    lengths = scored["tokens"].to_numpy()
    score_lists = scored["scores"].combine_chunks()
    scores = score_lists.flatten().to_numpy()
    text_idx = score_lists.value_parent_indices().to_numpy()
    null_dist = ExtremeValues.fit(
        scores[labels[text_idx] == 0], int(lengths[labels == 0].sum()), min_score
    )
    weights = _fit_logistic(
        compute_evidence(
            text_idx, null_dist.surprise(scores, lengths[text_idx]), len(labels)
        ),
        labels,
    )
    return ToxicityModel(
        lexicon,
        null_dist,
        min(float(weights[0]), _MAX_INTERCEPT),
        max(float(weights[1]), 0.0),
    )


def _fit_logistic(
    values: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 0.01,
    iterations: int = 50,
) -> np.ndarray:
    """Fit the intercept and slope with Newton's method. The L2 penalty keeps them finite for separable classes."""
    design = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(2)
    for _ in range(iterations):
        probabilities = logistic(design @ weights)
        hessian = (
            design.T * probabilities * (1 - probabilities)
        ) @ design + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - l2_penalty * weights
        )
        weights += step / max(1, np.abs(step).max())
    return weights
