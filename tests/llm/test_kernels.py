"""The routines that run inside tasks, against brute force."""

import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aeromart.llm.arrays import iter_text_slices, union_components
from aeromart.llm.hilbert import hilbert_index
from aeromart.llm.hnsw import FIRST_BEAM, Graph
from aeromart.llm.minhash import MinHash
from aeromart.llm.packing import best_fit_decreasing
from aeromart.llm.segments import ExtremeValues, maximal_segments
from aeromart.llm.tokenizing import default_tokenizer_path, load_encoder
from aeromart.llm.words import split_alphanumeric
from tests.llm.corpus import TextGenerator, reference_component_labels, shingle_set

WHITESPACE = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "\u1680",
    "\u2003",
    "\u2028",
    "\u205f",
    "\u3000",
]
TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "à",
    "'s",
    "'",
    "7",
    ".",
    "\x00",
    "漢",
    "😀",
    "abcdefgh",
    "<|endoftext|>",
    *WHITESPACE,
]
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS + [" "] * 10), max_size=40).map("".join),
    max_size=6,
)


@given(TEXTS)
def test_shingle_sets_overlap_as_sets_of_words_do(texts):
    hashed = [
        set(row)
        for row in MinHash().shingle_sets(
            pa.array(["skipped", *texts], pa.string())[1:]
        )
    ]
    exact = [shingle_set(text) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


@given(TEXTS)
def test_plain_words_know_their_places_in_code_points(texts):
    words = split_alphanumeric(pa.array(texts, pa.string()))
    owners = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    places = np.arange(len(words.hashes))
    expected = [
        word.span()
        for text in texts
        for word in re.finditer(r"漢|[^\W_漢]+", text or "")
    ]
    assert list(zip(*words.spans(owners, places, places))) == expected


@given(TEXTS, st.integers(1, 30))
def test_slices_hold_every_text_once(texts, size):
    assert [
        text
        for part in iter_text_slices(pa.array(texts, pa.string()), size)
        for text in part.to_pylist()
    ] == texts


def test_signatures_collide_as_often_as_sets_are_similar():
    prose = TextGenerator(0)
    minhash = MinHash()
    errors = []
    for _ in range(400):
        text = prose.text(200)
        a, b = minhash.shingle_sets(pa.array([text, prose.edited(text, 4)]))
        similarity = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        spread = np.sqrt(similarity * (1 - similarity) / minhash.coordinates)
        errors.append(
            (np.mean(minhash.signature(a) == minhash.signature(b)) - similarity)
            / spread
        )
    assert abs(np.mean(errors)) < 0.2 and 0.85 < np.std(errors) < 1.15


@pytest.fixture(scope="module", params=[False, True], ids=["special tokens", "escaped"])
def tokenizer(request):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    tokenizer.encode_special_tokens = request.param
    return tokenizer


@settings(deadline=None, max_examples=400)
@given(TEXTS)
@example(["x " + "ab" * 50_000 + " y", "a" + " " * 200_000 + "b c"])
def test_word_by_word_encoding_gives_the_tokenizers_own_ids(tokenizer, texts):
    encoder = load_encoder(default_tokenizer_path(), tokenizer.encode_special_tokens)
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(bounds)
    ] == expected


def test_another_kind_of_tokenizer_is_used_as_it_is():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids, _ = load_encoder(path).encode(pa.array(["Two  Words"]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_union_find_names_each_set_by_its_lowest_node(links):
    roots = np.arange(20)
    for part in (links[::2], links[1::2]):
        union_components(roots, *np.array(part, int).reshape(-1, 2).T)
    assert roots.tolist() == reference_component_labels(20, links)


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_are_those_of_repeatedly_taking_the_best(scores):
    def best_first(start: int, end: int) -> list[tuple]:
        spans = [
            (i, j, sum(scores[i : j + 1]))
            for i in range(start, end)
            for j in range(i, end)
        ]
        best = max(
            spans, key=lambda span: (span[2], span[0] - span[1]), default=(0, 0, 0)
        )
        return (
            best_first(start, best[0]) + [best] + best_first(best[1] + 1, end)
            if best[2] > 0
            else []
        )

    assert maximal_segments(scores) == best_first(0, len(scores))


@pytest.mark.parametrize("length", [200, 3000])
def test_one_harmless_text_in_twenty_is_significant_at_any_length(length):
    dice, floor = np.random.default_rng(0), 3.0

    def segment_scores(count: int) -> np.ndarray:
        return np.array(
            [
                0,
                *(
                    score
                    for _, _, score in maximal_segments(
                        dice.normal(-0.5, 1, count).tolist()
                    )
                ),
            ]
        )

    seen = segment_scores(300_000)
    law = ExtremeValues.fit(seen[seen >= floor], 300_000, floor)
    best = np.array([segment_scores(length).max() for _ in range(500)])
    assert (
        0.02 < np.mean(law.surprise(best, np.full(500, length)) > -np.log(0.05)) < 0.09
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)])
def test_the_curve_visits_every_cell_once_in_steps_of_one(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_fills_bins_as_a_plain_search_does(sizes):
    fills = []
    for size in sorted(sizes, reverse=True):
        tightest = max((fill for fill in fills if fill + size <= 20), default=0)
        if tightest:
            fills.remove(tightest)
        fills.append(tightest + size)
    bins, _ = best_fit_decreasing(np.array(sizes, int), 20)
    assert sorted(np.bincount(bins, sizes)) == sorted(fills)


def test_the_graph_alone_finds_near_copies_of_other_shards():
    dice = np.random.default_rng(0)
    vectors = dice.normal(size=(3000, 48))
    queries = vectors[:500] + dice.normal(scale=0.15, size=(500, 48))
    vectors, queries = (
        (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
        for x in (vectors, queries)
    )
    graph = Graph.build(vectors)
    assert [len(layer) for layer in graph.layers] == [1, 12, 188, 3000]
    assert np.mean(graph.search(queries, FIRST_BEAM)[0][:, 0] == np.arange(500)) >= 0.98
