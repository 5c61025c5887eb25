import itertools

import pytest

from aeromart.llm.minhash import MinHash
from aeromart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    documents,
    reference_component_labels,
    shingle_set,
    collect_tuples,
)


def make_edge_case_corpus() -> list[str | None]:
    """Build a shuffled corpus of near-duplicate edge cases.

    About a third of the texts form one group with similarities on both sides of the threshold.
    The rest include a chain of successive edits, shared boilerplate and unusual inputs.
    """
    text_gen = TextGenerator(0)
    base_text = text_gen.text(150)
    boilerplate = text_gen.text(80)
    long_text = text_gen.text(60_000)
    texts = [text_gen.edited(base_text, text_gen.randint(1, 5)) for _ in range(120)] + [
        text_gen.text(120)
    ]
    for _ in range(30):
        texts.append(text_gen.edited(texts[-1], 1))
    texts += [
        f"{boilerplate} {text_gen.text(text_gen.randint(3, 30))}" for _ in range(60)
    ]
    texts += [text_gen.text(40)] * 60 + [
        text_gen.text(text_gen.randint(1, 90)) for _ in range(60)
    ]
    # 17 of 20 shingles are exactly 85%, and 16 of 19 are just below.
    for words in (text_gen.words(24), text_gen.words(23)):
        texts += [" ".join(words), " ".join(words[:-3])]
    texts += [
        long_text,
        text_gen.edited(long_text, 100),
        long_text[: len(long_text) // 2],
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        "a\xa0b",
        "a b",
    ]
    text_gen.shuffle(texts)
    return texts


def test_groups_match_brute_force_when_bundles_span_multiple_blocks(spark):
    texts = make_edge_case_corpus()
    sets = [shingle_set(text) for text in texts]
    overlaps = (
        (i, j, len(sets[i] & sets[j]))
        for i, j in itertools.combinations(range(len(sets)), 2)
    )
    edges = [
        (i, j)
        for i, j, n in overlaps
        if n and 100 * n >= 85 * (len(sets[i]) + len(sets[j]) - n)
    ]
    expected = [
        (i, len(sets[i]), min_id, i == min_id)
        for i, min_id in enumerate(reference_component_labels(len(sets), edges))
    ]
    docs_df = documents(spark, enumerate(texts), clashing=True)
    assert (
        collect_tuples(
            near_duplicate_groups(docs_df, MinHash(similarity=0.85), block_documents=16)
        )
        == expected
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text_gen = TextGenerator(1)
    a, b, c, d = (text_gen.text(100) for _ in range(4))
    expected_rows = [(1, a), (2, b), (5, c), (7, ""), (7, ""), (8, None), (None, d)]
    duplicate_rows = [
        (1, a),
        (2, text_gen.edited(a, 1)),
        (3, b.encode().upper().decode()),
        (None, c),
        (None, d),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, expected_rows + duplicate_rows, clashing=True)
    )
    assert collect_tuples(deduplicated_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    ]


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("similarity", [0, 0.01, 1.1])
def test_rejects_unsupported_similarity_threshold(similarity):
    with pytest.raises(ValueError):
        MinHash(similarity)
