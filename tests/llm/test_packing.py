import random
from collections import Counter
from math import ceil

import numpy as np
from tokenizers import Tokenizer

from aeromart.llm.packing import (
    PackingConfig,
    pack,
    build_packed_sequences,
    tokenize_and_split,
)
from aeromart.llm.tokenizing import default_tokenizer_path
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_df,
    sort_rows,
    collect_tuples,
)


def count_tokens_per_sequence(packed_df) -> Counter:
    token_counts = Counter()
    for sequence_id, offset, length in collect_tuples(
        packed_df.dropna(subset="sequence_id"), "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return token_counts


def test_sequences_contain_exactly_the_input_tokens(spark):
    text_gen = TextGenerator(0)
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    texts = [text_gen.text(text_gen.randint(1, 40)) for _ in range(60)] + [
        " a" * 63,
        " a" * 64,
        text_gen.text(20_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id"), (100, None), (101, "")]
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -64))):
            start = max(0, end - 64)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    pieces_df = tokenize_and_split(documents(spark, rows, clashing=True), capacity=64)
    assert collect_tuples(pieces_df) == sort_rows(expected)

    sequences = collect_tuples(
        build_packed_sequences(pieces_df, PackingConfig(capacity=64)), "ids", "offsets"
    )
    parts = [
        part.tobytes()
        for ids, offsets in sequences
        for part in np.split(np.frombuffer(ids, "<u4"), offsets[1:])
    ]
    assert (
        sorted(parts) == sorted(row[-1] for row in expected)
        and max(len(ids) for ids, _ in sequences) == 4 * 64
    )


def test_tree_packing_reclaims_unused_leaf_capacity_regardless_of_partitioning(spark):
    rng = random.Random(0)
    config = PackingConfig(capacity=100, slack=0, leaf_pieces=60, fan_in=4)
    rows = [(i, rng.randint(1, 30)) for i in range(2000)] + [(None, 10)] * 1000
    packed_df = pack(make_df(spark, "node long, length int", rows), config)
    token_counts = count_tokens_per_sequence(packed_df)
    assert (
        collect_tuples(packed_df, "node", "length") == sort_rows(rows)
        and max(token_counts.values()) == 100
    )
    # Packing the 50 leaves independently would waste about half a sequence per leaf.
    assert len(token_counts) <= ceil(token_counts.total() / 100) + 6
    assert collect_tuples(pack(packed_df.repartition(7), config)) == collect_tuples(
        packed_df
    )


def test_keeps_underfilled_sequences_and_leaves_invalid_lengths_unassigned(spark):
    rows = [(i, 51) for i in range(100)] + [(100, None), (101, 0), (102, 101)]
    packed_df = pack(
        make_df(spark, "id long, length int", rows),
        PackingConfig(capacity=100, leaf_pieces=16, fan_in=4),
    )
    assert list(count_tokens_per_sequence(packed_df).values()) == [51] * 100
    assert collect_tuples(
        packed_df.filter("sequence_id IS NULL AND offset IS NULL"), "id"
    ) == [(100,), (101,), (102,)]


def test_empty_input_produces_no_sequences(spark):
    assert (
        collect_tuples(build_packed_sequences(tokenize_and_split(documents(spark, []))))
        == []
    )
