import numpy as np
import pyarrow as pa

from aeromart.llm.embedding_duplicates import (
    VectorSearchConfig,
    _index_shard,
    _query_shard,
    embedding_duplicate_groups,
)
from tests.llm.corpus import make_df, reference_component_labels, collect_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def test_groups_match_brute_force_across_shards_with_high_recall(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(900, 24))
    angles = 0.15 * np.arange(15)
    cluster = base_vectors[0] + rng.normal(scale=0.13, size=(500, 24))
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 22)))
    noisy_copies = 3 * base_vectors[:200] + rng.normal(scale=0.5, size=(200, 24))
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, cluster, chain, noisy_copies, np.tile(cluster[0], (100, 1))]
        )
    )
    labels = rng.choice([0, 0, 0, 0, 1], len(vectors))

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = reference_component_labels(
        len(vectors), np.argwhere(np.triu(adjacency)).tolist()
    )
    df = make_df(
        spark,
        SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        clashing=True,
    )
    groups_df = embedding_duplicate_groups(df, VectorSearchConfig(shard_vectors=500))
    assert collect_tuples(groups_df, "vec_id", "component_id", "kept") == [
        (i, root, i == root) for i, root in enumerate(component_ids)
    ]
    actual_degrees = np.array(collect_tuples(groups_df, "vec_id", "n_links"))[:, 1]
    expected_degrees = adjacency.sum(axis=1) - 1
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.999 * expected_degrees.sum()
    assert min(collect_tuples(groups_df, "audited_recall")) >= (0.99,)


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)] + [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
    ]
    rows += [
        (14, [1.0, 1.0, 0.0], 0),
        (20, [1e200, 1e200], 0),
        *[(21, [1e-200, 1e-200], 0)] * 2,
        (None, [1.0, 1.0], 0),
    ]
    expected = [(i, 0, i, True) for i in range(15)]
    expected += [(20, 3, 20, True), *[(21, 3, 20, False)] * 2, (None, 3, 20, False)]
    assert (
        collect_tuples(
            embedding_duplicate_groups(make_df(spark, SCHEMA, rows)), *RESULT_COLUMNS
        )
        == expected
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        embedding_duplicate_groups(
            make_df(spark, SCHEMA, []), label_column=None
        ).count()
        == 0
    )


def test_recall_audit_widens_search_to_full_recall_when_index_has_no_edges():
    vectors = np.repeat(np.random.default_rng(0).normal(size=(200, 16)), 2, axis=0)
    node_ids = np.arange(400)
    zeros = np.zeros(400, int)
    columns = {
        "node": node_ids,
        "fingerprint": node_ids,
        "copies": zeros + 1,
        "shard": zeros,
        "guest_shard": zeros,
    }
    shard = _index_shard(pa.table(columns | {"vector": vectors.tolist()}))
    empty_links = pa.array(
        [[-1] * len(links) for links in shard["links"]], pa.list_(pa.int32())
    )
    result = _query_shard(
        shard.drop_columns("links").append_column("links", empty_links),
        VectorSearchConfig(),
    )
    assert set(result["links"].to_pylist()) == set(result["recall"].to_pylist()) == {1}
