import random
from collections import Counter

import pytest

from aeromart.llm.sharding import (
    ShardLayout,
    find_matching_files,
    read_shards,
    write_shards,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, make_df, sort_rows, collect_tuples

SCHEMA = "doc_id long, text string, source string, n_chars long"
COLUMNS = ("doc_id", "text", "source", "n_chars")


def assert_balanced_and_contiguous(sharded_df, num_shards: int) -> None:
    shard_slots = collect_tuples(sharded_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert (
        max(sizes[shard] for shard in range(num_shards))
        - min(sizes[shard] for shard in range(num_shards))
        <= 1
    )


def test_filter_on_either_clustering_column_skips_most_files(spark, tmp_path):
    rng, folder = random.Random(0), str(tmp_path)
    rows = [
        (i, "", f"s{rng.randrange(100):02}", int(rng.lognormvariate(7, 1)))
        for i in range(4001)
    ]
    sharded_df = write_shards(
        make_df(spark, SCHEMA, rows),
        folder,
        ShardLayout(16, ["source", "n_chars"], file_rows=64),
    )
    assert_balanced_and_contiguous(sharded_df, 16)
    assert find_matching_files(spark, folder, {}).count() == 64
    for column, low, high in (("source", "s40", "s44"), ("n_chars", 2500, 2900)):
        assert find_matching_files(spark, folder, {column: (low, high)}).count() <= 20
        expected = [row for row in rows if low <= row[COLUMNS.index(column)] <= high]
        assert (
            collect_tuples(read_shards(spark, folder, {column: (low, high)}), *COLUMNS)
            == expected
        )


def test_hot_keys_nulls_and_duplicates_are_balanced_and_preserved(spark, tmp_path):
    rows = (
        [(i, "text", "hot", 4) for i in range(150)]
        + [(7, "again", "hot", 5)] * 120
        + [(None,) * 4] * 40
    )
    rows += [(200 + i, "x" * 10**6 * (i == 0), f"s{i}", None) for i in range(33)]
    layout = ShardLayout(7, ["source", "n_chars"], file_rows=30)
    sharded_df = write_shards(
        make_df(spark, SCHEMA, rows, clashing=True), str(tmp_path / "a"), layout
    )
    assert collect_tuples(sharded_df, *COLUMNS, *CONFLICTING_COLUMNS) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in rows
    )
    assert_balanced_and_contiguous(sharded_df, 7)
    resharded_df = write_shards(sharded_df.repartition(5), str(tmp_path / "b"), layout)
    assert collect_tuples(resharded_df, "doc_id", "shard", "slot") == collect_tuples(
        sharded_df, "doc_id", "shard", "slot"
    )


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, tmp_path, count):
    df = make_df(spark, SCHEMA, [(i, "", "s", i) for i in range(count)])
    sharded_df = write_shards(df, str(tmp_path), ShardLayout(24, ["n_chars"]))
    assert sharded_df.count() == count
    assert_balanced_and_contiguous(sharded_df, 24)
