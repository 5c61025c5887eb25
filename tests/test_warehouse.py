from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from aeromart.schemas import Table
from aeromart.session import run_concurrently
from aeromart.sources import scratch
from aeromart.sources.folders import exists, find
from aeromart.sources.warehouse import Warehouse
from tests.comparing import collect_column

NUMBERS = Table("numbers", {"id": "bigint", "label": "string"})
KEYED_TABLE = Table("keyed", NUMBERS.columns, key=("id",))


def numbers(spark, start: int, end: int, label: str = "x"):
    return spark.range(start, end, numPartitions=3).select(
        F.lit(label).alias("label"), "id"
    )


def with_injected_error(df):
    return df.withColumn(
        "label", F.when(F.col("id") == 8, F.raise_error(F.lit("lost"))).otherwise("x")
    )


def test_append_writes_each_load_once_and_matches_columns_by_name(spark, warehouse):
    assert warehouse.read(NUMBERS).dtypes == list(NUMBERS.columns.items())
    for start, load_nbr in ((0, 1), (50, 1), (2, 2)):
        warehouse.append(NUMBERS, numbers(spark, start, start + 2), load_nbr)
    assert collect_column(warehouse.read(NUMBERS), "id", "id") == [0, 1, 2, 3]
    assert warehouse.highest(NUMBERS, "id", before=2) == 1


def test_append_rejects_out_of_order_load(spark, warehouse):
    warehouse.append(NUMBERS, numbers(spark, 0, 2), 5)
    with pytest.raises(ValueError, match="already has load 5"):
        warehouse.append(NUMBERS, numbers(spark, 2, 4), 4)


def test_failed_load_is_not_visible_and_can_be_retried(spark, warehouse):
    with pytest.raises(Exception, match="lost"):
        warehouse.append(NUMBERS, with_injected_error(numbers(spark, 0, 9)))
    assert warehouse.loads(NUMBERS) == [] and warehouse.read(NUMBERS).count() == 0
    assert warehouse.append(NUMBERS, numbers(spark, 0, 9)).count() == 9


def test_uncommitted_load_files_are_ignored(spark, warehouse):
    writer = numbers(spark, 0, 5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{warehouse.root}/numbers/00000001-changes-1")
    assert warehouse.read(NUMBERS).count() == 0
    warehouse.append(NUMBERS, numbers(spark, 0, 9))
    assert warehouse.read(NUMBERS).count() == 9


def test_upserts_and_deletes_apply_across_compaction(spark, warehouse):
    warehouse.append(KEYED_TABLE, numbers(spark, 0, 4, "old"), 1)
    warehouse.append(
        KEYED_TABLE, numbers(spark, 2, 5, "new"), 2, withdrawn=F.col("id") == 3
    )
    assert dict(warehouse.read(KEYED_TABLE).collect()) == {
        0: "old",
        1: "old",
        2: "new",
        4: "new",
    }

    warehouse.compact(KEYED_TABLE)
    assert all("snapshot" in path for path in warehouse.read(KEYED_TABLE).inputFiles())
    warehouse.append(KEYED_TABLE, numbers(spark, 0, 1, "newest"), 3)
    assert dict(warehouse.read(KEYED_TABLE).collect()) == {
        0: "newest",
        1: "old",
        2: "new",
        4: "new",
    }
    assert dict(
        warehouse.read(KEYED_TABLE, matching=numbers(spark, 2, 4)).collect()
    ) == {2: "new"}
    assert warehouse.read(KEYED_TABLE, before=2).count() == 4


def test_merge_recent_limits_folder_count_and_preserves_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("aeromart.sources.warehouse.FOLDERS_PER_MERGE", 3)
    folder_counts = []
    for load_nbr in range(1, 11):
        warehouse.append(
            KEYED_TABLE,
            numbers(spark, load_nbr - 1, load_nbr + 2, str(load_nbr)),
            load_nbr,
            withdrawn=F.col("id") % 4 == 0,
        )
        warehouse.merge_recent(KEYED_TABLE)
        folder_counts.append(
            len(
                {Path(path).parent for path in warehouse.read(KEYED_TABLE).inputFiles()}
            )
        )
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert dict(warehouse.read(KEYED_TABLE).collect()) == {
        i: str(min(i + 1, 10)) for i in range(12) if i % 4
    }
    assert dict(warehouse.read(KEYED_TABLE, before=3).collect()) == {
        1: "2",
        2: "2",
        3: "2",
    }


def test_reader_discovers_new_loads_without_relisting_committed_folders(
    spark, warehouse, monkeypatch
):
    def get_load_path(load_nbr: int) -> Path:
        return Path(
            warehouse.root,
            NUMBERS.name,
            f"{load_nbr:08d}-changes-{load_nbr}_{load_nbr}_0",
        )

    for load_nbr in range(1, 51):
        get_load_path(load_nbr).mkdir(parents=True)
    for load_nbr in range(1, 50):
        (get_load_path(load_nbr) / "_SUCCESS_").touch()
    assert warehouse.loads(NUMBERS) == list(range(1, 50))

    (get_load_path(50) / "_SUCCESS_").touch()
    find_spy = Mock(wraps=find)
    monkeypatch.setattr("aeromart.sources.warehouse.find", find_spy)
    assert warehouse.loads(NUMBERS) == warehouse.loads(NUMBERS) == list(range(1, 51))
    assert [call.args[2] for call in find_spy.call_args_list] == [
        "*",
        "_SUCCESS_*",
        "*",
    ]
    assert Warehouse.at(spark, warehouse.root).sources(NUMBERS) == warehouse.sources(
        NUMBERS
    )


def test_find_handles_special_characters_in_paths(spark, tmp_path):
    folder = tmp_path / "in [1] {a,b}"
    file_names = ["100%", "a, b", "line\nbreak", "x*"]
    folder.mkdir()
    assert (
        find(spark, str(folder), "*")
        == find(spark, str(folder / "missing"), "file")
        == []
    )
    for name in file_names:
        (folder / name).touch()
    assert find(spark, str(folder), "*") == [
        f"file:{folder}/{name}" for name in file_names
    ]


def test_publish_overwrites_table(spark, warehouse):
    warehouse.publish("report", numbers(spark, 0, 5))
    assert collect_column(
        warehouse.publish("report", numbers(spark, 7, 9)), "id", "id"
    ) == [7, 8]


def test_scratch_tables_are_written_to_configured_checkpoint_folder(spark):
    checkpoint_uri = Path(spark.conf.get(scratch.CHECKPOINT_SETTING)).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in scratch.materialize(numbers(spark, 0, 3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(numbers(spark, 0, 3))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: scratch.materialize(outer_df))
        assert scoped_df.count() == 3
    assert not any(exists(spark, path) for path in scoped_df.inputFiles())
    assert outer_df.count() == 3
