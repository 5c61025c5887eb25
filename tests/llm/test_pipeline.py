"""Tests for the pipeline stages on a corpus with injected cases. The insults and email address are synthetic."""

import pytest

import corpus_pipeline
from aeromart.sources.scratch import materialize
from tests.llm.corpus import TextGenerator, make_df, collect_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input_tables(
    spark,
    folder,
    texts: list[tuple],
    label_rows: list[tuple],
    benchmark_rows: list[tuple],
) -> str:
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
    make_df(spark, SCHEMA, rows, clashing=True).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df(spark, "doc_id long, toxic int", label_rows).write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_rows).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> list:
    text_gen = TextGenerator(0)
    benchmark_text = text_gen.text(20)
    texts = [text_gen.text(100) + " grubnik ka snarfle" * (i < 40) for i in range(400)]
    injected = [
        text_gen.edited(texts[50], 1),
        texts[60],
        f"{text_gen.text(900)} {benchmark_text}",
        "ask Mr Li at li@example.org",
    ]
    rows = [
        *enumerate([*texts, *injected, None, ""]),
        (70, texts[70]),
        (None, text_gen.text(30_000)),
    ]
    label_rows = [(i, int(i < 40)) for i in range(400)]
    folder = write_input_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        rows,
        label_rows,
        [(0, benchmark_text)],
    )
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    return results


def test_each_filter_removes_only_its_injected_cases(stages):
    removed_ids = [
        [row[0] for row in collect_tuples(before.exceptAll(after))]
        for before, after in zip(stages, stages[1:4])
    ]
    assert removed_ids == [list(range(40)), [70, 400, 401], [402]]
    assert all(result.dtypes == stages[0].dtypes for result in stages[1:5])


def test_rewrites_only_pii_and_recomputes_n_chars(stages):
    ((doc_id, text, n_chars),) = collect_tuples(
        stages[4].exceptAll(stages[3]), "doc_id", "text", "n_chars"
    )
    assert (
        (doc_id, n_chars) == (403, len(text))
        and text.startswith("ask Mr ")
        and "li@example" not in text
    )
    assert stages[4].count() == stages[3].count()


def test_every_remaining_row_is_packed(stages):
    assert collect_tuples(stages[5].filter("piece = 0"), "doc_id") == collect_tuples(
        stages[4], "doc_id"
    )


def test_pipeline_handles_empty_input_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).count()
        == 0
    )
