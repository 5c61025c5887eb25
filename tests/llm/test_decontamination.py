import pytest

from aeromart.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    with_leaks,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    documents,
    make_df,
    get_physical_plan,
    shingle_set,
    collect_tuples,
)


def benchmark(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


@pytest.mark.parametrize(
    "rule",
    [ContainmentConfig(), ContainmentConfig(threshold=0.5, block_bytes=20_000)],
    ids=["one", "blocks"],
)
def test_leaks_match_brute_force_for_all_item_sizes(spark, rule):
    gen = TextGenerator(0)
    items = [
        f"which of these is the {gen.text(size)}"
        for size in (0, 1, 4, 9, 20, 60, 300) * 12
    ]
    texts = [
        f"{gen.text(gen.choice([0, 30, 3000]))} {gen.edited(item, gen.randint(0, len(item) // 150 + 1))} {suffix}"
        for item, suffix in zip(
            gen.choices(items, k=150), gen.choices(items + [""] * 200, k=150)
        )
    ]
    texts.append(f"{gen.text(300_000)} {items[3]}")
    item_shingles = [shingle_set(item) for item in items]
    containment_scores = [
        [len(item & doc) / len(item) for item in item_shingles]
        for doc in map(shingle_set, texts)
    ]
    expected = [
        (
            i,
            [
                {"item_id": j, "containment": score}
                for j, score in enumerate(row)
                if score >= rule.threshold
            ],
        )
        for i, row in enumerate(containment_scores)
    ]
    result_df = with_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items)), rule
    )
    assert collect_tuples(result_df, "doc_id", "leaks") == expected


def test_drops_only_contaminated_rows_without_shuffle(spark, tmp_path):
    item = "Où est la gare, s'il vous plaît?"
    items_df = benchmark(
        spark, [(1, item), (1, item), (2, None), (3, ""), (4, "?"), (None, "Yes")]
    )
    clean = [
        (1, "yes it is"),
        (1, "yes it is"),
        (2, ""),
        (3, None),
        (None, "où est la gare"),
    ]
    contaminated = [
        (1, "Il dit: «OÙ EST LA GARE\ns’il vous plaît»"),
        (5, "yes!"),
        (5, "yes!"),
        (None, item),
    ]
    documents(spark, clean + contaminated, clashing=True).write.parquet(
        str(tmp_path / "docs")
    )
    clean_df = drop_contaminated(spark.read.parquet(str(tmp_path / "docs")), items_df)
    assert collect_tuples(clean_df) == [(*row, *CONFLICTING_COLUMNS) for row in clean]
    assert "Exchange" not in get_physical_plan(clean_df)


def test_detects_short_phrases_and_cjk_items_within_documents(spark):
    filler = TextGenerator(1).text(5000)
    items_df = benchmark(
        spark,
        enumerate(
            [
                "Who wrote Emma?",
                "Name the longest river",
                "of the",
                "日本で一番高い山は何ですか",
            ]
        ),
    )
    texts = [
        "who wrote EMMA",
        "name the longest river, who wrote Emma",
        "of the longest river",
        "では日本で一番高い山は何ですかと",
    ]
    docs_df = documents(
        spark, [(i, f"{filler} {text} {filler}") for i, text in enumerate(texts)]
    )
    leaked_ids = [
        [leak["item_id"] for leak in leaks]
        for _, leaks in collect_tuples(with_leaks(docs_df, items_df), "doc_id", "leaks")
    ]
    assert leaked_ids == [[0], [0, 1], [], [3]]
    clean_df = drop_contaminated(
        docs_df,
        items_df.toDF("nbr", "question"),
        item_id_column="nbr",
        item_text_column="question",
    )
    assert collect_tuples(clean_df, "doc_id") == [(2,)]


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "a b c d e")]
    assert collect_tuples(
        with_leaks(documents(spark, rows, clashing=True), benchmark(spark, [])), "leaks"
    ) == [([],)]
    assert (
        collect_tuples(with_leaks(documents(spark, []), benchmark(spark, rows))) == []
    )
