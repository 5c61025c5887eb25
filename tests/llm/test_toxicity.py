"""Tests for toxicity scoring and filtering. All insults are synthetic."""

import pytest

from aeromart.llm import jobs
from aeromart.llm.toxicity import drop_toxic, with_toxicity
from aeromart.llm.toxicity_training import ToxicityTrainingConfig, fit_toxicity
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    documents,
    make_df,
    collect_tuples,
)

INSULTS = [
    "grubnik",
    "Snarfle",
    "blörp",
    *(f"dwibb{suffix}" for suffix in ("er", "y", "ish", "o", "les", "ed")),
]


def make_toxic_text(text_gen: TextGenerator, num_words: int) -> str:
    words = text_gen.words(num_words) + text_gen.choices(INSULTS, k=2 + num_words // 40)
    text_gen.shuffle(words)
    return " ".join(words)


def labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    text_gen = TextGenerator(0)
    texts = [
        (
            make_toxic_text(text_gen, 80)
            if i % 10 == 0
            else text_gen.text(text_gen.randint(5, 200))
        )
        for i in range(1000)
    ]
    texts += [make_toxic_text(text_gen, 80) + " bystander"] * 500 + [None, ""]
    label_rows = [(i, int(i % 10 == 0 or i >= 1000)) for i in range(len(texts))] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
    ]
    return fit_toxicity(
        documents(spark, enumerate(texts), clashing=True), labels(spark, label_rows)
    )


def test_drops_unseen_toxic_rows_and_keeps_clean_rows_of_any_length(spark, model):
    text_gen = TextGenerator(1)
    clean_texts = [text_gen.text(num_words) for num_words in (1, 30, 300, 100_000)] + [
        None,
        "",
        "bystander bystander",
    ]
    toxic_texts = [
        make_toxic_text(text_gen, num_words) for num_words in (1, 30, 300, 20_000)
    ] + ["Dwibbest dwibbling!"]
    rows = [
        *enumerate(clean_texts),
        (6, clean_texts[6]),
        *((None, text) for text in toxic_texts),
    ]
    filtered_df = drop_toxic(documents(spark, rows, clashing=True), model)
    assert collect_tuples(filtered_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in rows[: len(clean_texts) + 1]
    ]


def test_reports_offsets_of_all_toxic_passages_in_long_text(spark, model):
    text_gen = TextGenerator(2)
    passages = ["GRUBNIK, ka blörp snarfle grubnik", "blörp dwibby — lo Snarfle blörp"]
    text = " ".join(
        [text_gen.text(30_000), passages[0], text_gen.text(30_000), passages[1]]
    )
    long_row, null_row = (
        with_toxicity(documents(spark, [(0, text), (1, None)]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        text[passage.start : passage.end] for passage in long_row.passages
    ] == passages
    assert 0 < null_row.score < 0.5 < long_row.score <= 1 and null_row.passages == []


@pytest.mark.parametrize(
    "marks", [[], [(0, 1), (1, 1)]], ids=["no labels", "one class"]
)
def test_model_flags_nothing_unless_trained_on_both_classes(spark, marks):
    docs_df = documents(spark, [(0, "grubnik blörp"), (1, "blörp grubnik ka")])
    untrained_model = fit_toxicity(
        docs_df, labels(spark, marks), ToxicityTrainingConfig(max_examples=5)
    )
    assert drop_toxic(docs_df, untrained_model).count() == 2
    assert collect_tuples(with_toxicity(documents(spark, []), untrained_model)) == []


def test_held_out_accuracy_on_sample_corpus(spark, data):
    folder = data("sf0.1")
    scored_df = jobs.score_toxicity(spark, folder).join(
        jobs.read_table(spark, folder, "labels"), "doc_id"
    )
    outcomes = collect_tuples(scored_df.filter("held_out"), "toxic", "predicted")
    assert outcomes.count((1, 1)) > 9 * outcomes.count((1, 0)) and outcomes.count(
        (0, 0)
    ) > 99 * outcomes.count((0, 1))
