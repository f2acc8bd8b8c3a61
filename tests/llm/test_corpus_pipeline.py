import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    junk,
    prose,
    write_corpus,
)

RNG = random.Random(0)
CLEAN_TEXTS = {
    doc_id: prose(RNG, RNG.randint(60, 600), ("en", "de")[doc_id % 2])
    for doc_id in range(120)
}
ITEM, HOST = prose(RNG, 20), prose(RNG, 500)
INJECTED_TEXTS = {
    **{doc_id: junk(RNG, RNG.randint(60, 600)) for doc_id in range(200, 260)},
    300: "",
    301: CLEAN_TEXTS[0],
    302: CLEAN_TEXTS[2] + " More.",
    303: f"{prose(RNG, 100)} {ITEM}",
    304: f"{ITEM} {HOST}",
}
ROWS = [
    (
        doc_id,
        text,
        "de" if doc_id < 120 and doc_id % 2 else "en",
        f"source{doc_id % 3}",
        len(text),
    )
    for doc_id, text in (CLEAN_TEXTS | INJECTED_TEXTS).items()
]


@pytest.fixture(scope="module")
def planted_corpus(tmp_path_factory):
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id in (*range(90), *range(200, 245))
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=ROWS,
        labels=labels,
        benchmark=[(1, ITEM)],
    )


def test_pipeline_removes_injected_bad_data_and_mixes_clean_documents(
    spark, planted_corpus, monkeypatch
):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, corpus_dir):
            stage_inputs[name] = {row.doc_id: tuple(row) for row in docs.collect()}
            return stage(spark, docs, corpus_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    mixed_rows = corpus_pipeline.run(spark, planted_corpus).collect()
    assert (
        stage_inputs["language_id"].keys()
        == {*CLEAN_TEXTS, 301, 302, 303, 304}
        == stage_inputs["near_duplicates"].keys()
    )
    assert stage_inputs["decontamination"].keys() == {*CLEAN_TEXTS, 303, 304}
    assert sorted(stage_inputs["source_mixing"].values()) == [
        *ROWS[:120],
        (304, HOST, "en", "source1", len(HOST)),
    ]
    assert all(
        row[:5] == stage_inputs["source_mixing"][row.doc_id] for row in mixed_rows
    )
    assert max(Counter((row.doc_id, row.copy) for row in mixed_rows).values()) == 1
    word_counts = [
        sum(len(row.text.split()) for row in mixed_rows if row.source == f"source{i}")
        for i in range(3)
    ]
    assert [count / sum(word_counts) for count in word_counts] == pytest.approx(
        [1 / 6, 2 / 6, 3 / 6], abs=0.02
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, planted_corpus, name, stage
):
    null_id_text = prose(random.Random(1), 300)
    edge_case_rows = [
        *((None, text) for text in [*EDGE_CASE_TEXTS, LONG_TEXT, null_id_text]),
        ROWS[1],
        ROWS[1],
    ]
    docs = documents(spark, ROWS + edge_case_rows).withColumns(
        {"size": lit("mine"), "length_before": lit("mine")}
    )
    output_rows = stage(spark, docs, planted_corpus).collect()
    assert_conflicting_columns_preserved(output_rows)
    assert list(output_rows[0].asDict()) == docs.columns + ["copy"] * (
        name == "source_mixing"
    )
    assert {(row.size, row.length_before) for row in output_rows} == {("mine", "mine")}
    if name != "source_mixing":
        texts = {row.text for row in output_rows}
        assert null_id_text in texts and bool({None, ""} & texts) == (
            name in ("near_duplicates", "decontamination")
        )
        assert name != "language_id" or "123 456 ..." not in texts
        assert sum(row.doc_id == 1 for row in output_rows) == (
            1 if name == "near_duplicates" else 3
        )
    assert stage(spark, documents(spark, []), planted_corpus).isEmpty()


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_good_quality, corpus_pipeline.keep_known_languages]
)
def test_classifier_without_training_labels_keeps_all_rows(
    spark, planted_corpus, stage
):
    assert (
        stage(
            spark,
            documents(spark, [(1000, "unlabelled"), (1001, None)]),
            planted_corpus,
        ).count()
        == 2
    )
