import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, assert_rows
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_dataframe,
    documents,
    prose,
)
from tickloom.llm import plans
from tickloom.llm.batches import split_words
from tickloom.llm.decontamination import (
    decontaminate,
    find_contamination,
    index_benchmark,
)
from tickloom.llm.plain_sql import BENCHMARK_OVERLAP_SQL
from tickloom.llm.suffix_automaton import build_automaton


def sentences_strategy(alphabet):
    return st.lists(
        st.lists(st.sampled_from(alphabet), max_size=12), min_size=1, max_size=5
    )


def test_benchmark_overlap_matches_sql_ngram_join(spark, corpus):
    assert_matches_sql(
        plans.benchmark_overlap(spark, corpus), corpus, BENCHMARK_OVERLAP_SQL
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(sentences_strategy("abc"), sentences_strategy("aabbcd"), st.integers(1, 5))
def test_automaton_matches_brute_force_ngram_search(items, texts, ngram_size):
    automaton = build_automaton(split_words(pa.array(map(" ".join, items))), ngram_size)
    words = split_words(pa.array(map(" ".join, texts)))
    actual = [
        (start, end, item)
        for start, end, hit in automaton.occurrences(words)
        for item in automaton.items_of(hit)
    ]
    expected = {
        (offset + start, offset + start + size, item_index)
        for item_index, item in enumerate(items)
        for size in [min(ngram_size, len(item))]
        for text, offset in zip(texts, words.offsets)
        for start in range(len(text) - size + 1)
        if item and "".join(text[start : start + size]) in "".join(item)
    }
    assert sorted(actual) == sorted(expected)


def test_benchmark_over_broadcast_limit_gives_same_result_in_multiple_passes(spark):
    rng = random.Random(0)
    items = [prose(rng, 20) for _ in range(30)]
    texts = [f"{items[i]} {items[-i]} {prose(rng, 500 * i)}" for i in range(4)]
    docs = documents(spark, enumerate(texts))
    benchmark = make_dataframe(spark, "benchmark", enumerate(items))
    single_pass = index_benchmark(benchmark)
    multi_pass = index_benchmark(benchmark, shard_bytes=600, broadcast_bytes=22_000)
    assert len(single_pass.passes) == 1 < len(multi_pass.passes)
    for operator in (find_contamination, decontaminate):
        assert (
            operator(docs, multi_pass).orderBy("doc_id").collect()
            == operator(docs, single_pass).collect()
        )
    with pytest.raises(ValueError, match="broadcast_bytes"):
        index_benchmark(benchmark, broadcast_bytes=100)


def test_drops_contaminated_documents_strips_small_overlaps_and_preserves_clean_rows(
    spark,
):
    index = index_benchmark(
        make_dataframe(
            spark, "benchmark", [(1, "What is two plus two?"), (None, "Öl unnamed")]
        )
    )
    clean_rows = [(None, text) for text in [*EDGE_CASE_TEXTS, "what is two plus"] * 2]
    rows = [
        *clean_rows,
        (1, "So, WHAT is two-plus-two"),
        (2, f"Öl unnamed: {LONG_TEXT} what is two plus two? Four."),
    ]
    output_rows = decontaminate(documents(spark, rows), index).collect()
    assert [(row.doc_id, row.text) for row in output_rows] == [
        *clean_rows,
        (2, f"{LONG_TEXT} Four."),
    ]
    overlap = find_contamination(documents(spark, rows[-1:]), index).first()
    assert (overlap.n_hit, overlap.item_ids, overlap.spans) == (
        7,
        ["1"],
        [(0, 2), (200_002, 200_007)],
    )
    assert_conflicting_columns_preserved([*output_rows, overlap])


def test_handles_empty_input(spark):
    index = index_benchmark(make_dataframe(spark, "benchmark", []))
    overlap_df = find_contamination(documents(spark, [(1, "two words")]), index)
    assert_rows(overlap_df.select("n_words", "n_hit", "contaminated"), [(2, 0, False)])
    assert decontaminate(documents(spark, []), index).isEmpty()
