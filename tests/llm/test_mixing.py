import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests import by_hand
from tests.compare import assert_rows, rows_of
from tests.llm.made_up import LONG_TEXT, assert_conflicting_columns_preserved, documents
from tickloom.llm import plans
from tickloom.llm.columns import word_count
from tickloom.llm.mixing import (
    explode_copies,
    fixed_weights,
    plan_mix,
    round_robin_weights,
)


def compute_reference_targets(sizes):
    weights = {
        source: 1 + index % 3
        for index, source in enumerate(
            sorted(sizes, key=lambda source: (source is None, source))
        )
    }
    capped_targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        total_weight = sum(
            weights[source] for source in sizes if source not in capped_targets
        )
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in sizes
            if source not in capped_targets
        }
        if not (
            newly_capped := {
                source: 3.0 * sizes[source]
                for source in targets
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped_targets
        capped_targets |= newly_capped


def assert_valid_mix_plan(plan_df, input_rows):
    """Validate a mix plan against ``(doc_id, source, size)`` input rows and return the collected plan."""
    plan_rows = plan_df.collect()
    assert Counter((row.doc_id, row.source, row.size) for row in plan_rows) == Counter(
        input_rows
    )
    sizes = {
        source: sum(size for _, name, size in input_rows if name == source)
        for _, source, _ in input_rows
    }
    for source, target in compute_reference_targets(sizes).items():
        source_rows = [row for row in plan_rows if row.source == source]
        sampling_rate = target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 1
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
    return plan_rows


def test_corpus_mix_meets_source_targets(spark, sample_corpus):
    rows = by_hand.rows(sample_corpus, "documents")
    doc_sizes = [
        (row["doc_id"], row["source"], len(row["text"].encode().split()))
        for row in rows
    ]
    plan_rows = assert_valid_mix_plan(plans.source_mix(spark, sample_corpus), doc_sizes)
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in plan_rows)


def test_excess_is_redistributed_and_sampling_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    doc_counts = {
        "hot": 3000,
        "Z": 3,
        "ä": 150,
        "😀": 400,
        "\uffff": 20,
        "": 1,
        None: 260,
    }
    source_size_pairs = [
        (source, rng.choice([7, 7, rng.randint(0, 300)]))
        for source in Counter(doc_counts).elements()
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(source_size_pairs)]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    plan_rows = assert_valid_mix_plan(
        plan_mix(docs_df, col("size"), round_robin_weights([1, 2, 3])), rows
    )
    repartitioned_plan_df = plan_mix(
        docs_df.repartition(5), col("size"), round_robin_weights([1, 2, 3])
    )
    assert_rows(repartitioned_plan_df, map(tuple, plan_rows))
    assert rows_of(
        plan_mix(docs_df, col("size"), round_robin_weights([1, 2, 3]), seed=1)
    ) != rows_of(repartitioned_plan_df)


def test_mix_plan_includes_edge_case_rows(spark):
    cases = [
        (1, None, "a", 0),
        (2, "", "empty", 0),
        (None, "x y", None, 2),
        (4, LONG_TEXT, "b", 200_000),
    ]
    cases += [(5, "p\u00a0q\vr", "a", 2)] * 3
    docs_df = documents(
        spark, [(doc_id, text, None, source) for doc_id, text, source, _ in cases]
    )
    plan_df = plan_mix(
        docs_df.withColumn("target", lit("mine")),
        word_count("text"),
        round_robin_weights([1, 2, 3]),
    )
    assert_conflicting_columns_preserved(
        assert_valid_mix_plan(
            plan_df, [(doc_id, source, size) for doc_id, _, source, size in cases]
        )
    )


def test_explodes_one_row_per_copy_without_python_udfs(spark, capsys):
    docs_df = documents(
        spark, [(1, "a b", None, "wanted"), (2, "c d", None, "unweighted")]
    )
    mix_df = explode_copies(
        plan_mix(docs_df, word_count("text"), fixed_weights({"wanted": 1}))
    )
    assert_rows(mix_df.select("text", "copy"), [("a b", 1), ("a b", 2)])
    mix_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_empty_mix(spark):
    assert plan_mix(
        documents(spark, []), word_count("text"), round_robin_weights([1])
    ).isEmpty()
