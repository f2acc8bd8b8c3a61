import random

from pyspark.sql.functions import avg, col, lit

from tests.compare import assert_matches_sql, assert_rows
from tests.llm.made_up import CONFLICTING_COLUMNS, LONG_TEXT, documents, prose
from tickloom.llm import plans
from tickloom.llm.plain_sql import BASE_MEASUREMENTS_SQL
from tickloom.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    Policy,
    apply_policy,
    rule_ablations,
    evaluate_rules,
    persist_rule_results,
)

PASSING_TEXT = prose(random.Random(0), 200)
# Each of these synthetic texts fails exactly one rule.
FAILING_TEXT_BY_RULE = {
    "too_short": " ".join(PASSING_TEXT.split()[:49]),
    "repeated_phrases": " ".join(PASSING_TEXT.split() * 2),
    "too_long": " ".join(f"w{number}" for number in range(100_001)),
    "odd_word_length": PASSING_TEXT.replace(" ", "lengthened "),
    "many_symbols": PASSING_TEXT.replace(" ", "# ", 21),
    "repeated_lines": PASSING_TEXT + f"\n{'long' * 40} line" * 4,
    "few_alphabetic_words": PASSING_TEXT
    + "".join(f" {number}" for number in range(1000, 1051)),
    "mostly_capitals": PASSING_TEXT.upper(),
    "mostly_bullets": "- " + PASSING_TEXT.replace("\n", "\n• "),
    "many_ellipses": PASSING_TEXT.replace("\n", ".. \n"),
    "placeholder_text": f"{PASSING_TEXT} Lorem ipsum",
}


def test_measurements_match_reference_sql(spark, corpus):
    verdicts_df = plans.rule_verdicts(spark, corpus)
    assert_matches_sql(
        verdicts_df.drop("kept", "failed_rules", "policy"),
        corpus,
        BASE_MEASUREMENTS_SQL,
    )
    assert verdicts_df.filter(
        "kept != (failed_rules = 0) OR kept AND base_failed"
    ).isEmpty()


def test_policy_keeps_high_quality_and_drops_low_quality_documents(
    spark, sample_corpus
):
    labels_df = spark.read.parquet(f"{sample_corpus}/labels.parquet")
    labelled_df = plans.rule_verdicts(spark, sample_corpus).join(labels_df, "doc_id")
    pass_rate_by_label = dict(
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05


def test_each_rule_sets_its_own_bit_without_python_udfs_or_shuffle(spark, capsys):
    results_df = evaluate_rules(
        documents(
            spark,
            [
                (-1, PASSING_TEXT),
                *((rule.bit, FAILING_TEXT_BY_RULE[rule.name]) for rule in RULES),
            ],
        )
    )
    assert_rows(
        results_df.select("doc_id", "failed_rules"),
        [(-1, 0), *((rule.bit, 1 << rule.bit) for rule in RULES)],
    )
    results_df.explain()
    assert not {"Python", "Exchange"} & set(
        capsys.readouterr().out.replace("Eval", " ").split()
    )


def test_policies_and_ablations_need_only_persisted_rule_results(spark, tmp_path):
    texts = [PASSING_TEXT, PASSING_TEXT.upper(), "SHORT AND LOUD", "short", "short"]
    results_df = persist_rule_results(
        evaluate_rules(documents(spark, enumerate(texts))), str(tmp_path / "ledger")
    )
    strict_policy = Policy("trial-2", ("too_short", "mostly_capitals", "too_long"))
    for policy, expected_ids in ((BASE_POLICY, [0, 1]), (strict_policy, [0])):
        passed_df = (
            apply_policy(results_df, policy).filter("kept").select("doc_id", "policy")
        )
        assert_rows(passed_df, [(doc_id, policy.version) for doc_id in expected_ids])
    expected = [
        ("too_short", 3, 2, 2, 0),
        ("mostly_capitals", 2, 1, 200, 0),
        ("too_long", 0, 0, 0, 0),
    ]
    assert_rows(rule_ablations(results_df, strict_policy).drop("policy"), expected)
    assert (
        rule_ablations(results_df.filter("doc_id > 1"), strict_policy)
        .filter("rule = 'mostly_capitals'")
        .first()
        .implied
        == 1
    )


def test_rule_evaluation_preserves_edge_case_rows(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, f"{LONG_TEXT} {'again ' * 100_000}")]
    docs_df = documents(spark, rows).withColumn("n_words", lit("mine"))
    results = evaluate_rules(
        docs_df, keep=["doc_id", "n_words", *CONFLICTING_COLUMNS[:-1]]
    ).collect()
    assert [(row.doc_id, row.n_words, row.failed_rules) for row in results[:3]] == [
        (None, 0, 1),
        (1, 0, 1),
        (1, 0, 1),
    ]
    assert (
        results[3].n_words == 300_000
        and results[3].n_repeat_words > 100_000
        and results[3].words == {"mine": "words"}
    )


def test_empty_input_returns_no_ablations(spark):
    assert rule_ablations(evaluate_rules(documents(spark, []))).isEmpty()
