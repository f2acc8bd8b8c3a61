import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests import by_hand
from tests.compare import assert_rows
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_dataframe,
    with_conflicting_columns,
    words,
)
from tickloom.llm import plans
from tickloom.llm.url_filter import (
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
    fit_platt_scaling,
)

# All URLs in this file are synthetic.


def make_pages(spark, urls):
    return with_conflicting_columns(
        make_dataframe(spark, "pages", [(None, url) for url in urls])
    )


def test_classifies_every_page_and_rules_override_model(spark, sample_corpus):
    results = plans.url_verdicts(spark, sample_corpus).collect()
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in plans.URL_RULES}
    assert len(results) == len(by_hand.rows(sample_corpus, "pages")) and {
        row.rule for row in results
    } == {*verdict_by_rule, None}
    for row in results:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.block_probability > 0.9 else "allow"
        )
    assert {row.verdict for row in results if row.rule is None} == {"allow", "block"}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.NET/en/Page?x=/de/#y": (
            "a.example.net",
            "/en/Page",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "x://org/fr/a\nb": ("org", "/fr/a\nb", "org/fr/", "allow"),
        "a?b://Ä.internet/c://d": ("Ä.internet", "/c://d", None, None),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    results_df = apply_rules(make_pages(spark, cases), plans.URL_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_rows(results_df, [(url, *expected) for url, expected in cases.items()])


def test_log_ratio_matches_reference_witten_bell_models(spark):
    def extract_transitions(url):
        padded = f"^^{url}$"
        return [(padded[end - 2 : end], padded[end]) for end in range(2, len(padded))]

    def log_likelihood(examples, url):
        counts = defaultdict(Counter)
        for context, symbol in (
            transition
            for example in examples
            for transition in extract_transitions(example)
        ):
            for start in range(3):
                counts[context[start:]][symbol] += 1
        total = 0
        for context, symbol in extract_transitions(url):
            probability = 1 / 256
            for symbol_counts in filter(
                None, (counts[context[start:]] for start in (2, 1, 0))
            ):
                probability = (
                    symbol_counts[symbol] + len(symbol_counts) * probability
                ) / (symbol_counts.total() + len(symbol_counts))
            total += math.log(probability)
        return total

    allowed_urls = ["a.good/x", "ab.good/"]
    blocked_urls = ["b.bad/xx"]
    query_url = "ab.bad/xz"
    rules = [UrlRule("allow", "good"), UrlRule("block", "bad")]
    labelled_df = apply_rules(
        make_pages(spark, [f"http://{url}" for url in allowed_urls + blocked_urls * 3]),
        rules,
    )
    actual = (
        spark.range(1)
        .select(
            fit_url_model(labelled_df, order=2, min_context=1).log_ratio(lit(query_url))
        )
        .first()[0]
    )
    log_ratio = log_likelihood(blocked_urls, query_url) - log_likelihood(
        allowed_urls, query_url
    )
    assert actual == pytest.approx(log_ratio / (len(query_url) + 1))


@pytest.mark.parametrize("max_grams", [1 << 21, 600])
def test_model_generalizes_to_unseen_hosts(spark, max_grams):
    rng = random.Random(0)
    hosts = {"allow": [".".join(words(rng, 3)) + ".test" for _ in range(80)]}
    hosts["block"] = [
        "-".join(rng.choices(["win", "cash", "xx", "777", "bonus"], k=4)) + ".test"
        for _ in range(80)
    ]
    rules = [
        UrlRule(verdict, host)
        for verdict, hostnames in hosts.items()
        for host in hostnames[:40]
    ]
    pages_df = make_pages(
        spark,
        [
            f"https://{host}/{rng.randint(0, 999)}"
            for hostnames in hosts.values()
            for host in hostnames
        ],
    )
    model = fit_url_model(apply_rules(pages_df, rules), max_grams=max_grams)
    unmatched_rows = (
        classify_urls(pages_df, rules, model).filter("rule IS NULL").collect()
    )
    assert len(model.counts.value[0]) <= max_grams
    assert np.mean([row.host in hosts[row.verdict] for row in unmatched_rows]) > 0.95


def test_platt_scaling_recovers_known_coefficients():
    log_ratios = np.linspace(-2, 2, 41)
    probabilities = 1 / (1 + np.exp(-(3 * log_ratios - 1)))
    coefficients = fit_platt_scaling(
        np.tile(log_ratios, 2),
        np.repeat([0, 1], 41),
        1e6 * np.append(1 - probabilities, probabilities),
    )
    assert coefficients == pytest.approx((3, -1), abs=1e-3)


@pytest.mark.parametrize("examples", [[], ["http://only.blocked.net/"]])
def test_blocks_only_by_rule_or_empty_host_when_a_class_is_missing(spark, examples):
    model = fit_url_model(apply_rules(make_pages(spark, examples), plans.URL_RULES))
    urls = [
        None,
        "",
        "http://a.net/",
        "http://ä.test/",
        "http://ä.test/",
        "http://long.test/" + "x" * 500_000,
    ]
    results = classify_urls(
        make_pages(spark, urls).withColumn("verdict", lit(7)), plans.URL_RULES, model
    ).collect()
    assert [(row.verdict, row.block_probability) for row in results] == [
        ("block", 0.5)
    ] * 3 + [("allow", 0.5)] * 3
    assert_conflicting_columns_preserved(results)
    assert classify_urls(make_pages(spark, []), [], model).isEmpty()
