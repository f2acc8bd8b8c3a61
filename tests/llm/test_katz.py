import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tests import by_hand
from tests.compare import assert_rows, rows_of
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_TEXTS, documents
from tickloom.llm import katz, plans
from tickloom.llm.katz import fit_katz, compute_good_turing_counts, score_texts
from tickloom.llm.katz_store import load_katz, save_katz
from tickloom.llm.ngrams import Vocabulary


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.steps(text)):
            for start in range(order):
                self.followers[context[start:]][word] += 1
        counts = (
            (len(context), count)
            for context, word_counts in self.followers.items()
            for count in word_counts.values()
        )
        self.frequencies = Counter(counts)
        self.totals = {
            context: word_counts.total()
            for context, word_counts in self.followers.items()
        }

    def steps(self, text):
        padded = ["start"] * (self.order - 1) + tokenize(text)
        return [
            (tuple(padded[end - self.order + 1 : end]), padded[end])
            for end in range(self.order - 1, len(padded))
        ]

    @cache
    def discounted(self, context_length, count):
        n = [self.frequencies[context_length, r] for r in range(7)]
        estimate = count
        if count <= 5 and 6 * n[6] < n[1] and n[count]:
            correction = 6 * n[6] / n[1]
            estimate = (
                count
                * ((count + 1) * n[count + 1] / n[count] / count - correction)
                / (1 - correction)
            )
        # Discounts are truncated to 16 fractional bits.
        return (
            count
            - int(max(count - estimate if estimate > 0 else 0, 1 / 32) * 2**16) / 2**16
        )

    @cache
    def weight(self, context):
        seen_words = self.followers[context]
        leftover_mass = 1 - sum(self.probability(context, word) for word in seen_words)
        return (
            leftover_mass
            / (1 - sum(self.probability(context[1:], word) for word in seen_words))
            if context
            else leftover_mass
        )

    def probability(self, context, word):
        if context not in self.totals:
            return self.probability(context[1:], word)
        if count := self.followers[context][word]:
            return self.discounted(len(context), count) / self.totals[context]
        if not context:
            return min(self.weight(()), self.discounted(0, 1) / self.totals[()])
        return self.weight(context) * self.probability(context[1:], word)

    def figures(self, text):
        unigram_counts = self.followers[()]
        counts = [unigram_counts[word] for word in tokenize(text)]
        base_score = sum(
            math.log10(
                (count + 0.1) / (self.totals[()] + 0.1 * (len(unigram_counts) + 1))
            )
            for count in counts
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in self.steps(text))
        return np.array([len(counts), np.count_nonzero(counts), base_score, score])


def assert_scores(actual, expected):
    metrics_by_id = {
        row.doc_id: [row.n_tokens, row.n_known, row.base_score, row.score]
        for row in actual
    }
    assert len(actual) == len(expected)
    for doc_id, expected_metrics in expected.items():
        assert metrics_by_id[doc_id] == pytest.approx(
            expected_metrics, abs=1e-8 * expected_metrics[0]
        )


def generate_zipf_texts(count):
    rng = random.Random(count)
    return [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(0, 30)))
        for _ in range(count)
    ]


def test_corpus_scores_match_reference_and_beat_unigram_baseline(spark, sample_corpus):
    texts = {
        row["doc_id"]: row["text"] for row in by_hand.rows(sample_corpus, "documents")
    }
    holdout_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id not in holdout_ids], 3
    )
    actual = plans.language_model_scores(spark, sample_corpus).collect()
    assert_scores(
        actual, {doc_id: reference.figures(text) for doc_id, text in texts.items()}
    )
    assert all(
        row.held_out == (row.doc_id in holdout_ids)
        and row.train_tokens == reference.totals[()]
        for row in actual
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


@pytest.mark.parametrize("order", [2, 4])
def test_other_ngram_orders_match_reference_with_skew_rare_words_and_limited_fan_out(
    spark, order, monkeypatch
):
    monkeypatch.setattr(katz, "_LOAD_SAMPLE", 1.0)
    train_texts = generate_zipf_texts(200)
    test_texts = generate_zipf_texts(60) + ["w1 w2 " * 20] * 60
    model = fit_katz(
        documents(spark, enumerate(train_texts)),
        order,
        shard_tokens=700,
        common_words=12,
        fan_out=3,
    )
    reference = ReferenceKatzModel(train_texts, order)
    expected = {
        doc_id: reference.figures(text) for doc_id, text in enumerate(test_texts)
    }
    assert (
        model.shards.count > 3 and Vocabulary(*model.vocabulary.value).parts.max() > 1
    )
    assert_scores(
        score_texts(documents(spark, enumerate(test_texts)), model).collect(), expected
    )


def test_conditional_probabilities_sum_to_one(spark):
    train_texts = generate_zipf_texts(200)
    model = fit_katz(documents(spark, enumerate(train_texts)))
    words = [*sorted({word for text in train_texts for word in text.split()}), "unseen"]
    # Two out-of-vocabulary words reset the context, so later tokens have the same probability in every text.
    contexts = ["", "w1", "w1 w2", "w3 w3", "w1 unseen"]
    suffix = " ? ?"
    texts = [
        text
        for context in contexts
        for text in (context, *(f"{context} {word}{suffix}" for word in words))
    ]
    scores = dict(
        score_texts(documents(spark, enumerate(texts)), model)
        .select("doc_id", "score")
        .collect()
    )
    prob_matrix = 10 ** np.array(
        [scores[doc_id] for doc_id in range(len(texts))]
    ).reshape(len(contexts), -1)
    reference = ReferenceKatzModel(train_texts, 3)
    for context, text_probs in zip(contexts, prob_matrix):
        ngrams = reference.steps(context)
        prefix_prob = math.prod(reference.probability(*ngram) for ngram in ngrams[:-1])
        endings = [reference.steps(f"{context} {word}{suffix}")[-3:] for word in words]
        suffix_probs = [
            math.prod(reference.probability(*ngram) for ngram in ending)
            for ending in endings
        ]
        conditional_probs = text_probs / prefix_prob / [1, *suffix_probs]
        conditional_probs[-1] *= (
            model.smoothing.unseen_mass / model.smoothing.unseen_word
        )
        assert conditional_probs.sum() == pytest.approx(1, abs=1e-3)


def test_good_turing_total_discount_equals_singleton_count():
    frequencies = np.array([0, 1000, 300, 140, 80, 50, 35])
    assert frequencies[:-1] @ (
        np.arange(6) - compute_good_turing_counts(frequencies)
    ) == pytest.approx(1000)
    assert compute_good_turing_counts([0] * 7).tolist() == list(range(6))


def test_edge_case_scores_match_reference_and_are_unchanged_by_sharding_and_reload(
    spark, tmp_path
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT], -3),
        (2**62, "one two"),
        (2**62, "one two"),
        (None, "a"),
        (None, "b c"),
    ]
    docs = documents(spark, rows)
    reference = ReferenceKatzModel([text for _, text in rows[2:-1]], 3)
    expected = defaultdict(int)
    for doc_id, text in rows:
        expected[doc_id] += reference.figures(text)
    scores_df = score_texts(docs, fit_katz(documents(spark, rows[2:-1])))
    assert_scores(scores_df.collect(), expected)
    save_katz(
        fit_katz(documents(spark, rows[2:-1]).repartition(3), shard_tokens=80_000),
        str(tmp_path),
    )
    assert rows_of(
        score_texts(docs.repartition(3), load_katz(spark, str(tmp_path)))
    ) == rows_of(scores_df)


def test_handles_empty_input(spark):
    model = fit_katz(documents(spark, []))
    assert_rows(
        score_texts(documents(spark, [(1, "any text")]), model), [(1, 3, 0, 0.0, 0.0)]
    )
    assert score_texts(documents(spark, []), model).isEmpty()
