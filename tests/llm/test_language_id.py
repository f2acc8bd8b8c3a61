import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import by_hand
from tests.compare import assert_rows
from tests.llm.made_up import (
    LONG_TEXT,
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    prose,
)
from tickloom.llm import language_id, plans
from tickloom.llm.language_id import (
    NgramFeaturizer,
    fit_languages,
    identify_languages,
    filter_by_language,
)


def test_identifies_languages_of_held_out_documents(spark, sample_corpus):
    ground_truth = pd.DataFrame(by_hand.rows(sample_corpus, "documents"))
    predictions = plans.languages(spark, sample_corpus).toPandas().merge(ground_truth)
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == 1000
        and 200 < len(held_out) < 300
        and (held_out.lang_pred == held_out.lang).mean() > 0.98
    )


def test_scores_match_naive_bayes_posteriors(spark):
    def extract_ngrams(text):
        padded = "  " + " ".join(re.findall("[a-z]+", text.lower())) + " "
        return [
            padded[end - size : end]
            for end in range(3, len(padded) + 1)
            for size in (1, 2, 3)
        ]

    examples = [("x", "ab, AB ba"), ("x", "b"), ("y", "ba!! ca")]
    joint_probs = {}
    for language, prior in (("x", 2 / 3), ("y", 1 / 3)):
        counts = Counter(
            ngram
            for label, text in examples
            if label == language
            for ngram in extract_ngrams(text)
        )
        total = counts.total() + 2 * 2**17
        joint_probs[language] = prior * math.prod(
            (counts[ngram] + 2) / total for ngram in extract_ngrams("7 cab")
        )
    model = fit_languages(
        documents(spark, [(0, text, language) for language, text in examples]),
        smoothing=2,
    )
    prediction = identify_languages(documents(spark, [(0, "7 cab")]), model).first()
    assert prediction.lang_pred == max(joint_probs, key=joint_probs.get)
    assert prediction.score == pytest.approx(
        max(joint_probs.values()) / sum(joint_probs.values()), rel=1e-4
    )


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["abc", "", "d", "!!", "ÄÖ😀x"]
    per_text_features = [NgramFeaturizer().of(pa.array([text]))[0] for text in texts]
    assert np.array_equal(
        NgramFeaturizer().of(pa.array(texts))[0], np.hstack(per_text_features)
    )


def test_edge_case_predictions_depend_only_on_full_text(spark):
    rng = random.Random(0)
    training_rows = [(None, prose(rng, 300, lang), lang) for lang in SYLLABLES] + [
        (1, None, "xx"),
        (2, "words", None),
    ]
    model = fit_languages(documents(spark, training_rows))
    expected_by_text = {
        None: "und",
        "": "und",
        "12 ½ ...": "und",
        prose(rng, 300, "de") + LONG_TEXT: "en",
        "ΚΑΤΑΛΟΓΟΣ": "el",
    }
    docs_df = documents(spark, [(None, text, "de") for text in expected_by_text] * 2)
    predictions = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in predictions] == [*expected_by_text.values()] * 2
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)
    filtered_df = filter_by_language(docs_df, model, ["el"])
    assert (
        filtered_df.columns == docs_df.columns
        and [row.text for row in filtered_df.collect()] == ["ΚΑΤΑΛΟΓΟΣ"] * 2
    )
    assert_conflicting_columns_preserved(predictions + filtered_df.collect())


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    assert_rows(
        identify_languages(docs_df, fit_languages(docs_df)).select(
            "lang_pred", "score"
        ),
        [("a", 0.5)] * 2,
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_languages(documents(spark, []))
    assert_rows(
        identify_languages(documents(spark, [(1, "text")]), model).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_rejects_model_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_CELLS", 1 << 17)
    with pytest.raises(ValueError, match="More than 1 languages"):
        fit_languages(documents(spark, [(1, "one", "a"), (2, "two", "b")]))
