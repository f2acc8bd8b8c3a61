import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import by_hand
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_dataframe,
    documents,
    junk,
    prose,
    write_corpus,
)
from tickloom.llm import plans
from tickloom.llm.quality_classifier import (
    Shrinkage,
    fit_quality,
    filter_by_quality,
    score_quality,
)
from tickloom.llm.text_statistics import text_statistics

RNG = random.Random(0)
EXAMPLES = [
    (prose if doc_id % 3 else junk)(RNG, RNG.randint(20, 400)) for doc_id in range(150)
]
LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)]


def test_predicts_held_out_labels_without_leakage(spark, sample_corpus, tmp_path):
    scores = plans.quality_scores(spark, sample_corpus).toPandas().sort_values("doc_id")
    labelled = scores.merge(pd.DataFrame(by_hand.rows(sample_corpus, "labels")))
    held_out = labelled[labelled.held_out]
    assert scores.score.between(0, 1).all()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9

    flipped_labels = zip(
        labelled.doc_id, labelled.quality ^ labelled.held_out.astype(int)
    )
    texts = [
        (row["doc_id"], row["text"]) for row in by_hand.rows(sample_corpus, "documents")
    ]
    rescored_df = plans.quality_scores(
        spark, write_corpus(tmp_path, documents=texts, labels=flipped_labels)
    )
    assert np.allclose(rescored_df.toPandas().sort_values("doc_id").score, scores.score)


def test_log_joint_matches_gaussians_with_covariance_shrinkage(spark):
    docs_df = documents(spark, enumerate(EXAMPLES))
    labels_df = make_dataframe(spark, "labels", LABELS)
    model = fit_quality(docs_df, labels_df, [Shrinkage(pooled=0.25, diagonal=0.5)])
    features = text_statistics(pa.array(EXAMPLES))
    is_good = np.array(LABELS)[:, 1] == 1
    covariances = [
        np.cov(features[class_mask].T, bias=True) for class_mask in (~is_good, is_good)
    ]
    for gaussian, class_mask, class_covariance in zip(
        (model.poor, model.good), (~is_good, is_good), covariances
    ):
        blended_covariance = 0.75 * class_covariance + 0.25 * np.average(
            covariances, 0, [(~is_good).sum(), is_good.sum()]
        )
        covariance = 0.5 * blended_covariance + np.diag(
            0.5 * np.diag(blended_covariance) + 1e-3
        )
        centered = features - features[class_mask].mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        prior = (class_mask.sum() + 1) / (len(class_mask) + 2)
        expected = (
            np.log(prior) - np.linalg.slogdet(covariance)[1] / 2 - squared_distances / 2
        )
        assert np.allclose(gaussian.log_joint(features), expected)


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for text in (*EDGE_CASE_TEXTS, "one one", "one", *EXAMPLES[:3])]
    per_text_statistics = [text_statistics(pa.array([text])) for text in texts]
    assert np.array_equal(
        text_statistics(pa.array(texts)), np.vstack(per_text_statistics)
    )


def test_scores_edge_case_rows_without_truncating_long_text(spark):
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (1, EXAMPLES[1]),
        (500, LONG_TEXT[:20_000] + "### " * 300_000),
    ]
    docs_df = documents(spark, [*enumerate(EXAMPLES), *edge_case_rows])
    model = fit_quality(
        docs_df,
        make_dataframe(
            spark, "labels", [*LABELS, *LABELS[:9], (None, 1), (500, None), (999, 0)]
        ),
    )
    scored_rows = score_quality(docs_df, model).collect()
    assert len(scored_rows) == 160 and all(0 <= row.score <= 1 for row in scored_rows)
    assert [row.score for row in scored_rows if row.text in EDGE_CASE_TEXTS[:3]] == [
        0
    ] * 3
    filtered_rows = filter_by_quality(docs_df, model).collect()
    assert sorted(row.doc_id for row in filtered_rows if row.doc_id) == [
        1,
        *(doc_id for doc_id, label in LABELS if label),
    ]
    assert_conflicting_columns_preserved(scored_rows + filtered_rows)


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    docs_df = documents(spark, enumerate(EXAMPLES[:3]))
    model = fit_quality(docs_df, make_dataframe(spark, "labels", labels))
    assert not model.informed
    assert [row.score for row in score_quality(docs_df, model).collect()] == [
        pytest.approx(expected)
    ] * 3
    assert score_quality(documents(spark, []), model).isEmpty()
