"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts, with map-side aggregation. The result is a fixed-size matrix, which
is broadcast. Scoring multiplies it by each batch's sparse counts, stored as one bucket index per occurrence.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit

from tickloom.llm.batches import (
    build_alphabet,
    to_code_points,
    map_slices,
    sizes_to_offsets,
    sum_segments,
    get_text_slices,
)
from tickloom.llm.columns import (
    text_or_empty,
    make_unique_column_name,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 25
_SLICE_BYTES = 1 << 18
_LANGUAGES_PER_FLUSH = 32
_HASH_FACTOR = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class NgramFeaturizer:
    """Extracts n-grams of 1 to ``longest`` characters and hashes them to ``bits`` bits."""

    longest: int = 3
    bits: int = 17

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket indices, with one row per n-gram length, and the offsets of the texts within the rows.

        Texts are lowercased and reduced to runs of letters delimited by one space. A text without letters has no n-grams.
        """
        padding = pa.scalar(" " * self.longest, texts.type)
        padded = pc.binary_join_element_wise(
            padding, pc.utf8_lower(texts), padding, pa.scalar("", texts.type)
        )
        code_points, offsets = to_code_points(padded)
        is_letter = np.strings.isalpha(build_alphabet(code_points))[code_points]
        is_counted = is_letter.copy()
        is_counted[1:] |= is_letter[:-1]
        # Keep each text's leading padding as context, so that no n-gram extends into the previous text.
        keep_mask = is_counted.copy()
        keep_mask[(offsets[:-1, None] + np.arange(self.longest)).ravel()] = True
        code_points = (code_points * is_letter)[keep_mask] + np.uint32(1)
        is_ngram_end = is_counted[keep_mask]

        buckets = np.empty((self.longest, np.count_nonzero(is_ngram_end)), np.intp)
        hashes = np.zeros(len(code_points), np.uint32)
        for row in buckets:
            hashes = (np.roll(hashes, 1) ^ code_points) * _HASH_FACTOR
            row[:] = hashes[is_ngram_end] >> np.uint32(32 - self.bits)
        return buckets, sizes_to_offsets(sum_segments(is_counted, offsets))


@dataclass(frozen=True)
class LanguageModel:
    """A trained naive Bayes model. ``log_probabilities`` has one row per language and one column per bucket."""

    grams: NgramFeaturizer
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _count_ngrams(labelled: DataFrame, featurizer: NgramFeaturizer) -> DataFrame:
    """Count n-grams per language and bucket, given rows of ``language`` (an integer index) and ``text``."""
    num_buckets = 1 << featurizer.bits

    def flush(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": (language * num_buckets + nonzero).astype(np.int32),
                    "count": counts[nonzero],
                }
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                counts = totals.setdefault(language, np.zeros(num_buckets, np.int64))
                for rows in get_text_slices(texts, _SLICE_BYTES):
                    counts += np.bincount(
                        featurizer.of(texts[rows])[0].ravel(), minlength=num_buckets
                    )
                if len(totals) >= _LANGUAGES_PER_FLUSH:
                    yield from flush(totals)
        yield from flush(totals)

    partial_counts = labelled.mapInArrow(count_partition, "cell int, count bigint")
    return partial_counts.groupBy("cell").agg(
        F.sum("count").cast("float").alias("count")
    )


def fit_languages(
    documents: DataFrame,
    featurizer: NgramFeaturizer = NgramFeaturizer(),
    smoothing: float = 0.1,
    *,
    lang: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Fit a model on all rows with a language label and at least one letter. Duplicate rows are counted each time.

    If there are no such rows, the model has no languages. Raises ``ValueError`` if the model would exceed
    ``MAX_MODEL_CELLS`` entries, which is 256 languages and 128 MB with the default number of buckets.
    """
    labelled = documents.select(
        col(lang).cast("string").alias("lang"), text_or_empty(text).alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    max_languages = MAX_MODEL_CELLS >> featurizer.bits
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages do not fit a model of {featurizer.bits} bits"
        )

    counts = np.full((len(doc_counts), 1 << featurizer.bits), smoothing, np.float32)
    if doc_counts:
        language_index = array_position(lit(list(doc_counts)), col("lang")) - 1
        sparse_counts = _count_ngrams(
            labelled.select(language_index.alias("language"), "text"), featurizer
        ).toArrow()
        counts.ravel()[sparse_counts["cell"].to_numpy()] += sparse_counts[
            "count"
        ].to_numpy()
    counts /= counts.sum(axis=1, keepdims=True)
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        featurizer,
        tuple(doc_counts),
        np.log(priors / priors.sum()),
        np.log(counts, out=counts),
    )


def _make_predict_udf(documents: DataFrame, model: LanguageModel):
    featurizer = model.grams
    labels = (*model.languages, UNDETERMINED)
    log_priors = model.log_priors
    broadcast_matrix = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        if len(log_priors):
            buckets, offsets = featurizer.of(texts)
            log_likelihoods = [
                sum_segments(row.take(buckets).sum(axis=0), offsets, float)
                for row in broadcast_matrix.value
            ]
            log_joint = np.column_stack(log_likelihoods) + log_priors
            has_ngrams = np.diff(offsets) > 0
            label_ids[has_ngrams] = log_joint.argmax(axis=1)[has_ngrams]
            scores[has_ngrams] = (
                1
                / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)[
                    has_ngrams
                ]
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(label_ids), scores], ["lang_pred", "score"]
        )

    return arrow_udf(
        lambda texts: map_slices(predict, texts, _SLICE_BYTES), _PREDICTION_SCHEMA
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Rows are scored independently, without a shuffle. Existing columns with
    these two names are overwritten, and all others are preserved.
    """
    return with_struct_fields(
        documents, _make_predict_udf(documents, model)(text_or_empty(text))
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the unchanged rows predicted as one of ``languages`` (default: all known) with at least ``min_score``."""
    temp_col = make_unique_column_name(documents, "prediction")
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    predictions = documents.withColumn(
        temp_col, _make_predict_udf(documents, model)(text_or_empty(text))
    )
    return predictions.filter(
        col(temp_col).lang_pred.isin(allowed_languages)
        & (col(temp_col).score >= min_score)
    ).drop(temp_col)
