"""Filter URLs by the likelihood ratio of two character-level language models.

URLs that match a rule take its verdict and serve as training examples. One variable-order Markov model with
Witten-Bell smoothing is trained on allowed URLs and another on blocked URLs. Unmatched URLs are scored by their
per-character log-likelihood ratio, which is converted to a probability by Platt scaling fitted on held-out hosts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    exp,
    floor,
    lit,
    log2,
    pmod,
    regexp_extract,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from tickloom.llm.batches import (
    sizes_to_offsets,
    sum_segments,
    spans,
    get_text_slices,
    to_utf8_bytes,
)
from tickloom.llm.columns import (
    text_or_empty,
    make_unique_column_name,
    with_struct_fields,
)
from tickloom.llm.packed import find_run_starts
from tickloom.sources.scratch import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Two bytes that never occur in UTF-8 mark the start and end of a URL.
_START, _END = 0xFF, 0xFE
_MAX_CONTEXT_LENGTH = 6
_SLICE_BYTES = 1 << 18
_NUM_FOLDS = 2
_RATIO_DIGITS = 2
_NEWTON_STEPS = 50


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (both null if no rule matches).

    The host follows the first ``://`` and is lowercased (ASCII only). A URL that is null or has no ``://`` has an empty
    host and path. Ties in rule length go to the first rule. Existing columns with the same names are overwritten.
    """
    host = translate(
        regexp_extract(text_or_empty(url), _URL_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(text_or_empty(url), _URL_PATTERN, 2)}
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))

    def select_longest_match(get_value) -> Column:
        def matches(rule: UrlRule) -> Column:
            return concat(lit("."), "host").endswith(f".{rule.host}") & col(
                "path"
            ).startswith(rule.path)

        return coalesce(
            *(when(matches(rule), get_value(rule)) for rule in sorted_rules),
            lit(None).cast("string"),
        )

    return parsed.withColumns(
        {
            "rule": select_longest_match(lambda rule: rule.host + rule.path),
            "verdict": select_longest_match(lambda rule: rule.verdict),
        }
    )


def _normalized_url() -> Column:
    """Build the model input from host and path. All digits map to 0, since they are mostly page numbers."""
    return translate(
        concat(text_or_empty("host"), text_or_empty("path")), "123456789", "0" * 9
    )


def _encode_ngrams(urls: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return integer-encoded byte n-grams for each context length from 0 to ``order``, and the per-URL offsets.

    An n-gram is encoded as a 1 followed by its bytes, so dropping the last byte gives the encoding of its context.
    """
    data, offsets = to_utf8_bytes(urls)
    lengths = np.diff(offsets)
    starts = offsets[:-1] + (order + 1) * np.arange(len(lengths)) + order
    padded = np.full(len(data) + (order + 1) * len(lengths), _START)
    padded[spans(starts, lengths)], padded[starts + lengths] = data, _END
    positions = spans(starts, lengths + 1)
    window = 0
    ngrams = []
    for lag in range(order + 1):
        window = window | padded[positions - lag] << 8 * lag
        ngrams.append(window | 1 << 8 * (lag + 1))
    return ngrams, sizes_to_offsets(lengths + 1)


class MarkovModel:
    """Estimates each byte's probability given its longest known context, interpolated with shorter contexts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        sentinel = np.iinfo(np.int64).max
        self.grams = np.append(ngrams[counts > 0], sentinel)
        self.counts = np.append(counts[counts > 0], 1)
        starts = find_run_starts(self.grams >> 8)
        self.contexts, self.totals = self.grams[starts] >> 8, np.add.reduceat(
            self.counts, starts
        )
        self.followers = np.diff(starts, append=len(self.grams))

    def log_probabilities(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        probabilities = np.full(len(ngrams[0]), 1 / 256)
        for ngram in ngrams:
            context_idx = np.searchsorted(self.contexts, ngram >> 8)
            ngram_idx = np.searchsorted(self.grams, ngram)
            count = self.counts[ngram_idx] * (self.grams[ngram_idx] == ngram)
            num_successors = self.followers[context_idx]
            interpolated = (count + num_successors * probabilities) / (
                self.totals[context_idx] + num_successors
            )
            probabilities = np.where(
                self.contexts[context_idx] == ngram >> 8, interpolated, probabilities
            )
        return np.log(probabilities)


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier.

    ``counts`` holds the sorted n-grams and their counts by class and fold. ``slope`` and ``intercept`` are the Platt
    scaling parameters.
    """

    order: int
    counts: Broadcast
    slope: float = 0.0
    intercept: float = 0.0

    def log_ratio(self, url: Column, held_out_fold: int | None = None) -> Column:
        """Return a URL's per-character log-likelihood ratio under the blocked versus the allowed model."""
        order = self.order
        counts_broadcast = self.counts
        fold_mask = np.arange(_NUM_FOLDS) != held_out_fold

        @arrow_udf("double")
        def log_ratio_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known_ngrams, counts = counts_broadcast.value
            allow_model, block_model = (
                MarkovModel(known_ngrams, fold_counts[fold_mask].sum(axis=0))
                for fold_counts in counts
            )

            def score_urls(urls: pa.Array) -> np.ndarray:
                ngrams, offsets = _encode_ngrams(urls, order)
                log_ratios = block_model.log_probabilities(
                    ngrams
                ) - allow_model.log_probabilities(ngrams)
                return sum_segments(log_ratios, offsets, float) / np.diff(offsets)

            for batch in batches:
                yield pa.array(
                    np.concatenate(
                        [
                            score_urls(batch[rows])
                            for rows in get_text_slices(batch, _SLICE_BYTES)
                        ]
                    )
                )

        return log_ratio_udf(url)


def _count_ngrams(
    examples: DataFrame, order: int, min_context: int, max_grams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count n-grams across all examples and prune rare contexts, which is what makes the model variable-order."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in range(2 * _NUM_FOLDS):
                urls = batch["address"].filter(batch["table"].to_numpy() == table)
                for rows in get_text_slices(urls):
                    ngrams, counts = np.unique(
                        _encode_ngrams(urls[rows], order)[0], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "table": np.full(len(ngrams), table),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    partial_counts = examples.select("table", "address").mapInArrow(
        count_partition, "table bigint, gram bigint, count bigint"
    )
    tables = [str(table) for table in range(2 * _NUM_FOLDS)]
    sums = (
        F.sum(when(col("table") == int(table), col("count")).otherwise(0)).alias(table)
        for table in tables
    )
    support = F.sum(sum(map(col, tables))).over(
        Window.partitionBy(shiftright("gram", 8))
    )
    counts = (
        partial_counts.groupBy("gram")
        .agg(*sums)
        .withColumn("support", support)
        .filter(col("support") >= min_context)
    )
    counts = materialize(
        counts.withColumn("band", floor(4 * log2("support"))), "url-grams"
    )
    bands = sorted(counts.groupBy("band").count().collect(), reverse=True)
    retained_bands = [
        band
        for (band, _), total in zip(bands, np.cumsum([size for _, size in bands]))
        if total <= max_grams
    ]
    retained = (
        counts.filter(col("band").isin(retained_bands))
        .select("gram", *tables)
        .toArrow()
        .sort_by("gram")
    )
    return retained["gram"].to_numpy(), np.array(
        [retained[table].to_numpy() for table in tables]
    ).reshape(2, _NUM_FOLDS, len(retained))


def fit_platt_scaling(
    ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt slope and intercept to a ratio histogram. Soft targets keep them finite for separable classes."""
    class_counts = np.bincount(labels, counts, minlength=2)
    if not class_counts.all():
        return 0.0, 0.0
    targets = np.where(
        labels, (class_counts[1] + 1) / (class_counts[1] + 2), 1 / (class_counts[0] + 2)
    )
    features, params = np.column_stack([ratios, np.ones(len(ratios))]), np.zeros(2)

    def loss(params: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ params) - targets * (features @ params)
        )

    for _ in range(_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -features @ params))
        hessian = (
            features.T * (counts * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.lstsq(
            hessian, features.T @ (counts * (probabilities - targets))
        )[0]
        params = min(
            (params - step * step_size for step_size in (0, 1, 1 / 4, 1 / 16, 1 / 64)),
            key=loss,
        )
    return float(params[0]), float(params[1])


def fit_url_model(
    labeled_urls: DataFrame,
    order: int = 5,
    *,
    min_context: int = 3,
    max_grams: int = 1 << 21,
) -> UrlModel:
    """Train on the ``host``, ``path`` and ``verdict`` columns from :func:`apply_rules`, ignoring null verdicts.

    Duplicate URLs count once. A context of up to ``order`` bytes is kept if it occurs at least ``min_context`` times.
    Beyond ``max_grams`` n-grams, the rarest contexts are pruned and back off to shorter ones, which bounds the
    broadcast size (40 bytes per n-gram). Without examples of both verdicts, every URL gets probability 0.5.
    """
    if not 0 <= order <= _MAX_CONTEXT_LENGTH:
        raise ValueError(f"The order must be from 0 to {_MAX_CONTEXT_LENGTH}")
    label = (col("verdict") == "block").cast("int")
    fold = pmod(xxhash64("host"), lit(_NUM_FOLDS))
    examples = (
        labeled_urls.filter(col("verdict").isNotNull())
        .select("host", "path", "verdict")
        .distinct()
    )
    examples = examples.select(
        _normalized_url().alias("address"), label.alias("rejected"), fold.alias("fold")
    )
    examples = materialize(
        examples.withColumn("table", col("rejected") * _NUM_FOLDS + col("fold")),
        "url-examples",
    )
    counts = labeled_urls.sparkSession.sparkContext.broadcast(
        _count_ngrams(examples, order, min_context, max_grams)
    )

    def score_held_out_fold(fold: int) -> pa.Table:
        ratio = F.round(
            UrlModel(order, counts).log_ratio(col("address"), fold), _RATIO_DIGITS
        ).alias("ratio")
        ratios = examples.filter(col("fold") == fold).select(ratio, "rejected")
        return ratios.groupBy("ratio", "rejected").count().toArrow()

    histogram = pa.concat_tables(map(score_held_out_fold, range(_NUM_FOLDS)))
    histogram = histogram.sort_by(
        [(name, "ascending") for name in histogram.column_names]
    )
    return UrlModel(
        order,
        counts,
        *fit_platt_scaling(*(column.to_numpy() for column in histogram.columns)),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    threshold: float = 0.9,
    url: str = "url",
) -> DataFrame:
    """Add the :func:`apply_rules` columns and ``block_probability``, and assign every row a ``verdict``.

    A URL that matches no rule is blocked if its probability exceeds ``threshold`` or it has no host. Rows are scored
    independently, with no truncation or shuffle. Existing columns with the same names are overwritten.
    """
    temp_col = make_unique_column_name(pages, "probability")
    probability = 1 / (
        1 + exp(-(model.slope * model.log_ratio(_normalized_url()) + model.intercept))
    )
    is_blocked = (col(temp_col) > threshold) | (col("host") == "")
    verdict = coalesce("verdict", when(is_blocked, "block").otherwise("allow"))
    scored = apply_rules(pages, rules, url).withColumn(temp_col, probability)
    return with_struct_fields(
        scored,
        struct(verdict.alias("verdict"), col(temp_col).alias("block_probability")),
    ).drop(temp_col)
