"""Score texts with a Katz backoff language model (Katz, 1987) that is trained on the corpus and scales with it.

    P(w | h) = c*(h w) / c(h)            if h w was seen, where c* is the Good-Turing discounted count
    P(w | h) = a(h) P(w | h')            otherwise, where h' is h without its oldest word
    a(h)     = (1 - sum of P(w | h)) / (1 - sum of P(w | h')), both over the words w seen after h

Counts and weights are stored in two tables, partitioned into shards of bounded size. No n-gram is pruned. Each n-gram
is co-located with all of its suffixes, so scoring a token takes two stages at any order. The first finds the longest
seen n-gram in the token's shard. Only if that is shorter than the full n-gram does the second look up the backoff
weights in the context's shard. The denominator c(h) needs no extra lookup: h is an n-gram that ends at the previous
token, so it is included in that token's cost.

Counts, probability masses and logarithms are summed as fixed-point integers, so scores do not depend on partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log2,
    posexplode,
)

from tickloom.llm.batches import sizes_to_offsets, get_text_slices
from tickloom.llm.columns import text_or_empty
from tickloom.llm.ngrams import END, SuffixTrie, Vocabulary, encode_words, hash_to_range
from tickloom.llm.packed import pack, sum_runs, sum_by_key, unpack
from tickloom.llm.shards import (
    PIECE_SCHEMA,
    ShardBlocks,
    ShardFunction,
    ShardPartitioner,
    group_by_kind,
    to_record_batch,
    coalesce_blocks,
    sum_chunks,
)
from tickloom.sources.scratch import materialize, working_space

# Largest count that Good-Turing discounting applies to.
_MAX_DISCOUNTED_COUNT = 5
# Minimum discount per count, so that every context reserves some probability mass for unseen words.
_MIN_DISCOUNT = 1 / 32
_BASE_SMOOTHING = 0.1
_COUNT_SCALE = 1 << 16
_LOG_SCALE = 1 << 32
_BLOCK_BYTES = 4 << 20
_NGRAMS_PER_FLUSH = 1 << 19
_PARTS_PER_SHARD = 8
_MAX_SHARDS = 1 << 22
# Fractions of the texts sampled for planning. They only affect how tokens are partitioned, never the results.
_RANKING_SAMPLE_FRACTION = 0.125
_LOAD_SAMPLE = 0.02
_NULL_ID = np.iinfo(np.int64).min
# Block kinds. Context tables use the context length as their kind, so tables always sort before their requests.
_COUNTS = 0
_TOKENS = 101
_BACKOFFS = 102
_SUMS = 103


def compute_good_turing_counts(frequencies: Sequence[int]) -> np.ndarray:
    """Return the discounted counts for 0 to k, given how many n-grams occur 0 to k + 1 times.

    A count whose estimate is not between 0 and itself, as happens on tiny or repetitive corpora, is not discounted.
    """
    frequencies = np.array(frequencies, float)
    counts = np.arange(len(frequencies) - 1)
    with np.errstate(all="ignore"):
        estimates = (counts + 1) * frequencies[1:] / frequencies[:-1]
        cutoff_ratio = len(counts) * frequencies[-1] / frequencies[1]
        discounted = (estimates - counts * cutoff_ratio) / (1 - cutoff_ratio)
    return np.where(
        (cutoff_ratio < 1) & (discounted > 0) & (discounted < counts),
        discounted,
        counts,
    )


def _count_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.bincount(
        np.minimum(counts, _MAX_DISCOUNTED_COUNT + 2),
        minlength=_MAX_DISCOUNTED_COUNT + 3,
    )


def _fixed_point_log10(values: np.ndarray | float) -> np.ndarray:
    return np.rint(np.log10(values) * _LOG_SCALE).astype(np.int64)


class SmoothingStats(NamedTuple):
    """Corpus statistics. ``frequencies[n - 1][c]`` counts the n-grams seen c times (c or more in the last bin)."""

    tokens: int
    frequencies: np.ndarray

    @property
    def words(self) -> int:
        return int(self.frequencies[0][1:].sum())

    @property
    def order(self) -> int:
        return len(self.frequencies)

    def kept(self, level: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts of n-grams of ``level + 1`` words, scaled by ``_COUNT_SCALE``."""
        low_counts = np.arange(_MAX_DISCOUNTED_COUNT + 1)
        discounts = np.append(
            low_counts - compute_good_turing_counts(self.frequencies[level][:-1]), 0
        ).clip(_MIN_DISCOUNT)
        return counts * _COUNT_SCALE - (discounts * _COUNT_SCALE).astype(np.int64).take(
            counts, mode="clip"
        )

    @property
    def unseen_mass(self) -> float:
        """The total probability mass that unigram discounting reserves for unseen words."""
        counts = np.arange(1, len(self.frequencies[0]))
        total_discount = self.frequencies[0][1:] @ (
            counts - self.kept(0, counts) / _COUNT_SCALE
        )
        return total_discount / self.tokens if self.tokens else 1.0

    @property
    def unseen_word(self) -> float:
        """The probability of one unseen word, capped at that of a word seen once so that gibberish scores low."""
        return (
            min(
                self.unseen_mass, self.kept(0, np.array(1)) / _COUNT_SCALE / self.tokens
            )
            if self.tokens
            else 1.0
        )


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model. ``counts`` is the materialized table of n-gram counts per shard."""

    smoothing: SmoothingStats
    vocabulary: Broadcast
    shards: ShardPartitioner
    shard_tokens: int
    counts: DataFrame
    saved_weights: DataFrame | None = None

    @cached_property
    def weights(self) -> DataFrame:
        """The materialized table of all contexts, with their counts and backoff weights.

        It is written lazily, so that it does not use disk space during the largest scoring shuffle.
        """
        if self.saved_weights is not None:
            return self.saved_weights
        return _compute_backoff_weights(
            self.counts, self.vocabulary, self.shards, self.smoothing
        )


class _CountShard:
    """One shard of the count table, with counts per trie level. Each level ends with a sentinel 0 for node -1."""

    def __init__(self, table: np.ndarray, vocabulary: Vocabulary) -> None:
        self.ngrams = table[:-1]
        self.trie = SuffixTrie(table[:-1])
        counts = [sum_runs(table[-1], starts) for starts in self.trie.starts]
        counts[0] = vocabulary.count_of(table[0][self.trie.starts[0]], counts[0])
        self.counts = [np.append(level, 0) for level in counts]


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in get_text_slices(batch["text"], _BLOCK_BYTES):
                word_ids, hashes, _ = encode_words(batch["text"][rows])
                counts = np.append(np.bincount(word_ids), rows.stop - rows.start)
                yield pa.record_batch({"word": np.append(hashes, END), "count": counts})

    counts = (
        texts.mapInArrow(count_partition, "word bigint, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    return materialize(counts, "word-counts")


def _plan_vocabulary(
    texts: DataFrame, common_words: int, shard_tokens: int
) -> Vocabulary:
    """Choose the number of shards and at most ``common_words`` words to encode by frequency rank."""
    with working_space():
        words = _count_words(texts.sample(_RANKING_SAMPLE_FRACTION, seed=0)).withColumn(
            "band", floor(log2("count"))
        )
        bands = sorted(
            words.groupBy("band").agg(count("*"), F.sum("count")).collect(),
            reverse=True,
        )
        top_bands = [
            row.band
            for row, size in zip(bands, np.cumsum([row[1] for row in bands]))
            if size <= common_words
        ]
        top_words = (
            words.filter(col("band").isin(top_bands))
            .select("word", col("count") / _RANKING_SAMPLE_FRACTION)
            .toArrow()
        )
    num_shards = min(
        1 + int(sum(row[2] for row in bands) / _RANKING_SAMPLE_FRACTION / shard_tokens),
        _MAX_SHARDS,
    )
    return Vocabulary.ranked(
        *(column.to_numpy() for column in top_words),
        num_shards,
        1 + shard_tokens // _PARTS_PER_SHARD,
    )


def _count_ngrams(
    texts: DataFrame, vocabulary: Broadcast, partitioner: ShardPartitioner, order: int
) -> DataFrame:
    """Build the count table, with each shard's token total, ``common`` word counts and count histograms of the rest."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary(*vocabulary.value)
        for batch in batches:
            for rows in get_text_slices(batch["text"], _BLOCK_BYTES):
                ngrams, _ = vocab.ngrams(batch["text"][rows], order)
                yield partitioner.send(
                    vocab.shard_of(*ngrams[:2]),
                    _COUNTS,
                    ngrams,
                    [np.ones(len(ngrams[0]), np.int8)],
                )

    def merge_counts(shard: int, blocks: ShardBlocks) -> Iterator[pa.RecordBatch]:
        for _, chunks in group_by_kind(blocks):
            table = sum_chunks(chunks, order)
            vocab = Vocabulary(*vocabulary.value)
            count_shard = _CountShard(table, vocab)
            codes, (counts, *higher_order) = table[0][count_shard.trie.starts[0]], (
                level[:-1] for level in count_shard.counts
            )
            is_common = codes < len(vocab.counts)
            entries = pa.StructArray.from_arrays(
                [codes[is_common], counts[is_common]], ["code", "count"]
            )
            yield (
                to_record_batch([shard], _COUNTS, [pack(table)])
                .append_column("tokens", [counts.sum()])
                .append_column(
                    "common", pa.ListArray.from_arrays([0, len(entries)], entries)
                )
                .append_column(
                    "frequencies",
                    [
                        np.ravel(
                            [
                                *map(
                                    _count_frequencies,
                                    (counts[~is_common], *higher_order),
                                )
                            ]
                        )
                    ],
                )
            )

    stats_schema = "tokens bigint, common array<struct<code: bigint, count: bigint>>, frequencies array<bigint>"
    partial_counts = partitioner.deliver(
        texts.mapInArrow(count_partition, PIECE_SCHEMA)
    )
    return materialize(
        partitioner.map(
            partial_counts, merge_counts, f"{PIECE_SCHEMA}, {stats_schema}"
        ),
        "ngram-counts",
    )


def _compute_backoff_weights(
    counts: DataFrame,
    vocabulary: Broadcast,
    partitioner: ShardPartitioner,
    smoothing: SmoothingStats,
) -> DataFrame:
    """Build the weight table by summing n-gram counts, discounted counts and discounted suffix counts per context."""

    def emit_shard_stats(
        table: _CountShard, vocab: Vocabulary
    ) -> Iterator[pa.RecordBatch]:
        for length in range(1, smoothing.order):
            nodes = (
                table.trie.starts[length],
                table.trie.parents[length],
                table.counts[length][:-1],
            )
            num_chunks = 1 + len(nodes[0]) // _NGRAMS_PER_FLUSH
            for starts, parents, ngram_counts in zip(
                *(np.array_split(column, num_chunks) for column in nodes)
            ):
                contexts = table.ngrams[1 : length + 1].take(starts, axis=1)
                suffix_counts = table.counts[length - 1][parents]
                stats = [
                    ngram_counts,
                    smoothing.kept(length, ngram_counts),
                    smoothing.kept(length - 1, suffix_counts),
                ]
                if length > 1:
                    yield partitioner.send(
                        vocab.shard_of(*contexts[:2]), length, contexts, stats
                    )
                else:
                    context, *sums = sum_by_key(contexts, stats)
                    rows, targets = vocab.all_shards_of(context)
                    yield partitioner.send(
                        targets,
                        length,
                        [context[rows]],
                        [column[rows] for column in sums],
                    )

    def emit_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary(*vocabulary.value)
        for payload in (payload for batch in batches for payload in batch["rows"]):
            yield from emit_shard_stats(
                _CountShard(unpack(payload.as_buffer()), vocab), vocab
            )

    def compute_weights(shard: int, blocks: ShardBlocks) -> Iterator[pa.RecordBatch]:
        prev_contexts = prev_totals = None
        for length, chunks in group_by_kind(blocks):
            *contexts, totals, discounted, suffix_discounted = sum_chunks(
                chunks, length
            )
            suffix_totals = (
                smoothing.tokens
                if length == 1
                else prev_totals[SuffixTrie(prev_contexts).find(contexts)[-1]]
            )
            weights = (
                (totals * _COUNT_SCALE - discounted)
                / totals
                / ((suffix_totals * _COUNT_SCALE - suffix_discounted) / suffix_totals)
            )
            yield to_record_batch(
                [shard],
                length,
                [pack([*contexts, totals, -_fixed_point_log10(weights)])],
            )
            prev_contexts, prev_totals = contexts, totals

    context_stats = partitioner.deliver(
        counts.select("rows").mapInArrow(emit_partition_stats, PIECE_SCHEMA)
    )
    return materialize(
        partitioner.map(context_stats, compute_weights), "backoff-weights"
    )


def fit_katz(
    documents: DataFrame,
    order: int = 3,
    *,
    shard_tokens: int = 1_500_000,
    common_words: int = 1 << 20,
    fan_out: int = 256,
    text: str = "text",
) -> KatzModel:
    """Fit a model on all n-grams of all texts. Tokens are the lowercased words (A-Z only) plus an end-of-text token.

    ``shard_tokens``, ``common_words`` (which bounds the only broadcast) and ``fan_out`` tune execution and do not
    affect scores. Null texts are treated as empty, and duplicate rows are counted each time. Empty input produces a
    model that assigns probability 1 to every text.
    """
    if not 2 <= order <= 10:
        raise ValueError("A backoff model has an order from 2 to 10")
    texts = documents.select(text_or_empty(text).alias("text"))
    sc = documents.sparkSession.sparkContext
    sampled_vocab = _plan_vocabulary(texts, common_words, shard_tokens)
    partitioner = ShardPartitioner(sampled_vocab.shards, fan_out)
    counts = _count_ngrams(
        texts, sc.broadcast(tuple(sampled_vocab)), partitioner, order
    )

    vocab = sampled_vocab._replace(counts=np.zeros_like(sampled_vocab.counts))
    codes, totals = (
        counts.select(inline("common")).groupBy("code").sum("count").toArrow()
    )
    vocab.counts[codes.to_numpy()] = totals.to_numpy()
    frequencies = np.outer(np.arange(order) == 0, _count_frequencies(vocab.counts))
    for index, num_ngrams in (
        counts.select(posexplode("frequencies")).groupBy("pos").sum("col").collect()
    ):
        frequencies.flat[index] += num_ngrams
    smoothing = SmoothingStats(counts.agg(F.sum("tokens")).first()[0] or 0, frequencies)
    return KatzModel(
        smoothing, sc.broadcast(tuple(vocab)), partitioner, shard_tokens, counts
    )


class _TaskPlan(NamedTuple):
    """Maps shards to scoring tasks. A hot shard's documents are split across tasks starting at ``firsts[shard]``."""

    firsts: np.ndarray
    shards: ShardPartitioner

    def ask(
        self,
        shard_ids: np.ndarray,
        kind: int,
        keys: Sequence[np.ndarray],
        occurrences: np.ndarray,
    ) -> pa.RecordBatch:
        """Route requests and their occurrence counts to tasks. The last key must be the document id."""
        first_tasks = self.firsts.take(shard_ids)
        task_ids = first_tasks + hash_to_range(
            keys[-1], self.firsts[1:].take(shard_ids) - first_tasks
        )
        return self.shards.send(task_ids, kind, keys, [occurrences])

    def report(self, ids: np.ndarray, *metrics: np.ndarray) -> pa.RecordBatch:
        """Route partial sums by document id: token count, unknown token count, negated base score and negated score."""
        return self.shards.send(
            hash_to_range(ids, self.shards.count), _SUMS, [ids], metrics
        )


def _plan_tasks(texts: DataFrame, model: KatzModel) -> _TaskPlan:
    """Allocate tasks to shards by their token counts in a sample. This only affects which task scores a token."""
    vocabulary = model.vocabulary
    num_shards = model.shards.count

    def count_shard_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary(*vocabulary.value)
        for batch in batches:
            for rows in get_text_slices(batch["text"], _BLOCK_BYTES):
                bigrams, _ = vocab.ngrams(batch["text"][rows], 2)
                yield pa.record_batch(
                    list(np.unique(vocab.shard_of(*bigrams), return_counts=True)),
                    ["shard", "tokens"],
                )

    sample = texts.sample(_LOAD_SAMPLE, seed=0)
    num_tasks = (
        F.round(F.sum("tokens") / _LOAD_SAMPLE / model.shard_tokens)
        .cast("bigint")
        .alias("tasks")
    )
    hot_shards = (
        sample.mapInArrow(count_shard_tokens, "shard bigint, tokens bigint")
        .groupBy("shard")
        .agg(num_tasks)
        .filter("tasks > 1")
    )
    hot_shards = hot_shards.toArrow()
    task_counts = np.ones(num_shards, np.int64)
    task_counts[hot_shards["shard"].to_numpy()] = hot_shards["tasks"].to_numpy()
    return _TaskPlan(
        sizes_to_offsets(task_counts),
        ShardPartitioner(int(task_counts.sum()), model.shards.fan_out),
    )


def _process_shard_requests(
    table: DataFrame, requests: DataFrame, plan: _TaskPlan, func: ShardFunction
) -> DataFrame:
    """Stream each task's shard of ``table``, followed by its requests, through ``func``."""

    def replicate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for task in range(*plan.firsts[row["shard"] : row["shard"] + 2]):
                yield to_record_batch([task], row["kind"], [row["rows"]])

    replicated = table.select("shard", "kind", "rows").mapInArrow(
        replicate_shards, PIECE_SCHEMA
    )
    return plan.shards.map(replicated.union(plan.shards.deliver(requests)), func)


def _match_tokens(texts: DataFrame, model: KatzModel, plan: _TaskPlan) -> DataFrame:
    """Stage 1: return partial sums per document and the tokens that need backoff."""
    vocabulary = model.vocabulary
    smoothing = model.smoothing
    order = model.smoothing.order

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary(*vocabulary.value)
        for batch in batches:
            for rows in get_text_slices(batch["text"], _BLOCK_BYTES):
                ngrams, offsets = vocab.ngrams(batch["text"][rows], order)
                ids = np.repeat(batch["doc_id"][rows].to_numpy(), np.diff(offsets))
                yield plan.ask(
                    vocab.shard_of(*ngrams[:2]),
                    _TOKENS,
                    [*ngrams, ids],
                    np.ones(len(ids), np.int8),
                )

    def look_up_ngrams(vocab: Vocabulary, blocks: ShardBlocks) -> ShardBlocks:
        table = _CountShard(np.zeros((order + 1, 0), np.int64), vocab)
        for kind, chunk in (
            (kind, chunk) for kind, chunks in group_by_kind(blocks) for chunk in chunks
        ):
            if kind == _COUNTS:
                table = _CountShard(chunk, vocab)
                continue
            *ngrams, ids, occurrences = chunk
            counts = [
                level[nodes]
                for level, nodes in zip(table.counts, table.trie.find(ngrams))
            ]
            counts[0] = vocab.count_of(ngrams[0], counts[0])
            backoff_rows = np.flatnonzero(counts[-1] == 0)
            match_lengths = sum(level[backoff_rows] > 0 for level in counts)
            discounted = smoothing.kept(order - 1, counts[-1]) / _COUNT_SCALE
            suffix_discounted = (
                smoothing.kept(level, counts[level][backoff_rows]) / _COUNT_SCALE
                for level in range(order - 1)
            )
            discounted[backoff_rows] = np.choose(
                match_lengths,
                [smoothing.unseen_word * max(smoothing.tokens, 1), *suffix_discounted],
            )
            # The end token carries the denominator of the text's first token, whose context occurs once per text.
            next_context_counts = np.where(
                ngrams[0] == END, vocab.counts[END], counts[-2]
            )
            cost = _fixed_point_log10(
                np.maximum(next_context_counts, 1)
            ) - _fixed_point_log10(discounted)
            base_prob = (counts[0] + _BASE_SMOOTHING) / (
                smoothing.tokens + _BASE_SMOOTHING * (smoothing.words + 1)
            )
            yield _SUMS, sum_by_key(
                [ids],
                [
                    occurrences,
                    occurrences * (counts[0] == 0),
                    occurrences * -_fixed_point_log10(base_prob),
                    occurrences * cost,
                ],
            )
            yield _BACKOFFS, [
                *(column[backoff_rows] for column in ngrams[1:]),
                match_lengths,
                ids[backoff_rows],
                occurrences[backoff_rows],
            ]

    def match_shard(_: int, blocks: ShardBlocks) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary(*vocabulary.value)
        for kind, rows in coalesce_blocks(look_up_ngrams(vocab, blocks)):
            if kind == _SUMS:
                yield plan.report(*rows)
            else:
                yield plan.ask(
                    vocab.shard_of(rows[0], rows[min(1, order - 2)]),
                    kind,
                    rows[:-1],
                    rows[-1],
                )

    return materialize(
        _process_shard_requests(
            model.counts,
            texts.mapInArrow(build_requests, PIECE_SCHEMA),
            plan,
            match_shard,
        ),
        "token-matches",
    )


def _apply_backoff(backoffs: DataFrame, model: KatzModel, plan: _TaskPlan) -> DataFrame:
    """Stage 2: back off from the full context to the matched one, and use its count as the denominator instead."""
    smoothing = model.smoothing

    def compute_corrections(_: int, blocks: ShardBlocks) -> Iterator[pa.RecordBatch]:
        tables = {}
        for kind, chunk in (
            (kind, chunk) for kind, chunks in group_by_kind(blocks) for chunk in chunks
        ):
            if kind != _BACKOFFS:
                tables[kind] = (
                    SuffixTrie(chunk[:-2]),
                    np.append(chunk[-2], 1),
                    np.append(chunk[-1], 0),
                )
                continue
            *contexts, match_lengths, ids, occurrences = chunk
            cost = (match_lengths <= 1) * _fixed_point_log10(max(smoothing.tokens, 1))
            for length, (trie, totals, weights) in tables.items():
                nodes = trie.find(contexts)[-1]
                denominator_sign = (match_lengths == length + 1).astype(np.int64) - (
                    length == smoothing.order - 1
                )
                cost += (match_lengths <= length) * weights[
                    nodes
                ] + denominator_sign * _fixed_point_log10(totals[nodes])
            yield plan.report(
                ids, *np.zeros((3, len(ids)), np.int8), occurrences * cost
            )

    return _process_shard_requests(model.weights, backoffs, plan, compute_corrections)


def score_texts(
    documents: DataFrame, model: KatzModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each integer ``doc_id``.

    ``score`` is the log10 probability of the full text, including its end token. ``base_score`` is the same under a
    unigram baseline with additive smoothing of 0.1. Null texts are treated as empty and have only the end token. Rows
    with the same id, including null, are treated as one document and their metrics are summed. Other columns are
    ignored, and empty input returns no rows.
    """

    def aggregate_scores(_: int, blocks: ShardBlocks) -> Iterator[pa.RecordBatch]:
        for _, chunks in group_by_kind(blocks):
            ids, num_tokens, num_unknown, base_cost, cost = sum_chunks(chunks, 1)
            ids = pa.array(ids, mask=ids == _NULL_ID)
            columns = [
                ids,
                num_tokens,
                num_tokens - num_unknown,
                -base_cost / _LOG_SCALE,
                -cost / _LOG_SCALE,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"]
            )

    ids = coalesce(col(doc_id).cast("bigint"), lit(_NULL_ID))
    texts = documents.select(ids.alias("doc_id"), text_or_empty(text).alias("text"))
    plan = _plan_tasks(texts, model)
    matches = _match_tokens(texts, model, plan)
    corrections = _apply_backoff(matches.filter(col("kind") == _BACKOFFS), model, plan)
    partial_sums = plan.shards.deliver(
        matches.filter(col("kind") == _SUMS).union(corrections)
    )
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    return plan.shards.map(partial_sums, aggregate_scores, schema)
