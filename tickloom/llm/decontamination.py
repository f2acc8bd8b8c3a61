"""Detect and remove benchmark contamination by streaming documents through suffix automata of the test items.

Text is ASCII-lowercased and split into words on non-alphanumeric ASCII characters. A window is an n-gram of ``window``
words from an item, or the whole item if it is shorter. A document word is a hit if a matching window covers it.

Executors build one automaton per benchmark shard. Each shuffle-free pass over the documents applies as many automata
as fit within the broadcast size limit. Larger benchmarks require additional passes and produce the same result.
"""

import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tickloom.llm.batches import (
    chunk_by_size,
    offsets_to_segment_ids,
    split_words,
    get_text_slices,
)
from tickloom.llm.columns import (
    text_or_empty,
    make_unique_column_name,
    with_struct_fields,
)
from tickloom.llm.suffix_automaton import Automaton, build_automaton
from tickloom.sources.scratch import materialize

WINDOW = 13
MAX_COVERAGE_PERCENT = 5
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
# ``spans`` alternates the start and exclusive end word offsets of matches. ``rest`` is the text with them removed.
_MATCHES_SCHEMA = "struct<n_words: bigint, n_hit: bigint, spans: array<bigint>, item_ids: array<string>, rest: string>"


@dataclass(frozen=True)
class BenchmarkIndex:
    """A DataFrame of automata keyed by ``shard``, and the shard ids to apply in each pass over the documents."""

    automata: DataFrame
    passes: tuple[list[int], ...]


def index_benchmark(
    benchmark: DataFrame,
    window: int = WINDOW,
    *,
    shard_bytes: int = 1 << 20,
    broadcast_bytes: int = 128 << 20,
    item_id: str = "item_id",
    text: str = "text",
) -> BenchmarkIndex:
    """Build automata over about ``shard_bytes`` of text each, grouped into passes of at most ``broadcast_bytes``.

    Items without words never match, and rows are deduplicated. Items with a null id produce hits but are omitted from
    ``item_ids``. An empty benchmark produces no matches.
    """

    def build_shard(items: pa.Table) -> pa.Table:
        automaton = build_automaton(
            split_words(items["text"].combine_chunks(), _SEPARATORS), window
        )
        payload = pickle.dumps((tuple(automaton), items["item_id"].to_pylist()))
        return pa.table(
            {"shard": items["shard"][:1], "size": [len(payload)], "content": [payload]}
        )

    items_df = benchmark.select(
        col(item_id).cast("string").alias("item_id"), text_or_empty(text).alias("text")
    )
    num_shards = (
        1 + (items_df.agg(F.sum(octet_length("text"))).first()[0] or 0) // shard_bytes
    )
    sharded_df = items_df.distinct().withColumn(
        "shard", pmod(xxhash64("item_id", "text"), lit(num_shards))
    )
    automata_df = sharded_df.groupBy("shard").applyInArrow(
        build_shard, "shard bigint, size bigint, content binary"
    )
    automata_df = materialize(automata_df, "benchmark-automata")
    shard_sizes = dict(sorted(automata_df.select("shard", "size").collect()))
    if max(shard_sizes.values(), default=0) > broadcast_bytes:
        raise ValueError(
            "An automaton exceeds broadcast_bytes: lower shard_bytes, or raise the bound"
        )
    passes = tuple(
        list(shard_sizes)[chunk]
        for chunk in chunk_by_size(
            np.array(list(shard_sizes.values())), broadcast_bytes
        )
    )
    return BenchmarkIndex(automata_df, passes or ([],))


def _merge_spans(spans: list[tuple[int, int]]) -> list[int]:
    merged: list[int] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += (start, end)
    return merged


def _remove_spans(text: str, spans: list[int]) -> str:
    """Remove each word span from the text, including its trailing separators."""
    starts = [word.start() for word in _WORD.finditer(text)] + [len(text)]
    bounds = [0, *(starts[word_idx] for word_idx in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _accumulate_matches(
    texts: pa.Array,
    prev_matches: pa.StructArray,
    shards: list[tuple[Automaton, list]],
    cut: bool,
) -> pa.Array:
    """Match the texts against ``shards`` and merge the results with matches from previous passes."""
    words = split_words(texts, _SEPARATORS)
    word_to_row = memoryview(offsets_to_segment_ids(words.offsets))
    row_offsets = words.offsets.tolist()
    new_spans = defaultdict(list)
    new_item_ids = defaultdict(set)
    for automaton, item_ids in shards:
        matched_windows = set()
        for start, end, window in automaton.occurrences(words):
            row = word_to_row[start]
            new_spans[row].append((start - row_offsets[row], end - row_offsets[row]))
            matched_windows.add((row, window))
        for row, window in matched_windows:
            new_item_ids[row].update(
                item_ids[item_idx] for item_idx in automaton.items_of(window)
            )

    spans = prev_matches.field("spans").to_pylist()
    matched_ids = prev_matches.field("item_ids").to_pylist()
    for row, row_spans in new_spans.items():
        spans[row] = _merge_spans([*row_spans, *zip(spans[row][::2], spans[row][1::2])])
        matched_ids[row] = sorted({*matched_ids[row], *new_item_ids[row]} - {None})
    cleaned_texts = [
        _remove_spans(texts[row].as_py(), bounds) if cut and bounds else None
        for row, bounds in enumerate(spans)
    ]
    fields = {
        "n_words": pa.array(np.diff(words.offsets)),
        "n_hit": pa.array(
            [sum(bounds[1::2]) - sum(bounds[::2]) for bounds in spans], pa.int64()
        ),
        "spans": pa.array(spans, pa.list_(pa.int64())),
        "item_ids": pa.array(matched_ids, pa.list_(pa.string())),
        "rest": pa.array(cleaned_texts, pa.string()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _make_scan_udf(index: BenchmarkIndex, shard_ids: list[int], cut: bool):
    shard_rows = (
        index.automata.filter(col("shard").isin(shard_ids)).select("content").collect()
    )
    broadcast_shards = index.automata.sparkSession.sparkContext.broadcast(
        [bytes(row.content) for row in shard_rows]
    )

    @arrow_udf(_MATCHES_SCHEMA)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automata = [
            (Automaton(*fields), item_ids)
            for fields, item_ids in map(pickle.loads, broadcast_shards.value)
        ]
        for texts, prev_matches in batches:
            chunks = [
                _accumulate_matches(
                    texts[row_slice], prev_matches[row_slice], automata, cut
                )
                for row_slice in get_text_slices(texts)
            ]
            yield pa.concat_arrays(chunks)

    # Prevent the optimizer from evaluating the UDF twice when its output is used in a filter.
    return scan.asNondeterministic()


def _scan(
    documents: DataFrame, index: BenchmarkIndex, text: str, matches_col: str, cut: bool
) -> DataFrame:
    empty_matches = struct(array(), array()).cast(
        "struct<spans: array<bigint>, item_ids: array<string>>"
    )
    df = documents.withColumn(matches_col, empty_matches)
    for pass_number, shard_ids in enumerate(index.passes, 1):
        is_last_pass = pass_number == len(index.passes)
        df = df.withColumn(
            matches_col,
            _make_scan_udf(index, shard_ids, cut and is_last_pass)(
                text_or_empty(text), col(matches_col)
            ),
        )
        if not is_last_pass:
            df = materialize(df, "benchmark-findings")
    return df


def _is_contaminated(matches: Column, max_coverage_percent: float) -> Column:
    return (matches.n_hit > 0) & (
        100 * matches.n_hit >= max_coverage_percent * matches.n_words
    )


def find_contamination(
    documents: DataFrame,
    index: BenchmarkIndex,
    max_coverage_percent: float = MAX_COVERAGE_PERCENT,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, matched ``spans`` (word offsets), sorted matching ``item_ids`` and ``contaminated``.

    A document is contaminated if hits cover at least ``max_coverage_percent`` of its words. Null or empty texts have no
    words and are never contaminated; long texts are not truncated. Rows are evaluated independently, regardless of id.
    Existing columns with the same names are overwritten, and all others are preserved.
    """
    matches_col = make_unique_column_name(documents, "found")
    matches = col(matches_col)
    starts = F.filter(matches.spans, lambda _, i: i % 2 == 0)
    ends = F.filter(matches.spans, lambda _, i: i % 2 == 1)
    result = struct(
        matches.n_words.alias("n_words"),
        matches.n_hit.alias("n_hit"),
        arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
        matches.item_ids.alias("item_ids"),
        _is_contaminated(matches, max_coverage_percent).alias("contaminated"),
    )
    return with_struct_fields(
        _scan(documents, index, text, matches_col, cut=False), result
    ).drop(matches_col)


def decontaminate(
    documents: DataFrame,
    index: BenchmarkIndex,
    max_coverage_percent: float = MAX_COVERAGE_PERCENT,
    text: str = "text",
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the remaining ones.

    Rows without matches, including those with null text, are returned unchanged. All other columns are preserved.
    """
    matches_col = make_unique_column_name(documents, "found")
    uncontaminated_df = _scan(documents, index, text, matches_col, cut=True).filter(
        ~_is_contaminated(col(matches_col), max_coverage_percent)
    )
    return uncontaminated_df.withColumn(
        text, coalesce(col(matches_col).rest, text)
    ).drop(matches_col)
