"""Row-level helpers that avoid recomputation and data skew."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from tickloom.functions import json_text

COPIES_PER_CHUNK = 100_000
_TASKS_PER_SPLIT = 8


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, for expressions that are too expensive to evaluate twice.

    The optimizer inlines a projected expression into every filter on it. A generator acts as an optimization
    barrier, so the columns are passed through one that yields exactly one row.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def shared(rows: DataFrame) -> DataFrame:
    """Add an optimization barrier so that several branches of a plan can reuse one computation of ``rows``.

    Spark reuses a shuffle exchange only if the plans below it are identical. The barrier blocks per-branch
    predicate pushdown and column pruning, which would make them differ.
    """
    return rows.select(inline(array(struct("*"))))


def with_parsed_json(
    rows: DataFrame, output_col: str, text: Column, verbatim_keys: Iterable[str] = ()
) -> DataFrame:
    """Parse ``text`` once into the variant column ``output_col``, which is null unless the text is one JSON value."""
    json_text.allow_duplicate_keys(rows.sparkSession)
    parsed = with_columns_once(
        rows, **{output_col: json_text.parse_document(text, verbatim_keys)}
    )
    return parsed.withColumn(output_col, json_text.extract_document(col(output_col)))


def task_count(rows: DataFrame) -> int:
    """Return the task count for a scan: one per input split, or more if cores would be idle."""
    num_splits = rows.rdd.getNumPartitions()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_splits, min(num_cores, num_splits * _TASKS_PER_SPLIT))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few splits to use idle cores for expensive parsing. Does not preserve row order."""
    num_partitions = task_count(rows)
    return (
        rows.repartition(num_partitions)
        if num_partitions > rows.rdd.getNumPartitions()
        else rows
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the table if it is below the size threshold. Otherwise adaptive execution splits a hot key,
    but only if neither the table nor the next step reuses the join's shuffle, so barriers hide the join keys from both.
    Use the ``merge`` hint on a table that grows with the trades: its estimated size can be far too low.
    """
    joined = rows.join(shared(table), list(keys), how)
    return with_columns_once(joined, **{key: col(key) for key in keys})


def join_summaries(
    rows: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Shuffle hash join each bounded group to its summary row, so a window on the same keys can reuse the shuffle."""
    return rows.join(summaries.hint("shuffle_hash"), list(keys))


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``.

    Large counts are split into chunks that are repartitioned first, so no single task writes all the copies.
    """

    def explode_chunks(chunks: DataFrame) -> DataFrame:
        chunk_end = least(col("_copy") + (COPIES_PER_CHUNK - 1), col(count_col))
        return chunks.withColumn("_copy", explode(sequence("_copy", chunk_end))).drop(
            "_copy", count_col
        )

    chunk_start = explode(
        sequence(lit(1).cast("bigint"), col(count_col), lit(COPIES_PER_CHUNK))
    )
    chunks = rows.filter(col(count_col) > 0).withColumn("_copy", chunk_start)
    is_large = col(count_col) > COPIES_PER_CHUNK
    # An explicit partition count stops adaptive execution from coalescing the chunks, which look small in bytes.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return explode_chunks(chunks.filter(~is_large)).unionByName(
        explode_chunks(
            chunks.filter(is_large).repartition(num_partitions, *chunks.columns)
        )
    )
