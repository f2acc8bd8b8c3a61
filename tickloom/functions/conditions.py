"""Predicates built from literals, which can be pushed down to a Parquet scan to skip files and row groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def any_of(predicates: Sequence[Column]) -> Column:
    """Combine predicates with OR, using a balanced tree to limit expression depth."""
    if len(predicates) < 2:
        return predicates[0] if predicates else lit(False)
    return any_of(predicates[::2]) | any_of(predicates[1::2])


def starting_offsets_filter(starting_offsets: Mapping[int, int]) -> Column:
    """Match messages at or after their partition's starting offset, and all messages in unlisted partitions."""
    partition = col("partition")
    predicates = [
        (partition == partition_id) & (col("offset") >= offset)
        for partition_id, offset in starting_offsets.items()
    ]
    return any_of(predicates) | ~any_of(
        [partition == partition_id for partition_id in starting_offsets]
    )
