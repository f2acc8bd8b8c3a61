"""Compare partitioned computations with single-pass Python, using small buckets to exercise bucket boundaries."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.compare import assert_rows
from tickloom.operators import rows, sequences
from tickloom.operators.components import component_roots
from tickloom.operators.percentiles import exact_percentiles


def test_preceding_aggregates(spark):
    rng = random.Random(0)
    times = {key: sorted(rng.sample(range(-99, 99), 40)) for key in "ab"}
    series = {
        key: [(time, rng.choice([None, rng.randrange(999)])) for time in times[key]]
        for key in times
    }
    df = spark.createDataFrame(
        [(key, *row) for key in series for row in series[key]],
        "key string, at long, v long",
    )
    result_df = sequences.with_preceding_aggregates(
        df, ["key"], "at", 7, greatest={"best": col("v")}, totals={"number": lit(1)}
    )
    expected = [
        (
            key,
            *point,
            max(
                (value for _, value in points[:index] if value is not None),
                default=None,
            ),
            index,
        )
        for key, points in series.items()
        for index, point in enumerate(points)
    ]
    assert_rows(result_df, expected)


def test_asof_lookup_returns_latest_event_per_probe(spark):
    events_df = spark.createDataFrame(
        [("a", 1, 5), ("a", 1, 6), ("a", 50, 2), ("b", 0, 9)],
        "key string, at long, v long",
    )
    probes_df = spark.createDataFrame(
        [*(("a", time) for time in (0, 1, 49, 49, 50)), ("c", 9)], "key string, at long"
    )
    result_df = sequences.asof_lookup(probes_df, events_df, ["key"], "at", 10).select(
        "key", "at", "latest.v"
    )
    assert_rows(
        result_df,
        [("a", 0, None), ("a", 1, 6), ("a", 49, 6), ("a", 50, 2), ("c", 9, None)],
    )


@pytest.mark.parametrize("reach", [3, 12])
def test_trailing_windows_span_bucket_boundaries(spark, reach):
    result_df = sequences.with_trailing_window(
        spark.range(40).withColumn("key", lit("a")),
        ["key"],
        "id",
        5,
        reach,
        lambda window: {"total": F.sum("id").over(window.rowsBetween(-reach, 0))},
    )
    assert_rows(
        result_df,
        [
            ("a", index, sum(range(max(0, index - reach), index + 1)))
            for index in range(40)
        ],
    )


def test_exponential_smoothing_carries_state_across_blocks(spark):
    series = {
        "steady": (col("id") % 7, 0.999),
        "fading": (when(col("id") == 3, 1e6).otherwise(0), 0.9),
    }
    result_df = sequences.with_exponential_smoothing(
        spark.range(3000).withColumn("key", lit("a")), ["key"], "id", series
    )
    expected_steady = accumulate(
        (float(index % 7) for index in range(3000)),
        lambda state, value: state * 0.999 + value,
    )
    expected_fading = accumulate(
        (1e6 * (index == 3) for index in range(3000)),
        lambda state, value: state * 0.9 + value,
    )
    assert_rows(
        result_df.drop("key"),
        zip(range(3000), expected_steady, expected_fading),
        margin=0,
    )


def test_exact_percentiles(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.randint(-(10**12), 10**12) for _ in range(101)],
        "narrow": [10**9 + rng.randint(0, 50) for _ in range(200)],
        "around zero": [rng.randint(-2, 2) for _ in range(20)],
        "single": [7],
    }
    values_df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]], "key string, v long"
    )
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = [
        (
            key,
            len(group),
            *(
                sorted(group)[-(-len(group) * percentile // 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, group in groups.items()
    ]
    assert_rows(
        exact_percentiles(
            values_df.groupBy("key", "v").count(), ["key"], "v", percentiles
        ),
        expected,
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(rows, "COPIES_PER_CHUNK", 10)
    counts = {"many": 205, "one": 1, "none": 0, "fewer": -3}
    repeated_df = rows.repeat_rows(
        spark.createDataFrame(list(counts.items()), "key string, copies long"), "copies"
    )
    assert_rows(
        repeated_df, [(key,) for key, copies in counts.items() for _ in range(copies)]
    )
    assert (
        repeated_df.filter("key = 'many'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 4
    )


def test_connected_components_of_long_chain_clique_and_self_loop(spark):
    chain = random.Random(0).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((a, b) for a in range(5) for b in range(5)),
        (50, 50),
        (61, 60),
    ]
    expected = (
        [(node, 100) for node in range(101, 300)]
        + [(node, 0) for node in range(1, 5)]
        + [(61, 60)]
    )
    assert_rows(
        component_roots(spark.createDataFrame(edges, "a long, b long")), expected
    )
