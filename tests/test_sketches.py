"""Validate sketch estimates and samples against exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

from pyspark.sql import functions as F
from pyspark.sql.functions import length, unix_millis

from tests import by_hand
from tests.compare import assert_rows, rows_of
from tests.made_up import MONDAY, millis_to_datetime, make_trade_record, trades
from tickloom.functions.clock import DAY
from tickloom.operators import sketches
from tickloom.plans import activity, inputs


def test_quantiles_are_observed_volumes_within_rank_tolerance(spark, market):
    histories = by_hand.load_trades_by_symbol(market)
    actual = rows_of(activity.approx_trade_size_quantiles(spark, market))
    assert [row[:2] for row in actual] == sorted(
        (symbol, len(history)) for symbol, history in histories.items()
    )
    for symbol, trade_count, *estimates in actual:
        volumes = sorted(trade.volume for trade in histories[symbol])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(volumes, estimate) + 1
            max_rank = bisect_right(volumes, estimate)
            tolerance = 0.001 * trade_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * trade_count
                <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision(spark):
    volume = Decimal("99999999999999999999.99999999")
    quantiles_df = sketches.volume_quantiles(
        trades(
            spark, [make_trade_record(volume=volume), make_trade_record(volume="0.1")]
        )
    )
    assert_rows(quantiles_df, [("AAPL", 2, Decimal("0.1"), volume, volume)])


def test_distinct_price_estimates_are_within_five_percent(spark, market):
    exact = {}
    for symbol, history in by_hand.load_trades_by_symbol(market).items():
        seen_prices = set()
        for day, group in groupby(
            history, lambda trade: millis_to_datetime(trade.time).date()
        ):
            day_prices = [trade.price for trade in group]
            seen_prices.update(day_prices)
            exact[symbol, day, len(day_prices)] = len(set(day_prices)), len(seen_prices)
    estimates = {
        row[:3]: row[3:]
        for row in rows_of(activity.approx_distinct_prices(spark, market))
    }
    assert estimates.keys() == exact.keys()
    for key, counts in exact.items():
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(estimates[key], counts)
        )


def test_daily_sketches_have_bounded_size_and_merge_over_a_date_range(spark):
    records = [
        make_trade_record("AAPL", day * 10_000 + step + 1, MONDAY + day * DAY)
        for day in range(3)
        for step in range(20000)
    ]
    daily_sketches_df = sketches.daily_price_sketches(trades(spark, records))
    num_buckets, header_bytes = 2**14, 40
    assert (
        daily_sketches_df.agg(F.max(length("sketch"))).first()[0]
        == num_buckets + header_bytes
    )
    last_two_days_df = sketches.estimate_distinct_prices(
        daily_sketches_df.filter("trade_date > '2025-03-10'")
    )
    assert math.isclose(last_two_days_df.first().prices, 30_000, rel_tol=0.03)


def test_sample_is_uniform_without_replacement(spark, market):
    histories = by_hand.load_trades_by_symbol(market)
    sample_df = activity.stratified_trade_sample(spark, market).withColumn(
        "trade_time", unix_millis("trade_time")
    )
    samples = defaultdict(list)
    for symbol, draw, *trade, weight in rows_of(sample_df):
        samples[symbol].append(by_hand.Trade(*trade))
        assert draw == len(samples[symbol]) and weight == max(
            len(histories[symbol]) / 100, 1
        )
    first_half_fractions = []
    for symbol, history in histories.items():
        assert len(samples[symbol]) == min(len(history), 100) and Counter(
            samples[symbol]
        ) <= Counter(history)
        if len(history) > 100:
            # A trade whose duplicates span the midpoint counts proportionally toward the first half.
            index_ranges = [
                (bisect_left(history, trade), bisect_right(history, trade))
                for trade in samples[symbol]
            ]
            first_half_fractions += [
                min(max((len(history) / 2 - start) / (end - start), 0), 1)
                for start, end in index_ranges
            ]
    assert abs(
        sum(first_half_fractions) / len(first_half_fractions) - 0.5
    ) <= 0.01 + 2.5 / math.sqrt(len(first_half_fractions))


def test_sample_depends_on_seed_but_not_row_order(spark, odd_market):
    stored_df = inputs.stored_trades(spark, odd_market)
    sample = rows_of(sketches.stratified_sample(stored_df))
    assert (
        rows_of(
            sketches.stratified_sample(
                stored_df.repartition(5).sortWithinPartitions("volume")
            )
        )
        == sample
    )
    assert rows_of(sketches.stratified_sample(stored_df, seed=1)) != sample


def test_duplicates_are_sampled_individually(spark):
    records = [make_trade_record()] * 500 + [
        make_trade_record(time=MONDAY + step + 1, price=1) for step in range(500)
    ]
    assert (
        30
        < sketches.stratified_sample(trades(spark, records))
        .filter("price = 100")
        .count()
        < 70
    )
