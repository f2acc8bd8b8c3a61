"""Test recursive indicators against sequential reference implementations."""

import random
from decimal import Decimal
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import by_hand
from tests.compare import assert_rows
from tests.made_up import (
    MONDAY,
    make_arrow_table,
    millis_to_datetime,
    make_trade_record,
    trades,
)
from tickloom.functions.clock import DAY, HOUR, MINUTE
from tickloom.operators.step_marks import (
    find_mark_indices,
    find_candidate_marks,
    step_marks,
)
from tickloom.plans import prices
from tickloom.sources.scratch import session_settings


@pytest.fixture(scope="module")
def long_market(tmp_path_factory):
    """Write price series spanning many blocks: a random walk, one that goes permanently flat, and a busy hour with outliers."""
    rng = random.Random(0)
    random_walk = list(
        accumulate((rng.choice([-0.05, 0, 0.05]) for _ in range(6000)), initial=100)
    )
    records = [
        make_trade_record("WALK", round(price, 2), MONDAY + hour * HOUR)
        for hour, price in enumerate(random_walk[:1500])
    ]
    records += [
        make_trade_record("HALTED", 10 + min(hour, 20) % 3, MONDAY + hour * HOUR)
        for hour in range(1500)
    ]
    records += [
        make_trade_record(
            "BUSY",
            round(price * rng.choice([1] * 500 + [10]), 2),
            MONDAY + step // 2 * 700,
        )
        for step, price in enumerate(random_walk)
    ]
    data_dir = tmp_path_factory.mktemp("long-market")
    pq.write_table(
        make_arrow_table("stored_trades", records), data_dir / "stored_trades.parquet"
    )
    return str(data_dir)


@pytest.fixture(params=["sample_market", "odd_market", "long_market"])
def market(request):
    return request.getfixturevalue(request.param)


def naive(millis):
    return millis_to_datetime(millis).replace(tzinfo=None)


def compute_ema(values, span):
    return list(
        accumulate(values, lambda ema, value: ema + 2 / (span + 1) * (value - ema))
    )


def test_ema_macd(spark, market):
    expected = []
    for symbol, history in by_hand.load_trades_by_symbol(market).items():
        closes = by_hand.get_closing_prices(history, 5 * MINUTE)
        max_close = float(max(closes.values()))
        fast_ema, slow_ema = (
            compute_ema(map(float, closes.values()), span) for span in (12, 26)
        )
        macd = [(fast - slow) / max_close for fast, slow in zip(fast_ema, slow_ema)]
        indicator_rows = zip(
            map(naive, closes),
            closes.values(),
            fast_ema,
            slow_ema,
            macd,
            compute_ema(macd, 9),
        )
        expected += [(symbol, *row) for row in indicator_rows]
    # The MACD and signal lines cross zero, so normalize them by the symbol's highest close before comparing.
    normalized_exprs = [
        f"{name} / max(close) OVER (PARTITION BY symbol)" for name in ("macd", "signal")
    ]
    assert_rows(
        prices.ema_macd(spark, market).selectExpr(
            "* EXCEPT (macd, signal)", *normalized_exprs
        ),
        expected,
    )


def test_relative_strength_index(spark, market):
    def apply_wilder_smoothing(values):
        return accumulate(
            values[14:],
            lambda mean, value: (13 * mean + value) / 14,
            initial=sum(values[:14]) / 14,
        )

    expected = []
    for symbol, history in by_hand.load_trades_by_symbol(market).items():
        closes = by_hand.get_closing_prices(history, HOUR)
        changes = [
            float(current - previous) for previous, current in pairwise(closes.values())
        ]
        gains, losses = (
            apply_wilder_smoothing([max(sign * change, 0) for change in changes])
            for sign in (1, -1)
        )
        for (start, close), gain, loss in zip(list(closes.items())[14:], gains, losses):
            expected.append(
                (
                    symbol,
                    naive(start),
                    close,
                    100 * gain / (gain + loss) if gain + loss else 50.0,
                )
            )
    assert_rows(prices.relative_strength_index(spark, market), expected)


def test_price_step_marks(spark, market):
    expected = []
    for symbol, history in by_hand.load_trades_by_symbol(market).items():
        for _, day_trades in groupby(history, lambda trade: trade.time // DAY):
            marks = [(next(day_trades), 0)]
            for trade in day_trades:
                reference_price = marks[-1][0].price
                if (
                    not reference_price * Decimal("0.99")
                    < trade.price
                    < reference_price * Decimal("1.01")
                ):
                    marks.append((trade, 1 if trade.price > reference_price else -1))
            for mark_index, (trade, direction) in enumerate(marks):
                expected.append(
                    (
                        symbol,
                        naive(trade.time).date(),
                        mark_index,
                        naive(trade.time),
                        trade.price,
                        direction,
                    )
                )
    assert_rows(prices.price_step_marks(spark, market), expected)


def test_candidate_filter_prunes_most_trades_of_high_volume_symbol(spark):
    rng = random.Random(0)
    records = [
        make_trade_record(price=rng.randint(9990, 10010) / 100, time=MONDAY + step)
        for step in range(20_000)
    ]
    records[9000] = make_trade_record(price=1000, time=MONDAY + 9000)
    assert find_candidate_marks(trades(spark, records), percent=1).count() < 40


def test_swings_between_one_and_two_steps_are_marked_across_arrow_batches(spark):
    oscillating_trades = [
        make_trade_record(
            price=(100, 101.5, 101.2)[step % 3], time=MONDAY + step * 10_000
        )
        for step in range(6000)
    ]
    extreme_trades = [
        make_trade_record("HUGE", price, MONDAY + hour * HOUR)
        for hour, price in enumerate(["9" * 20, "9" * 20, "1e-8"])
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        marks_df = step_marks(
            trades(spark, oscillating_trades + extreme_trades)
        ).select("symbol", "mark", "direction")
    expected = [("AAPL", mark, 1 if mark % 2 else -1) for mark in range(1, 4000)]
    assert_rows(marks_df, [("AAPL", 0, 0), *expected, ("HUGE", 0, 0), ("HUGE", 1, -1)])


def test_mark_indices_match_sequential_scan():
    rng = np.random.default_rng(0)
    for size in (1, 2, 3, 64, 1000):
        levels = 1000 + np.cumsum(rng.integers(-2, 3, size))
        forced_mask = rng.random(size) < 0.01
        expected_indices = [0]
        for index in range(1, size):
            if (
                forced_mask[index]
                or abs(levels[index] - levels[expected_indices[-1]]) >= 5
            ):
                expected_indices.append(index)
        assert (
            find_mark_indices(levels, levels - 5, levels + 5, forced_mask).tolist()
            == expected_indices
        )
