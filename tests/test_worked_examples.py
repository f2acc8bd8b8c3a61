"""Test plans on small market datasets against expected results calculated by hand, independently of any SQL."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows
from tests.made_up import (
    MONDAY,
    make_arrow_table,
    element,
    make_frame,
    message,
    millis_to_datetime,
    make_trade_payload,
    make_trade_record,
    value_of,
)
from tickloom.functions.clock import DAY, HOUR, MINUTE, SECOND
from tickloom.plans import all_plans
from tickloom.sources.datasets import SCHEMAS, dataset_path

MON, TUE = date(2025, 3, 10), date(2025, 3, 11)
SESSION_OPEN = 14 * HOUR


def monday_plus(offset_ms: int) -> datetime:
    """Return the naive datetime ``offset_ms`` milliseconds after the start of Monday."""
    return millis_to_datetime(MONDAY + offset_ms).replace(tzinfo=None)


def trade(symbol, price, offset_ms, volume, conditions="[]"):
    return make_trade_record(symbol, price, MONDAY + offset_ms, volume, conditions)


# Monday's session lasts 40 minutes, and Tuesday's has no trades. AAPL also trades at 00:00 on Tuesday.
FIRST_TRADE = trade("AAPL", 100, SESSION_OPEN, 10, "['1']")
BLOCK_TRADE = trade("AAPL", 110, SESSION_OPEN + 30 * SECOND, 1000, "['12', '1']")
LAST_TRADE = trade("AAPL", 99, SESSION_OPEN + 31 * MINUTE, 30, "['7']")
OVERNIGHT_TRADE = trade("AAPL", 66, DAY, 60)
ZED = trade("ZED", 5, SESSION_OPEN + 20 * MINUTE, 2)
MESSAGE_VALUES = [
    value_of(FIRST_TRADE),
    value_of(LAST_TRADE),
    value_of(BLOCK_TRADE),
    value_of(ZED),
]
MARKET_TABLES = {
    "stored_trades": [
        LAST_TRADE,
        FIRST_TRADE,
        BLOCK_TRADE,
        OVERNIGHT_TRADE,
        ZED,
        ZED,
        make_trade_record(" zed", "nan", "soon", None, "None"),
    ],
    "market_sessions": [
        (
            day,
            millis_to_datetime(MONDAY + start),
            millis_to_datetime(MONDAY + start + 40 * MINUTE),
        )
        for day, start in ((MON, SESSION_OPEN), (TUE, DAY + SESSION_OPEN))
    ],
    "instruments": [
        ("AAPL", "Apples", "stock", "Fruit", 10),
        ("ZED", None, "stock", "Fruit", 2),
        ("IDLE", None, "coin", None, None),
    ],
    "condition_codes": [
        ("1", "regular", True, True),
        ("12", None, False, True),
        ("7", "off book", True, False),
    ],
    "stock_splits": [("AAPL", TUE, 3, 2)],
    # The block trade is sent half an hour late, ZED is sent twice with wrong keys, and the last message has a null value.
    "price_messages": [
        message(
            MESSAGE_VALUES[0], 0, sent=MONDAY + SESSION_OPEN + SECOND, key=b'"AAPL"'
        ),
        message(
            MESSAGE_VALUES[1],
            1,
            sent=MONDAY + SESSION_OPEN + 31 * MINUTE,
            key=b'"AAPL"',
        ),
        message(
            MESSAGE_VALUES[2],
            5,
            sent=MONDAY + SESSION_OPEN + 31 * MINUTE + SECOND,
            key=b'"AAPL"',
        ),
        message(
            MESSAGE_VALUES[3],
            7,
            partition=1,
            sent=MONDAY + SESSION_OPEN + 20 * MINUTE + 5,
            key=b"ZED",
        ),
        message(
            MESSAGE_VALUES[3],
            8,
            partition=1,
            sent=MONDAY + SESSION_OPEN + 20 * MINUTE + 5,
            key=b'"AAPL"',
        ),
        message(None, 9, partition=1, sent=MONDAY + SESSION_OPEN),
    ],
    "reader_offsets": [
        ("ingest", "price", 0, 6, millis_to_datetime(MONDAY)),
        ("ingest", "price", 0, 3, millis_to_datetime(MONDAY + 1)),
    ],
    "feed_frames": [
        make_frame(
            make_trade_payload(
                element(time=MONDAY + SESSION_OPEN, volume=10),
                7,
                element("META", time=MONDAY + SESSION_OPEN),
            ),
            frame_id=1,
            received=MONDAY + SESSION_OPEN,
        ),
        make_frame('{"type":"ping"}', 2, received=MONDAY + SESSION_OPEN + 9 * SECOND),
    ],
    "feed_requests": [
        (1, 0, millis_to_datetime(MONDAY), '{"type":"subscribe","symbol":"AAPL"}'),
        (2, 0, millis_to_datetime(MONDAY), '{"type":"subscribe","symbol":"META"}'),
        (
            3,
            0,
            millis_to_datetime(MONDAY + SESSION_OPEN),
            '{"type":"unsubscribe","symbol":"AAPL"}',
        ),
    ],
}
T_FIRST = monday_plus(SESSION_OPEN)
T_BLOCK = monday_plus(SESSION_OPEN + 30 * SECOND)
T_LAST = monday_plus(SESSION_OPEN + 31 * MINUTE)
T_ZED = monday_plus(SESSION_OPEN + 20 * MINUTE)
SENT_BLOCK = monday_plus(SESSION_OPEN + 31 * MINUTE + SECOND)
SENT_ZED = monday_plus(SESSION_OPEN + 20 * MINUTE + 5)
SLOTS = [monday_plus(SESSION_OPEN + minutes * MINUTE) for minutes in (0, 15, 30)]

EXPECTED = {
    "minute_bars": [
        ("AAPL", T_FIRST, 100, 110, 100, 110, 1010, 2, 111_000 / 1010),
        ("AAPL", T_LAST, 99, 99, 99, 99, 30, 1, 99.0),
        ("AAPL", monday_plus(DAY), 66, 66, 66, 66, 60, 1, 66.0),
        ("ZED", T_ZED, 5, 5, 5, 5, 4, 2, 5.0),
    ],
    "multi_interval_bars": [
        (5, "AAPL", T_FIRST, 100, 110, 100, 110, 1010, 2, 111_000 / 1010),
        (5, "AAPL", SLOTS[2], 99, 99, 99, 99, 30, 1, 99.0),
        (60, "AAPL", T_FIRST, 100, 110, 99, 99, 1040, 3, 113_970 / 1040),
        (1440, "AAPL", monday_plus(0), 100, 110, 99, 99, 1040, 3, 113_970 / 1040),
        *(
            (interval, "AAPL", monday_plus(DAY), 66, 66, 66, 66, 60, 1, 66.0)
            for interval in (5, 60, 1440)
        ),
        *(
            (interval, "ZED", start, 5, 5, 5, 5, 4, 2, 5.0)
            for interval, start in ((5, T_ZED), (60, T_FIRST), (1440, monday_plus(0)))
        ),
    ],
    "session_bars": [
        ("AAPL", MON, 100, 100, 99, 99, 1010, 3),
        ("ZED", MON, 5, 5, 5, 5, 4, 2),
    ],
    "latest_price_board": [
        ("AAPL", monday_plus(DAY), 66, 99, -33, -100 / 3, 60),
        ("ZED", T_ZED, 5, None, None, None, 4),
    ],
    "price_comparison": [
        (T_FIRST, 99.0, *[None] * 4),
        (monday_plus(DAY), 66.0, *[None] * 4),
    ],
    "chart_downsample": [
        *(
            ("AAPL", T_FIRST, 100, 0),
            ("AAPL", T_BLOCK, 110, 0),
            ("AAPL", T_LAST, 99, 25),
            ("AAPL", monday_plus(DAY), 66, 499),
        ),
        ("ZED", T_ZED, 5, 0),
    ],
    "split_adjusted_closes": [
        ("AAPL", MON, 99, 1040, 1.5, 66.0, 1560.0),
        ("AAPL", TUE, 66, 60, 1.0, 66.0, 60.0),
        ("ZED", MON, 5, 4, 1.0, 5.0, 4.0),
    ],
    "daily_top_movers": [(MON, "loser", 1, "AAPL", "Apples", 100, 99, -1)],
    "daily_risk": [
        ("AAPL", MON, 2, math.log(110 / 99), 0.1),
        ("AAPL", TUE, 1, None, 0.0),
        ("ZED", MON, 1, None, 0.0),
    ],
    "gap_filled_prices": [
        ("AAPL", MON, SLOTS[0], 2, 1010, 110, T_BLOCK),
        ("AAPL", MON, SLOTS[1], 0, 0, 110, T_BLOCK),
        ("AAPL", MON, SLOTS[2], 1, 30, 99, T_LAST),
        ("ZED", MON, SLOTS[0], 0, 0, None, None),
        ("ZED", MON, SLOTS[1], 2, 4, 5, T_ZED),
        ("ZED", MON, SLOTS[2], 0, 0, 5, T_ZED),
    ],
    "trading_gaps": [
        ("AAPL", MON, T_BLOCK, T_LAST, 1830 * SECOND),
        ("ZED", MON, T_FIRST, T_ZED, 20 * MINUTE),
        ("ZED", MON, T_ZED, monday_plus(SESSION_OPEN + 40 * MINUTE), 20 * MINUTE),
    ],
    "intraday_volume_curve": [
        ("AAPL", 0, 1, 1010, 101 / 104, 101 / 104),
        ("AAPL", 1, 1, 30, 3 / 104, 1.0),
        ("ZED", 0, 1, 4, 1.0, 1.0),
    ],
    "running_vwap": [
        ("AAPL", T_FIRST, 100, 10, 10, 100.0, 100.0),
        ("AAPL", T_BLOCK, 110, 1000, 1010, 111_000 / 1010, 111_000 / 1010),
        ("AAPL", T_LAST, 99, 30, 1040, 113_970 / 1040, 99.0),
        ("AAPL", monday_plus(DAY), 66, 60, 60, 66.0, 66.0),
        *[("ZED", T_ZED, 5, 2, 4, 5.0, 5.0)] * 2,
    ],
    "largest_trades": [
        ("AAPL", MON, 1, T_BLOCK, 110, 1000, 100 / 104),
        ("AAPL", MON, 2, T_LAST, 99, 30, 3 / 104),
        ("AAPL", MON, 3, T_FIRST, 100, 10, 1 / 104),
        ("AAPL", TUE, 1, monday_plus(DAY), 66, 60, 1.0),
        *(("ZED", MON, rank, T_ZED, 5, 2, 0.5) for rank in (1, 2)),
    ],
    "block_trade_impact": [("AAPL", T_BLOCK, 110, 1000, 100, None, None)],
    "tick_rule_order_flow": [
        ("AAPL", T_FIRST, 1000, 30, 10),
        ("AAPL", monday_plus(DAY), 0, 0, 60),
        ("ZED", T_FIRST, 0, 0, 4),
    ],
    "volume_by_condition": [
        ("AAPL", "1", "regular", 2, 1010, 101 / 110),
        ("AAPL", "12", None, 1, 1000, 100 / 110),
        ("AAPL", "7", "off book", 1, 30, 3 / 110),
        ("AAPL", "(none)", None, 1, 60, 6 / 110),
        ("ZED", "(none)", None, 2, 4, 1.0),
    ],
    "sector_market_value": [
        (MON, "Fruit", 2, 0, 1000.0, 0.99),
        (TUE, "Fruit", 2, 2, 670.0, 66 / 67),
    ],
    "sector_turnover_rollup": [
        (MON, "symbol", "Fruit", "AAPL", 3, 1, 113_970.0, 113_970 / 113_990),
        (MON, "symbol", "Fruit", "ZED", 2, 1, 20.0, 20 / 113_990),
        (MON, "sector", "Fruit", "(all)", 5, 2, 113_990.0, 1.0),
        (MON, "market", "(all)", "(all)", 5, 2, 113_990.0, 1.0),
        (TUE, "symbol", "Fruit", "AAPL", 1, 1, 3960.0, 1.0),
        (TUE, "sector", "Fruit", "(all)", 1, 1, 3960.0, 1.0),
        (TUE, "market", "(all)", "(all)", 1, 1, 3960.0, 1.0),
    ],
    "approx_busiest_price_levels": [
        *(("AAPL", level, 1, 6) for level in (66, 99, 100, 110)),
        ("ZED", 5, 2, 6),
    ],
    "trade_lookup": [
        ("AAPL", T_FIRST, 100, 10, "['1']"),
        ("AAPL", T_BLOCK, 110, 1000, "['12', '1']"),
        ("AAPL", T_LAST, 99, 30, "['7']"),
        ("AAPL", monday_plus(DAY), 66, 60, "[]"),
    ],
    "column_quality_profile": [
        ("symbol", 7, 0, 0, 0, 1, 3, 4),
        ("last_price", 7, 0, 0, 0, 1, 6, 3),
        ("timestamp", 7, 0, 0, 0, 1, 6, 13),
        ("volume", 7, 1, 0, 0, 0, 5, 4),
        ("trade_conditions", 7, 0, 1, 0, 0, 5, 11),
    ],
    "repeated_trades": [(T_ZED, 2, 1, 1, 2)],
    "symbol_coverage": [
        ("AAPL", "active", 4, monday_plus(DAY), None),
        ("ZED", "active", 2, T_ZED, None),
        ("IDLE", "silent", 0, None, None),
        (" zed", "unlisted", 1, None, "ZED"),
    ],
    "sql_over_growing_table": [
        *(
            (refresh, *row)
            for refresh in (1, 2)
            for row in (("AAPL", 4, monday_plus(DAY)), ("ZED", 2, T_ZED))
        ),
        (2, " zed", 1, None),
    ],
    "compact_trade_table": [
        *(
            ("2025-03-10", *row)
            for row in (FIRST_TRADE, BLOCK_TRADE, LAST_TRADE, ZED, ZED)
        ),
        ("2025-03-11", *OVERNIGHT_TRADE),
        ("unknown", " zed", "nan", "soon", None, "None"),
    ],
    "expire_old_trades": [
        ("AAPL", MON, "archive", 1, 3, 1040),
        ("AAPL", TUE, "archive", 1, 1, 60),
        ("ZED", MON, "archive", 1, 2, 4),
    ],
    "audit_trade_table": [("2025-03-10", 5, 0, 0)],
    "offset_gaps": [("price", 0, 2, 4, 3, T_LAST, SENT_BLOCK)],
    "partition_load": [
        ("price", 0, 3, sum(map(len, MESSAGE_VALUES[:3])), 0.5, '"AAPL"', 3, T_LAST, 2),
        ("price", 1, 3, 2 * len(MESSAGE_VALUES[3]), 0.5, '"AAPL"', 1, T_ZED, 2),
    ],
    "reader_lag": [
        ("ingest", "price", 0, 3, 1, SENT_BLOCK),
        ("ingest", "price", 1, None, 3, T_FIRST),
    ],
    "decode_from_saved_offsets": [
        (0, 5, SENT_BLOCK, *BLOCK_TRADE),
        (1, 7, SENT_ZED, *ZED),
        (1, 8, SENT_ZED, *ZED),
    ],
    "miskeyed_messages": [
        (1, 7, "ZED", "not_json_string", None),
        (1, 8, "ZED", "other_symbol", "AAPL"),
    ],
    "reject_bad_messages": [(1, 9, "null_value", None, None)],
    "ingest_strict": [(0, None, 3, 0, 0), (1, 9, 2, 0, 1)],
    "out_of_order_trades": [
        ("AAPL", 3, 1, 1, 1, 0, 1830 * SECOND),
        ("ZED", 2, 0, 0, 0, 0, 0),
    ],
    "publish_delay_percentiles": [(T_FIRST, 5, 5, *[1831 * SECOND] * 3, 1)],
    "connection_health": [
        (0, T_FIRST, monday_plus(SESSION_OPEN + 9 * SECOND), 1, 1, 0, 0, 3, 9 * SECOND)
    ],
    "subscribed_trades": [(1, 2, "META", 2)],
    "reconcile_feed_with_topic": [
        ("AAPL", MON, 1, 0, 2),
        ("META", MON, 0, 1, 0),
        ("ZED", MON, 0, 0, 2),
    ],
    "feed_to_dashboard": [
        ("AAPL", 1, 1, 100, 100, 10, T_FIRST, 100),
        ("META", 1, 1, 100, 100, 1, T_FIRST, 100),
    ],
    "ingest_restart": [
        (0, 0, 1, *FIRST_TRADE),
        (0, 1, 1, *LAST_TRADE),
        (0, 5, 1, *BLOCK_TRADE),
        (1, 7, 1, *ZED),
        (1, 8, 1, *ZED),
    ],
    "ingest_new_columns": [
        (*row, None) for row in (FIRST_TRADE, LAST_TRADE, BLOCK_TRADE, ZED, ZED)
    ],
    "list_namespace_tables": [
        ("prices", True, "symbol,last_price,timestamp,volume,trade_conditions", 7),
        (
            "messages",
            True,
            "key,value,topic,partition,offset,timestamp,timestamptype",
            6,
        ),
        ("frames", True, "frame_id,connection_id,received_at,payload", 2),
    ],
    "serve_chart_tables": [
        (refresh, table, symbol, start, price, volume)
        for refresh in (1, 2)
        for table, start in (("chart_hourly", T_FIRST), ("chart_daily", monday_plus(0)))
        for symbol, price, volume in (("AAPL", 99, 1040), ("ZED", 5, 4))
    ],
    "stream_minute_bars": [
        ("AAPL", T_FIRST, 100, 100, 100, 100, 10, 1, 100.0),
        ("AAPL", T_LAST, 99, 99, 99, 99, 30, 1, 99.0),
        ("ZED", T_ZED, 5, 5, 5, 5, 4, 2, 5.0),
    ],
    "stream_latest_prices": [
        ("AAPL", T_LAST, 99, 30, 0, 1, 3),
        ("ZED", T_ZED, 5, 2, 1, 8, 2),
    ],
    "stream_price_jumps": [(0, 5, "AAPL", T_BLOCK, 110, 1, 99)],
    "stream_sector_turnover": [("Fruit", T_FIRST, 5, 113_990.0, 110_000.0)],
    "stream_drop_retries": [
        (0, monday_plus(SESSION_OPEN + SECOND), *FIRST_TRADE),
        (0, T_LAST, *LAST_TRADE),
        (0, SENT_BLOCK, *BLOCK_TRADE),
        (1, SENT_ZED, *ZED),
    ],
    "stream_sliding_vwap": [
        (symbol, monday_plus(SESSION_OPEN + (minute - offset) * MINUTE), *metrics)
        for symbol, minute, *metrics in (
            ("AAPL", 0, 1, 10, 100.0),
            ("AAPL", 31, 1, 30, 99.0),
            ("ZED", 20, 2, 4, 5.0),
        )
        for offset in range(5)
    ],
}


def write_tables(data_dir, tables):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), dataset_path(data_dir, name)
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def worked_market(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked-market"), MARKET_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_returns_expected_rows(spark, worked_market, name):
    assert_rows(all_plans()[name](spark, worked_market), EXPECTED[name])


def run_plan_on_prices(spark, data_dir, plan_name, prices, interval_ms):
    records = [
        trade("AAPL", price, index * interval_ms, 1)
        for index, price in enumerate(prices)
    ]
    return all_plans()[plan_name](
        spark, write_tables(data_dir, {"stored_trades": records})
    )


def test_price_outliers_deviate_over_five_percent_from_lower_median(spark, tmp_path):
    result_df = run_plan_on_prices(
        spark, tmp_path, "bad_ticks", [94, 100, 95, 105, 101, 1000], SECOND
    )
    assert_rows(
        result_df,
        [
            ("AAPL", monday_plus(0), 94, 1, 100, 0.94),
            ("AAPL", monday_plus(5 * SECOND), 1000, 1, 100, 10.0),
        ],
    )


def test_moving_average_starts_at_twentieth_bar(spark, tmp_path):
    result_df = run_plan_on_prices(
        spark, tmp_path, "bar_moving_average", [9, 11] * 10, DAY
    ).filter("average_20 IS NOT NULL")
    assert_rows(result_df, [("AAPL", monday_plus(19 * DAY), 11, 2, 10.0, 12.0, 8.0)])


def test_crossover_backtest_enters_after_signal_and_exits_at_next_open_or_last_close(
    spark, tmp_path
):
    # The 13th close triggers a bullish crossover: enter at 16, exit at 4 after the drop. Then re-enter at 20, exit at 30.
    result_df = run_plan_on_prices(
        spark,
        tmp_path,
        "backtest_crossovers",
        [10] * 12 + [11, 16, 1, 4, 40, 20, 30],
        5 * MINUTE,
    )
    assert_rows(
        result_df,
        [
            ("AAPL", 3, 12, 2, 1, 0.375),
            ("AAPL", 6, 24, 0, 0, 1.0),
            ("AAPL", 12, 48, 0, 0, 1.0),
        ],
    )


def test_dashboard_tiles_compare_last_two_days_per_symbol(spark, worked_market):
    points_df = all_plans()["saved_dashboard_charts"](spark, worked_market)
    tiles_df = points_df.filter(
        "symbol = 'AAPL' AND chart IN ('latest_price', 'day_change_pct', 'day_volume')"
    )
    expected = {"latest_price": 66.0, "day_change_pct": -100 / 3, "day_volume": 60.0}
    assert_rows(
        tiles_df,
        [(chart, "AAPL", monday_plus(DAY), value) for chart, value in expected.items()],
    )


def test_correlations_groups_and_betas_for_proportional_returns(spark, tmp_path):
    # The mean return of the other symbols is -1 times the base return for A, -1.5 times for B, and 1.5 times for C.
    records = [
        trade(symbol, 100 * math.exp(0.01 * multiplier * (hour % 2)), hour * HOUR, 1)
        for symbol, multiplier in {"A": 1, "B": 2, "C": -4}.items()
        for hour in range(21)
    ]
    expected = {
        "return_correlation": [
            ("A", "B", 20, 1.0),
            ("A", "C", 20, -1.0),
            ("B", "C", 20, -1.0),
        ],
        "comovement_groups": [("A", "A", 2, 1), ("B", "A", 2, 1), ("C", "C", 1, 0)],
        "market_betas": [
            ("A", 20, 0.0, -1.0, 1.0),
            ("B", 20, 0.0, -4 / 3, 1.0),
            ("C", 20, 0.0, -8 / 3, 1.0),
        ],
    }
    for plan_name, rows in expected.items():
        assert_rows(
            all_plans()[plan_name](
                spark, write_tables(tmp_path, {"stored_trades": records})
            ),
            rows,
            margin=1e-6,
        )
