"""Check the physical plan properties that scalability depends on."""

import pytest
from pyspark.sql.functions import expr

from tickloom.operators.frames import explode_frame_trades, parse_frames
from tickloom.operators.messages import encode_messages
from tickloom.operators.rows import lookup_join
from tickloom.operators.trades import message_trades
from tickloom.plans import all_plans, inputs
from tickloom.schemas import DEFAULT_SYMBOLS
from tickloom.sources.datasets import read_dataset


@pytest.fixture
def configure(spark):
    original_options = {}

    def set_options(options):
        for name, value in options.items():
            original_options.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    set_options({"spark.sql.maxMetadataStringLength": 2000})
    yield set_options
    set_options(original_options)


@pytest.fixture
def final_plan(capsys, configure):
    def run_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


def test_decoding_parses_once_without_python_or_a_shuffle(
    spark, odd_market, final_plan
):
    plan = final_plan(message_trades(inputs.price_topic(spark, odd_market).read()))
    assert plan.count("from_json(") == 1 and "EqualTo(topic,price)" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_publishing_parses_once_without_python_or_a_shuffle(
    spark, odd_market, final_plan
):
    frames_df = parse_frames(read_dataset(spark, odd_market, "feed_frames"))
    plan = final_plan(encode_messages(explode_frame_trades(frames_df, DEFAULT_SYMBOLS)))
    assert (
        plan.count("parseJson(concat(") == 1
        and "ReadSchema: struct<payload:string>" in plan
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_lookup_pushes_down_symbol_and_time_range_filters(
    spark, odd_market, final_plan
):
    plan = final_plan(all_plans()["trade_lookup"](spark, odd_market))
    assert (
        "EqualTo(symbol,AAPL)" in plan
        and "GreaterThanOrEqual(timestamp,1741564800000)" in plan
    )


def test_saved_offset_filters_are_pushed_down(spark, odd_market, final_plan):
    plan = final_plan(all_plans()["decode_from_saved_offsets"](spark, odd_market))
    assert (
        "GreaterThanOrEqual(offset," in plan.split("PushedFilters")[1]
        and "Exchange" not in plan
    )


def test_bars_are_partially_aggregated_before_a_single_shuffle(
    spark, odd_market, final_plan
):
    plan = final_plan(all_plans()["minute_bars"](spark, odd_market))
    assert (
        plan.count("Exchange") == 1
        and "partial_min" in plan
        and "trade_conditions" not in plan
    )


@pytest.mark.parametrize(
    "name", ["largest_trades", "latest_price_board", "daily_top_movers"]
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, odd_market, final_plan, name
):
    plan = final_plan(all_plans()[name](spark, odd_market))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize(
    "name", ["bar_moving_average", "tick_rule_order_flow", "daily_risk"]
)
def test_trades_are_scanned_once(spark, odd_market, final_plan, name):
    assert final_plan(all_plans()[name](spark, odd_market)).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    ["running_vwap", "block_trade_impact", "subscribed_trades", "bar_moving_average"],
)
def test_data_that_scales_with_trade_count_is_not_broadcast(
    spark, odd_market, final_plan, name
):
    assert "Broadcast" not in final_plan(all_plans()[name](spark, odd_market))


def test_sample_filters_unselected_minutes_before_shuffle(
    spark, odd_market, final_plan
):
    plan = final_plan(all_plans()["stratified_trade_sample"](spark, odd_market))
    semi_join_to_scan = plan[plan.index("LeftSemi") : plan.index("stored_trades")]
    assert "Exchange" not in semi_join_to_scan


def test_skew_join_is_optimized_between_aggregations_on_the_join_key(
    spark, configure, final_plan
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(100_000, numPartitions=8).withColumn(
        "key", expr("if(id % 10 > 0, 0, id)")
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in final_plan(joined_df.groupBy("key").max("id", "count"))
