"""Forecasts of the volume, range and direction of a symbol's next bar.

All three models are trained on bars before a cutoff and score bars at or after it. In both training and scoring,
features are derived only from the calendar and from earlier bars.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise
from statistics import fmean

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_utc_timestamp,
    lag,
    least,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    tanh,
    timestamp_millis,
    unix_millis,
    when,
)

from tickloom.functions.clock import DAY, HOUR, MINUTE, integer_divide, to_millis
from tickloom.operators.bars import time_bars
from tickloom.operators.indicators import with_bar_number
from tickloom.operators.rows import lookup_join
from tickloom.operators.sequences import with_preceding_aggregates, with_trailing_window
from tickloom.operators.volume import order_flow
from tickloom.sources.scratch import materialize

# Trading hours follow the exchange's local time, whose UTC offset changes with daylight saving time.
EXCHANGE_TIME_ZONE = "America/New_York"

_BARS_PER_BUCKET = 10_000
_SAME_HOUR_DAYS = 20
# Number of zero-move pseudo-observations in the market average, so that a single trade cannot dominate it.
_MARKET_PRIOR_SYMBOLS = 3
_BASIS_POINTS = 10_000
# Candidate feature sets added to a symbol's own history in the direction model, selected by pre-cutoff validation.
_DIRECTION_FEATURES = {
    "own_bars": (),
    "own_bars_and_market": ("market_then", "market_since"),
}
# Time quantiles of the training bars at which the walk-forward validation folds start.
_VALIDATION_STARTS = [0.5, 0.75]


def _hourly_bars(trades: DataFrame, **measures: Column) -> DataFrame:
    """Build hourly bars with a per-symbol sequence number and ``measures`` computed from the bar columns."""
    bars = (
        time_bars(trades, HOUR)
        .withColumns(measures)
        .select("symbol", "start_ms", *measures)
    )
    return with_preceding_aggregates(
        bars, ["symbol"], "start_ms", 100 * DAY, totals={"number": lit(1)}
    )


def _build_train_test_sets(
    bars: DataFrame,
    cutoff: datetime,
    measures: Sequence[str],
    lookbacks: Sequence[int],
    same_hour: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Add ``features`` to numbered bars and split them into train and test sets at ``cutoff``.

    Each measure is averaged over every lookback window and, if ``same_hour`` is set, over the same hour
    of previous days. Each average includes the training mean as one pseudo-observation, which smooths short
    histories and imputes missing ones.
    """
    bars = materialize(bars, "numbered-bars")
    is_train = col("start_ms") < to_millis(cutoff)
    train_means = (
        bars.filter(is_train)
        .agg(*(coalesce(avg(name), lit(0.0)).alias(name) for name in measures))
        .first()
    )

    def build_trailing_means(
        window: WindowSpec, lookback: int, suffix: object
    ) -> dict[str, Column]:
        frame = window.rowsBetween(-lookback, -1)
        return {
            f"{name}_{suffix}": (
                coalesce(F.sum(name).over(frame), lit(0.0)) + train_means[name]
            )
            / (count("*").over(frame) + 1)
            for name in measures
        }

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        gap_ms = coalesce(col("start_ms") - lag("start_ms").over(window), lit(7 * DAY))
        columns = {"log_idle": log(gap_ms / MINUTE), "newness": 1 / (col("number") + 1)}
        for lookback in lookbacks:
            columns |= build_trailing_means(window, lookback, lookback)
        return columns

    local_time = from_utc_timestamp(timestamp_millis("start_ms"), EXCHANGE_TIME_ZONE)
    bars_with_hour = bars.withColumn(
        "local_hour", integer_divide(unix_millis(local_time), HOUR) % 24
    )
    features_df = with_trailing_window(
        bars_with_hour,
        ["symbol"],
        "number",
        _BARS_PER_BUCKET,
        max(lookbacks),
        build_lag_features,
    )
    if same_hour:
        # This window holds one bar per day.
        same_hour_window = Window.partitionBy("symbol", "local_hour").orderBy(
            "start_ms"
        )
        features_df = features_df.withColumns(
            build_trailing_means(same_hour_window, _SAME_HOUR_DAYS, "same_hour")
        )

    numeric_cols = features_df.drop(*bars_with_hour.columns).columns
    one_hot_hours = [(col("local_hour") == hour).cast("double") for hour in range(24)]
    examples = materialize(features_df, "examples").withColumn(
        "features", array_to_vector(array(*numeric_cols, *one_hot_hours))
    )
    return examples.filter(is_train), examples.filter(~is_train)


def _with_probability(
    train_df: DataFrame, test_df: DataFrame, label_col: str
) -> DataFrame:
    """Fit a logistic regression on a boolean label and add the predicted ``probability`` to ``test_df``."""
    if train_df.isEmpty():
        return test_df.withColumn("probability", lit(0.5))
    labeled_df = train_df.withColumn(
        "label", col(label_col).cast("double")
    ).withMetadata("label", {"ml_attr": {"type": "nominal", "num_vals": 2}})
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(labeled_df)
    return model.transform(test_df).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def forecast_volume(trades: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each hour's ``actual`` and ``predicted`` log volume, with the symbol's training mean as ``baseline``."""
    bars = _hourly_bars(trades, actual=log1p("volume"), activity=log("trades"))
    train_df, test_df = _build_train_test_sets(
        bars, cutoff, ["actual", "activity"], [1, 5, 100], same_hour=True
    )
    if train_df.isEmpty():
        predictions = test_df.withColumn("predicted", col("actual_100"))
    else:
        regression = LinearRegression(
            labelCol="actual", predictionCol="predicted", regParam=0.01, solver="normal"
        )
        predictions = regression.fit(train_df).transform(test_df)
    baselines = train_df.groupBy("symbol").agg(avg("actual").alias("baseline"))
    global_mean = train_df.agg(avg("actual")).scalar()
    return predictions.join(baselines, "symbol", "left").select(
        "symbol",
        timestamp_millis("start_ms").alias("hour_start"),
        "actual",
        coalesce("baseline", global_mean).alias("baseline"),
        "predicted",
    )


def forecast_wide_ranges(
    trades: DataFrame, cutoff: datetime, wide_basis_points: int = 50
) -> DataFrame:
    """Return whether each hour's high is at least ``wide_basis_points`` above its low, and the predicted probability."""
    high, low = col("high"), col("low")
    is_wide = high * _BASIS_POINTS >= low * (_BASIS_POINTS + wide_basis_points)
    # Cap the width so that a bad tick, which still marks its hour as wide, cannot dominate the trailing means.
    width = least(
        log(high.cast("double") / low.cast("double"))
        * _BASIS_POINTS
        / wide_basis_points,
        lit(4.0),
    )
    bars = _hourly_bars(
        trades,
        wide=is_wide,
        was_wide=is_wide.cast("double"),
        width=sqrt(width),
        activity=log("trades"),
    )
    train_df, test_df = _build_train_test_sets(
        bars, cutoff, ["was_wide", "width", "activity"], [1, 5, 50], same_hour=True
    )
    predictions = _with_probability(train_df, test_df, "wide")
    return predictions.select(
        "symbol",
        timestamp_millis("start_ms").alias("hour_start"),
        "wide",
        "probability",
    )


def _with_market_moves(bars: DataFrame, width: int) -> DataFrame:
    """Add the market move during a symbol's previous bar, and between that bar and the start of the current one.

    A symbol that has not traded recently tends to catch up with the market's move over the gap.
    """
    bars = materialize(bars, "bar-moves")
    is_consecutive = col("start_ms") - col("previous_ms") == width
    mean_move = F.sum(when(is_consecutive, col("move")).otherwise(0)) / (
        count_if(is_consecutive) + _MARKET_PRIOR_SYMBOLS
    )
    market = (
        bars.groupBy("start_ms")
        .agg(mean_move.alias("move"))
        .withColumn("symbol", lit("market"))
    )
    levels = with_preceding_aggregates(
        market, ["symbol"], "start_ms", 100 * DAY, totals={"level": col("move")}
    )
    current_levels = levels.select("start_ms", "level")
    prev_levels = levels.select("start_ms", "move", "level").toDF(
        "previous_ms", "market_then", "level_then"
    )
    gap_move = col("level") - col("level_then") - col("market_then")
    joined = lookup_join(
        lookup_join(bars, current_levels, ["start_ms"]), prev_levels, ["previous_ms"]
    ).withColumn("market_since", tanh(gap_move))
    return joined.fillna(0.0, ["market_then", "market_since"]).drop(
        "level", "level_then"
    )


def _append_features(examples: DataFrame, columns: Sequence[str]) -> DataFrame:
    extra_features = array(*columns).cast("array<double>")
    return examples.withColumn(
        "features", array_to_vector(concat(vector_to_array("features"), extra_features))
    )


def _walk_forward_auc(
    train_df: DataFrame, label_col: str, fold_starts: Sequence[float]
) -> float:
    """Return the mean ROC AUC across walk-forward folds, each scored by a model trained on all earlier bars."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc_scores, bar_start = [], col("start_ms")
    for start, end in pairwise([*fold_starts, float("inf")]):
        validation_df = train_df.filter((bar_start >= start) & (bar_start < end))
        predictions = _with_probability(
            train_df.filter(bar_start < start), validation_df, label_col
        )
        auc_scores.append(
            evaluator.evaluate(
                predictions.withColumn("label", col(label_col).cast("double"))
            )
        )
    return fmean(auc_scores or [0.5])


def forecast_direction(
    trades: DataFrame, cutoff: datetime, width: int = 5 * MINUTE
) -> DataFrame:
    """Predict whether each bar closes above the previous one, using past price moves and order flow.

    ``went_up`` is null for a symbol's first bar and for an unchanged close; these bars are excluded from training.
    ``feature_set`` names the best feature set in walk-forward validation on the training bars, and
    ``validation_auc`` is its score. Bars at or after the cutoff do not affect feature selection.
    """
    buy_volume = col("buy_volume").cast("double")
    sell_volume = col("sell_volume").cast("double")
    imbalance = (buy_volume - sell_volume) / (
        buy_volume + sell_volume + col("unsigned_volume").cast("double")
    )
    flow = order_flow(trades, width).select(
        "symbol", "start_ms", "close", imbalance.alias("imbalance")
    )
    change = coalesce(col("change").cast("double"), lit(0.0))
    bars = with_bar_number(materialize(flow, "order-flow")).withColumns(
        {
            "went_up": when(change != 0, change > 0),
            "direction": signum(change),
            "move": tanh(100 * change / col("close").cast("double")),
        }
    )
    splits = _build_train_test_sets(
        _with_market_moves(bars, width),
        cutoff,
        ["direction", "move", "imbalance"],
        [1, 3, 12],
    )
    train_df, test_df = splits[0].filter(col("went_up").isNotNull()), splits[1]
    fold_starts = sorted(
        set(train_df.approxQuantile("start_ms", _VALIDATION_STARTS, 1e-4))
    )
    auc_scores = {
        name: _walk_forward_auc(
            _append_features(train_df, columns), "went_up", fold_starts
        )
        for name, columns in _DIRECTION_FEATURES.items()
    }
    best_feature_set = max(auc_scores, key=auc_scores.get)
    train_df, test_df = (
        _append_features(df, _DIRECTION_FEATURES[best_feature_set])
        for df in (train_df, test_df)
    )
    return _with_probability(train_df, test_df, "went_up").select(
        "symbol",
        timestamp_millis("start_ms").alias("bar_start"),
        "went_up",
        col("probability").alias("probability_up"),
        (col("probability") > 0.5).alias("predicted_up"),
        lit(best_feature_set).alias("feature_set"),
        lit(auc_scores[best_feature_set]).alias("validation_auc"),
    )
