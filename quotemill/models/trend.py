"""Predict the probability of a next-day price rise from recent history or a single ticker."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.numeric import clip, ratio
from quotemill.functions.tickers import is_rising
from quotemill.models.linear import (
    FIRST_TEST_DATE,
    BacktestResult,
    LinearModel,
    area_under_roc,
    fit_logistic,
)
from quotemill.operators.daily import symbol_date_window, get_latest_per_day
from quotemill.operators.tickers import accepted_tickers
from quotemill.sources.parquet import BatchTable
from quotemill.sources.tables import HISTORY
from quotemill.sources.topics import RecordedTopic
from quotemill.streaming.job import MicroBatch, StreamJob
from quotemill.workspace import materialize, new_scratch_path

_MOMENTUM_DAYS = (1, 3, 7, 14)
_SCALE_DAYS = 28
_TICKER_INPUTS = (
    "price_change",
    "price_change_percent",
    "last_price",
    "high_price",
    "low_price",
    "bid_qty",
    "ask_qty",
)


def backtest_trend(
    history: DataFrame, first_test_date: date = FIRST_TEST_DATE
) -> BacktestResult:
    """Fit a logistic momentum model on the training dates and predict ``p_rise`` for test dates.

    Features use data up to the day before the target date: up days minus down days, the last two
    price changes relative to the symbol's typical change, and the close's position in its range.
    """
    change = F.col("price_change").cast("double")
    change_scale = 3 * F.avg(F.abs(change)).over(
        symbol_date_window().rangeBetween(1 - _SCALE_DAYS, 0)
    )
    features = {
        f"balance_{days}d": F.sum(F.signum(change)).over(
            symbol_date_window().rangeBetween(1 - days, 0)
        )
        for days in _MOMENTUM_DAYS
    } | {
        "unchanged": change == 0,
        "last_move": F.tanh(ratio(change, change_scale)),
        "move_before": F.tanh(
            ratio(F.lag(change).over(symbol_date_window()), change_scale)
        ),
        "place_in_range": _ticker_features()["place_in_range"],
    }
    daily_tickers = get_latest_per_day(
        history, "price_change", "last_price", "high_price", "low_price"
    )
    examples = _build_next_day_examples(daily_tickers, features)
    is_test = F.col("target_date") >= first_test_date
    model = fit_logistic(examples.filter(~is_test), list(features), "rose")
    predictions = examples.filter(is_test).select(
        "symbol", "target_date", "rose", model.probability().alias("p_rise")
    )
    return BacktestResult(
        predictions, {"area_under_roc": area_under_roc(predictions, "p_rise", "rose")}
    )


def fit_ticker_model(history: DataFrame) -> LinearModel:
    """Fit a next-day trend model using only features of each day's latest ticker."""
    features = _ticker_features()
    examples = _build_next_day_examples(
        get_latest_per_day(history, *_TICKER_INPUTS), features
    )
    return fit_logistic(examples, list(features), "rose")


def score_ticker_messages(messages: DataFrame, model: LinearModel) -> DataFrame:
    """Predict ``p_rise`` for each accepted message in a batch or stream."""
    tickers = accepted_tickers(messages, ["close_time", *_TICKER_INPUTS])
    return tickers.withColumns(_ticker_features()).select(
        "msg_offset", "symbol", "close_time", model.probability().alias("p_rise")
    )


class TrendScorer(StreamJob):
    """Scores incoming tickers with the model saved at ``model_path`` and appends the results."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self._model = LinearModel.load(spark, model_path)
        schema = "msg_offset bigint, symbol string, close_time timestamp, p_rise double"
        self._scores = BatchTable(spark, f"{folder}/scores", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Score the incoming tickers."""
        return score_ticker_messages(stream, self._model)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Append the micro-batch's scores."""
        self._scores.append(batch_df, batch.name)

    def result(self) -> DataFrame:
        """Return all stored scores."""
        return self._scores.read()


def _ticker_features() -> dict[str, Column]:
    """Build bounded, scale-invariant ticker features, so that bad prices cannot dominate."""
    change, percent, last, high, low, bid_qty, ask_qty = (
        F.col(name).cast("double") for name in _TICKER_INPUTS
    )
    return {
        "direction": F.signum(change),
        "strength": F.tanh(percent / 5),
        "change_in_range": clip(ratio(change, high - low), 1.0),
        "place_in_range": clip(ratio(2 * last - high - low, high - low), 1.0),
        "book_imbalance": clip(ratio(bid_qty - ask_qty, bid_qty + ask_qty), 1.0),
    }


def _build_next_day_examples(days: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Label each day's features with whether the symbol ``rose`` the next day (the target date)."""
    examples = days.select(
        "symbol",
        "close_date",
        F.lead("close_date").over(symbol_date_window()).alias("target_date"),
        is_rising(F.lead("price_change").over(symbol_date_window())).alias("rose"),
        *(value.alias(name) for name, value in features.items()),
    )
    next_day_examples = examples.filter(F.datediff("target_date", "close_date") == 1)
    return materialize(next_day_examples.drop("close_date"), "trend-examples")


def next_day_trend_model(
    spark: SparkSession,
    data_dir: str,
    first_test_date: date = FIRST_TEST_DATE,
    reports: str | None = None,
) -> DataFrame:
    """Return the predicted probability of a rise and the actual trend per symbol and test date."""
    backtest = backtest_trend(HISTORY.read(spark, data_dir), first_test_date)
    return backtest.reported("next_day_trend_model", reports)


def stream_trend_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on stored history, then score the recorded messages as a stream."""
    scratch_dir = new_scratch_path(spark, "trend-scoring")
    fit_ticker_model(HISTORY.read(spark, data_dir)).save(
        spark, f"{scratch_dir}/model.json"
    )
    scorer = TrendScorer(spark, scratch_dir, f"{scratch_dir}/model.json")
    scorer.drain(RecordedTopic(spark, data_dir).subscribe())
    return scorer.result()
