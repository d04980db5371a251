"""Live price views: the latest quote per symbol and six-hour candles."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import period_start
from quotemill.operators.candles import (
    PARTIAL_CANDLE_SCHEMA,
    to_partial_candles,
    combine_candles,
    finalize_candles,
)
from quotemill.operators.daily import filter_valid_prices
from quotemill.operators.tickers import accepted_tickers
from quotemill.schema import ARRIVAL_ORDER, history_schema
from quotemill.streaming.deltas import DeltaTable
from quotemill.streaming.job import MicroBatch, StreamJob
from quotemill.streaming.replay import run_unordered_stream

_QUOTE_COLUMNS = [
    "close_time",
    "last_price",
    "bid_price",
    "ask_price",
    "price_change_percent",
    "trend",
]


class PriceBoard(StreamJob):
    """Tracks each symbol's latest quote and message count. Late data never replaces a newer quote."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = history_schema(["symbol", *ARRIVAL_ORDER, *_QUOTE_COLUMNS]).add(
            "messages", "long"
        )
        self._board = DeltaTable(spark, f"{folder}/board", schema, self._newest)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Convert each accepted message to a quote with a message count of 1."""
        return accepted_tickers(stream_df, _QUOTE_COLUMNS).withColumn(
            "messages", F.lit(1)
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Upsert the latest quote for each symbol in the batch."""
        self._board.add(self._newest(batch_df), batch)

    def result(self) -> DataFrame:
        """Return the latest quote and message count for each symbol."""
        return self._board.read().drop("published_at")

    @staticmethod
    def _newest(quotes_df: DataFrame) -> DataFrame:
        """Return the latest quote per symbol by close time, breaking ties by latest arrival."""
        latest_quote = F.max_by(
            F.struct(*ARRIVAL_ORDER, *_QUOTE_COLUMNS),
            F.struct("close_time", *ARRIVAL_ORDER),
        )
        latest_df = quotes_df.groupBy("symbol").agg(
            latest_quote.alias("quote"), F.sum("messages").alias("total")
        )
        return latest_df.select("symbol", "quote.*", F.col("total").alias("messages"))


class LiveCandles(StreamJob):
    """Maintains last-price candles per symbol and window, updating them when late tickers arrive.

    Candles are never final, so a state store would only duplicate the table. Each batch instead
    writes partial candles, which can be merged with earlier ones in any order.
    """

    _KEY = ["symbol", "window_start"]

    def __init__(
        self, spark: SparkSession, folder: str, length: timedelta = timedelta(hours=6)
    ):
        super().__init__(spark, folder)
        self._length = length
        self._combine = partial(combine_candles, keys=self._KEY)
        schema = f"symbol string, window_start timestamp, {PARTIAL_CANDLE_SCHEMA}"
        self._candles = DeltaTable(spark, f"{folder}/candles", schema, self._combine)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Convert each valid price to a partial candle with a single observation."""
        prices_df = filter_valid_prices(
            accepted_tickers(stream_df, ["close_time", "last_price"])
        )
        window_start = period_start("close_time", self._length)
        return to_partial_candles(prices_df.withColumn("window_start", window_start))

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Upsert the candle for each symbol and window in the batch."""
        self._candles.add(self._combine(batch_df), batch)

    def result(self) -> DataFrame:
        """Return the candles, with the number of ``messages`` aggregated into each."""
        candles_df = finalize_candles(self._candles.read(), self._KEY)
        return candles_df.withColumnRenamed("observations", "messages")


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all recorded messages and return the latest quote for each symbol."""
    return run_unordered_stream(PriceBoard, spark, data_dir)


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all recorded messages and return the six-hour candles."""
    return run_unordered_stream(LiveCandles, spark, data_dir)
