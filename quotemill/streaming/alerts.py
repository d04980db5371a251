"""Alerts for price jumps and trend reversals."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import period_number
from quotemill.operators.segments import with_preceding_min
from quotemill.operators.tickers import accepted_tickers
from quotemill.schema import ARRIVAL_ORDER, history_schema
from quotemill.sources.parquet import BatchTable
from quotemill.streaming.deltas import DeltaTable
from quotemill.streaming.job import MicroBatch, StreamJob
from quotemill.streaming.replay import run_ordered_replay
from quotemill.workspace import cached

_QUOTE_COLUMNS = ["close_time", "last_price", "trend"]
_SYMBOL_BUCKETS = 2**20
_ALERT_SCHEMA = (
    "msg_offset bigint, symbol string, close_time timestamp, last_price decimal(20,8), "
    "previous_price decimal(20,8), trend boolean, jumped boolean, turned boolean"
)


class PriceAlerts(StreamJob):
    """Detects price jumps and trend reversals by comparing each quote with the one it replaces.

    A message replaces its symbol's current quote only if its close time is later. To avoid
    processing each symbol's messages sequentially, the job derives the same pairs from a rule that
    can be evaluated in parallel: a quote's successor is the earliest-arriving quote with a later
    close time, and a quote became current only if it arrived before its successor.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_jump: Decimal = Decimal("0.05")
    ):
        super().__init__(spark, folder)
        self._min_jump = min_jump
        self._bucket = F.pmod(F.xxhash64("symbol"), _SYMBOL_BUCKETS)
        schema = history_schema(["symbol", *_QUOTE_COLUMNS])
        self._current = DeltaTable(
            spark, f"{folder}/quotes", schema, self._newest, self._bucket
        )
        self._alerts = BatchTable(spark, f"{folder}/alerts", _ALERT_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the quotes with a non-null close time and a positive price."""
        is_valid = F.col("close_time").isNotNull() & (F.col("last_price") > 0)
        quotes = accepted_tickers(stream, _QUOTE_COLUMNS).filter(is_valid)
        return quotes.select("symbol", *ARRIVAL_ORDER, *_QUOTE_COLUMNS)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Append the batch's alerts and store the latest quote for each symbol in the batch."""
        with cached(batch_df):
            state_df = self._current.before(batch, batch_df.select(self._bucket))
            current_quotes = self._newest(
                state_df.join(batch_df.select("symbol").distinct(), "symbol", "semi")
            )
            # Stored quotes have null arrival columns, so they sort before every new message.
            candidates = (
                batch_df.unionByName(current_quotes, allowMissingColumns=True)
                .groupBy("symbol", "close_time")
                .agg(F.min(F.struct(*ARRIVAL_ORDER, *_QUOTE_COLUMNS)).alias("quote"))
                .withColumn("segment", -period_number("close_time", timedelta(days=7)))
            )
            with cached(candidates):
                quote = F.col("quote")
                order_by = [F.desc("close_time")]
                pairs = with_preceding_min(
                    candidates, ["symbol"], order_by, quote, "next"
                )
                self._alerts.append(self._alerts_among(pairs), batch.name)
                self._current.add(
                    self._newest(candidates.select("symbol", "quote.*")), batch
                )

    def result(self) -> DataFrame:
        """Return all alerts."""
        return self._alerts.read()

    @staticmethod
    def _newest(quotes: DataFrame) -> DataFrame:
        latest_quote = F.max(F.struct(*_QUOTE_COLUMNS)).alias("newest")
        return quotes.groupBy("symbol").agg(latest_quote).select("symbol", "newest.*")

    def _alerts_among(self, pairs: DataFrame) -> DataFrame:
        prev_quote = F.col("quote")
        next_quote = F.col("next")
        abs_price_change = F.abs(next_quote["last_price"] - prev_quote["last_price"])
        transitions = pairs.filter(prev_quote < next_quote).select(
            "symbol",
            "next.*",
            prev_quote["last_price"].alias("previous_price"),
            (abs_price_change >= prev_quote["last_price"] * self._min_jump).alias(
                "jumped"
            ),
            (next_quote["trend"] != prev_quote["trend"]).alias("turned"),
        )
        return transitions.filter(F.col("jumped") | F.col("turned"))


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded messages and return alerts for 5% or larger moves and trend reversals."""
    return run_ordered_replay(PriceAlerts, spark, data_dir)
