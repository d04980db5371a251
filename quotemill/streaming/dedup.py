"""Streaming deduplication of tickers from snapshots that are published more than once."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import period_number
from quotemill.operators.tickers import sorted_out
from quotemill.schema import ARRIVAL_ORDER, HISTORY_COLUMNS, history_schema
from quotemill.sources.history import message_quarantine
from quotemill.streaming.deltas import DeltaTable
from quotemill.streaming.job import MicroBatch, StreamJob
from quotemill.streaming.replay import run_ordered_replay

_KEY = ["symbol", "close_time"]
_OUTPUT_COLUMNS = ["msg_offset", *HISTORY_COLUMNS]
_SYMBOL_BUCKETS = 16


class FirstArrivals(StreamJob):
    """Deduplicates messages by symbol and close time, keeping the first to arrive.

    Duplicates can arrive arbitrarily late, so keys cannot be expired by a watermark. The output
    table serves as the state: each batch reads only the keys in its own hours and symbol buckets.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        hour = period_number("close_time", timedelta(hours=1))
        self._cluster = hour * _SYMBOL_BUCKETS + F.pmod(
            F.xxhash64("symbol"), _SYMBOL_BUCKETS
        )
        schema = history_schema(_OUTPUT_COLUMNS)
        self._history = DeltaTable(
            spark, f"{folder}/history", schema, cluster=self._cluster
        )
        self.rejected = message_quarantine(spark, f"{folder}/rejected")

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Quarantine messages without a deduplication key and append tickers with a new key."""
        value_columns = [name for name in _OUTPUT_COLUMNS if name not in _KEY]
        first_record = F.min_by(
            F.struct(*value_columns), F.struct(*ARRIVAL_ORDER)
        ).alias("first")
        with sorted_out(batch_df, require_time=True) as (tickers_df, invalid_df):
            self.rejected.append(invalid_df, batch.name)
            existing_df = self._history.before(batch, tickers_df.select(self._cluster))
            deduplicated_df = (
                tickers_df.groupBy(_KEY).agg(first_record).select(*_KEY, "first.*")
            )
            self._history.add(deduplicated_df.join(existing_df, _KEY, "anti"), batch)

    def result(self) -> DataFrame:
        """Return the deduplicated history with message offsets."""
        return self._history.read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history row of the first recorded message for each symbol and close time."""
    return run_ordered_replay(FirstArrivals, spark, data_dir)
