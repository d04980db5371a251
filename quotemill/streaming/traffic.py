"""Streaming metrics for topic traffic: market breadth, publish bursts and hot symbols."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.times import to_micros, micros_between, period_number
from quotemill.operators.tickers import (
    accepted_tickers,
    decode_messages,
    parse_typed_tickers,
)
from quotemill.sources.parquet import BatchTable, PartitionedTable
from quotemill.streaming.deltas import DeltaTable
from quotemill.streaming.job import MicroBatch, StateTable, StreamJob
from quotemill.streaming.replay import run_ordered_replay, run_unordered_stream
from quotemill.workspace import cached


class SlidingBreadth(StreamJob):
    """Counts rising tickers per feed in 24-hour publish-time windows that slide every six hours.

    Only counts per six-hour bucket are stored; each window sums four buckets. There is no
    watermark, so no message is dropped, regardless of any producer's clock skew.
    """

    _STEP = timedelta(hours=6)
    _STEPS_PER_WINDOW = 4

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "feed_id bigint, step bigint, tickers bigint, rising bigint"
        self._counts = DeltaTable(spark, f"{folder}/counts", schema, self._summed)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Map each accepted message to its time bucket with a count of one."""
        return accepted_tickers(stream, ["trend"]).select(
            "feed_id",
            period_number("published_at", self._STEP).alias("step"),
            F.lit(1).alias("tickers"),
            F.col("trend").cast("int").alias("rising"),
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Aggregate the micro-batch and add it to the stored counts."""
        self._counts.add(self._summed(batch_df), batch)

    def result(self) -> DataFrame:
        """Return all windows, including incomplete ones, with their share of rising tickers."""
        step = F.col("step")
        window_start_steps = F.explode(
            F.sequence(step - self._STEPS_PER_WINDOW + 1, step)
        )
        return self._summed(
            self._counts.read().withColumn("step", window_start_steps)
        ).select(
            "feed_id",
            F.timestamp_seconds(step * self._STEP.seconds).alias("window_start"),
            "tickers",
            "rising",
            (F.col("rising") / F.col("tickers")).alias("rising_share"),
        )

    @staticmethod
    def _summed(counts_df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("tickers", "rising"))
        return counts_df.groupBy("feed_id", "step").agg(*sum_exprs)


class PublishBursts(StreamJob):
    """Sessionizes each feed into bursts (snapshot deliveries) with no gap above ``max_pause``.

    Messages must arrive in publish order. To reduce the shuffle for busy feeds, they are
    pre-aggregated into buckets of length ``max_pause``, which cannot span two bursts. Only each
    feed's latest burst can still grow; it is kept in state and written again when it changes.
    """

    _SCHEMA = (
        "feed_id bigint, burst_start timestamp, burst_end timestamp, "
        "messages bigint, rejected bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_pause: timedelta = timedelta(seconds=60),
    ):
        super().__init__(spark, folder)
        self._max_pause = max_pause
        self._last_bursts = StateTable(spark, f"{folder}/last-bursts", self._SCHEMA)
        self._versions = BatchTable(spark, f"{folder}/bursts", self._SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Map each message to a single-message burst."""
        return parse_typed_tickers(decode_messages(stream), []).select(
            "feed_id",
            F.col("published_at").alias("burst_start"),
            F.col("published_at").alias("burst_end"),
            F.lit(1).alias("messages"),
            F.col("symbol").isNull().cast("int").alias("rejected"),
            F.lit(True).alias("changed"),
            period_number("published_at", self._max_pause).alias("run"),
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Merge the micro-batch's partial bursts with each other and with the bursts in state."""
        state_df = self._last_bursts.before(batch).withColumn("changed", F.lit(False))
        feed_window = Window.partitionBy("feed_id").orderBy(
            "burst_start", "burst_end", "changed"
        )
        gap_micros = micros_between(F.lag("burst_end").over(feed_window), "burst_start")
        partial_bursts_df = (
            self._join_runs(batch_df)
            .unionByName(state_df)
            .withColumn("is_new", gap_micros > to_micros(self._max_pause))
            .withColumn("run", F.count_if("is_new").over(feed_window))
        )
        is_last = F.lead("burst_start").over(feed_window).isNull()
        with cached(
            self._join_runs(partial_bursts_df).withColumn("is_last", is_last)
        ) as bursts_df:
            self._versions.append(bursts_df.filter("changed"), batch.name)
            self._last_bursts.save(bursts_df.filter("is_last"), batch)

    def result(self) -> DataFrame:
        """Return the latest version of each burst, which is always its largest."""
        max_exprs = (
            F.max(name).alias(name) for name in ("burst_end", "messages", "rejected")
        )
        return self._versions.read().groupBy("feed_id", "burst_start").agg(*max_exprs)

    @staticmethod
    def _join_runs(partial_bursts_df: DataFrame) -> DataFrame:
        """Aggregate partial bursts into one burst per feed and ``run``."""
        return (
            partial_bursts_df.groupBy("feed_id", "run")
            .agg(
                F.min("burst_start").alias("burst_start"),
                F.max("burst_end").alias("burst_end"),
                F.sum("messages").alias("messages"),
                F.sum("rejected").alias("rejected"),
                F.max("changed").alias("changed"),
            )
            .drop("run")
        )


class HotSymbols(StreamJob):
    """Finds heavy hitters: symbols with at least ``min_share`` of all accepted messages.

    The only state is a frequent-items sketch and a counter. The sketch tracks 50 times the maximum
    number of hot symbols, which keeps its error below 10% of the threshold. The reporting cutoff
    is 90% of the threshold, so no hot symbol is missed and every reported one reaches at least 80%.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, min_share: float = 0.005):
        super().__init__(spark, folder)
        self._min_share = min_share
        schema = "symbol string, messages bigint, total_messages bigint, report string"
        self._report = PartitionedTable(
            spark, f"{folder}/hot-symbols", schema, "report"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Estimate the hot symbols over all messages accepted so far."""
        max_reported = math.ceil(1 / (0.8 * self._min_share))
        max_tracked = math.ceil(50 / self._min_share)
        top_k = F.call_function(
            "approx_top_k", "symbol", F.lit(max_reported), F.lit(max_tracked)
        )
        return (
            accepted_tickers(stream, [])
            .agg(top_k.alias("top"), F.count("*").alias("total_messages"))
            .select(F.inline("top").alias("symbol", "messages"), "total_messages")
            .filter(
                F.col("messages") >= 0.9 * self._min_share * F.col("total_messages")
            )
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Overwrite the stored report."""
        self._report.replace(batch_df.withColumn("report", F.lit("latest")), ["latest"])

    def result(self) -> DataFrame:
        """Return the hot symbols with their estimated message counts and the exact overall total."""
        return self._report.read().drop("report")


def stream_sliding_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rising tickers per feed and 24-hour window in the recorded messages."""
    return run_unordered_stream(SlidingBreadth, spark, data_dir)


def stream_publish_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publish bursts in the recorded messages, with total and rejected counts."""
    return run_ordered_replay(PublishBursts, spark, data_dir)


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which symbols account for at least 0.5% of the recorded tickers."""
    return run_unordered_stream(HotSymbols, spark, data_dir)
