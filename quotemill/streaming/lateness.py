"""Route late tickers to a separate output so that live views can skip them without data loss."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import to_micros, micros_between
from quotemill.operators.segments import with_balanced_segments, with_preceding_max
from quotemill.operators.tickers import accepted_tickers
from quotemill.schema import ARRIVAL_ORDER
from quotemill.sources.parquet import BatchTable
from quotemill.streaming.job import MicroBatch, StateTable, StreamJob
from quotemill.streaming.replay import run_ordered_replay
from quotemill.workspace import cached

_ROUTED_SCHEMA = (
    "msg_offset bigint, feed_id bigint, symbol string, close_time timestamp, "
    "high_mark timestamp, route string"
)


class LateRouter(StreamJob):
    """Routes each ticker to the ``on_time``, ``late`` or ``undated`` output.

    A ticker is late if it is more than ``allowed_lateness`` behind its feed's high-water mark, the
    maximum close time seen before it. Spark's built-in watermark is unsuitable: it is shared by all
    feeds, advances only between micro-batches and drops late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lateness: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder)
        self._grace = allowed_lateness
        self._marks = StateTable(
            spark, f"{folder}/marks", "feed_id bigint, close_time timestamp"
        )
        self._routes = BatchTable(spark, f"{folder}/routes", _ROUTED_SCHEMA, ["route"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the envelope, symbol and close time of accepted messages."""
        return accepted_tickers(stream_df, ["close_time"])

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Route the batch and save each feed's high-water mark for the next batch."""
        close_time = F.col("close_time")
        route = (
            F.when(close_time.isNull(), "undated")
            .when(
                micros_between(close_time, "high_mark") > to_micros(self._grace), "late"
            )
            .otherwise("on_time")
        )
        # Saved high-water marks have null arrival columns, so they sort before every message.
        seeded_df = batch_df.unionByName(
            self._marks.before(batch), allowMissingColumns=True
        )
        with cached(batch_df), cached(
            with_balanced_segments(seeded_df, ["feed_id"], ARRIVAL_ORDER)
        ) as segmented_df:
            running_max_df = with_preceding_max(
                segmented_df, ["feed_id"], ARRIVAL_ORDER, close_time, "high_mark"
            )
            tickers_df = running_max_df.filter(F.col("msg_offset").isNotNull())
            self._routes.append(tickers_df.withColumn("route", route), batch.name)
            high_water_marks_df = segmented_df.groupBy("feed_id").agg(
                F.max(close_time).alias("close_time")
            )
            self._marks.save(high_water_marks_df, batch)

    def result(self) -> DataFrame:
        """Return the tickers from all three outputs, each with its ``high_mark`` and ``route``."""
        return self._routes.read()


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return the route assigned to each ticker."""
    return run_ordered_replay(LateRouter, spark, data_dir)
