"""Reconcile the topic with the consumer batch log to recover lost messages and measure lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.times import micros_between, utc_date
from quotemill.operators.coverage import (
    with_min_over_covering_ranges,
    with_coverage_flags,
)
from quotemill.operators.segments import compute_order_statistics
from quotemill.operators.tickers import sorted_out
from quotemill.schema import history_schema
from quotemill.sources.history import message_quarantine
from quotemill.sources.parquet import BatchTable
from quotemill.sources.tables import BATCH_LOG, MESSAGES
from quotemill.workspace import materialize, new_scratch_path

_OFFSET_RANGE_ARGS = (["feed_id"], "msg_offset", "first_offset", "last_offset")


def find_lost_messages(messages: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Return messages that no batch wrote, with the ``cause``: failed, interrupted or never_read.

    Only offsets are compared with the log; payloads are joined back for the lost messages.
    """
    statuses = {
        name: F.col("status") == name for name in ("started", "written", "failed")
    }
    offsets = messages.select("msg_offset", "feed_id")
    lost = with_coverage_flags(
        offsets, batch_log, *_OFFSET_RANGE_ARGS, statuses
    ).filter(~F.col("written"))
    cause = F.when(F.col("failed"), "failed").when(F.col("started"), "interrupted")
    causes = lost.select("msg_offset", cause.otherwise("never_read").alias("cause"))
    return messages.join(causes, "msg_offset")


class Recovery:
    """A table of recovered history rows and its quarantine table, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        provenance = history_schema(["msg_offset"]).add("cause", "string")
        schema = StructType([*provenance, *history_schema()])
        self.history = BatchTable(spark, f"{folder}/history", schema)
        self.rejected = message_quarantine(spark, f"{folder}/rejected")

    def run(self, messages: DataFrame, batch_log: DataFrame) -> None:
        """Parse and load only the lost messages that no previous recovery run has loaded."""
        lost = find_lost_messages(messages, batch_log)
        # The quarantine is written first, so each history batch marks a completed run.
        completed_batches = self.history.batches()
        for table in (self.rejected, self.history) if completed_batches else ():
            loaded = table.read_labelled().filter(
                F.col("batch").isin(completed_batches)
            )
            loaded_offsets = materialize(loaded.select("msg_offset"), "loaded")
            lost = lost.join(loaded_offsets, "msg_offset", "anti")
        with sorted_out(lost) as (tickers, rejected):
            self.rejected.append(rejected, f"recovery-{len(completed_batches)}")
            self.history.append(tickers, f"recovery-{len(completed_batches)}")


def compute_lag_percentiles(messages: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Count messages written to history and compute exact lag percentiles per feed and day."""
    lag_micros = micros_between("published_at", "written_at")
    written_batches = batch_log.filter(F.col("status") == "written").select(
        "feed_id", "first_offset", "last_offset", F.col("logged_at").alias("written_at")
    )
    metadata = messages.select("msg_offset", "feed_id", "published_at")
    lags = with_min_over_covering_ranges(
        metadata, written_batches, *_OFFSET_RANGE_ARGS
    ).select(
        "feed_id",
        utc_date("published_at").alias("publish_date"),
        F.call_function("div", lag_micros, F.lit(1000)).alias("lag_ms"),
    )
    ranks = {
        "p50_ms": lambda count: F.ceil(count / 2),
        "p95_ms": lambda count: F.ceil(count * 95 / 100),
        "max_ms": lambda count: count,
    }
    statistics = compute_order_statistics(
        lags, ["feed_id", "publish_date"], "lag_ms", ranks
    )
    return statistics.withColumnsRenamed(
        {"row_count": "messages", "value_count": "delivered"}
    )


def lost_message_replay(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the messages that previous consumer runs lost, and return the recovered table."""
    recovery = Recovery(spark, folder or new_scratch_path(spark, "recovery"))
    recovery.run(MESSAGES.read(spark, data_dir), BATCH_LOG.read(spark, data_dir))
    return recovery.history.read()


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery counts and the p50, p95 and maximum lag per feed and day."""
    return compute_lag_percentiles(
        MESSAGES.read(spark, data_dir), BATCH_LOG.read(spark, data_dir)
    )
