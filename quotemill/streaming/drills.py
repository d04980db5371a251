"""Failure drills: run the real consumer on recorded messages while injecting sink failures.

Teams can use them with their own data and storage to check which rows each error policy retains
and that a restart neither loses nor duplicates messages.
"""

from collections.abc import Sequence
from contextlib import closing, suppress
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import utc_week
from quotemill.schema import HISTORY_COLUMNS
from quotemill.sources import files
from quotemill.sources.history import parquet_history
from quotemill.sources.tables import MESSAGES
from quotemill.streaming.consumer import Consumer, ErrorPolicy, SharedParseCache
from quotemill.streaming.replay import Replay, time_slice_index
from quotemill.workspace import new_scratch_path


class FaultInjectingHistory:
    """A Parquet history table, with offsets, that can simulate write failures.

    While ``unreachable`` is set, every write fails with a file system error. While ``crashing`` is
    set, writes complete and then raise, simulating a crash immediately after the write.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.unreachable = False
        self.crashing = False
        self.table = parquet_history(spark, f"{folder}/history", ["msg_offset"])
        files.write_text(
            spark, f"{folder}/obstacle", "A table cannot be created below a file."
        )
        self._blocked = parquet_history(
            spark, f"{folder}/obstacle/history", ["msg_offset"]
        )

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.table.create()

    def append(self, df: DataFrame, batch_name: str) -> int:
        """Append a batch, injecting any failure that is enabled."""
        written_count = (self._blocked if self.unreachable else self.table).append(
            df, batch_name
        )
        if self.crashing:
            raise ConnectionAbortedError(
                "stopped between the write and its acknowledgement"
            )
        return written_count

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self.table.read()


def ticker_etl_restart(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2025, 2, 6, tzinfo=UTC),
) -> DataFrame:
    """Return the history, with offsets, after a crash at ``stop_at`` and a later restart.

    The first run crashes after writing its last micro-batch but before committing it. The restart
    reprocesses that batch, overwriting its earlier output, and then catches up on the backlog.
    """
    boundaries = [stop_at - timedelta(days=1), stop_at]
    replay = Replay(
        MESSAGES.spread(spark, data_dir),
        time_slice_index(F.col("published_at"), boundaries),
    )
    slices_before_stop = [
        slice_index for slice_index in replay.slices if slice_index < len(boundaries)
    ]
    consumer = _create_drill_consumer(spark, "fail")
    for slice_index in replay.arrivals():
        if slice_index in slices_before_stop:
            consumer.history.crashing = slice_index == slices_before_stop[-1]
            _await_expected_outcome(
                consumer.start(replay.stream, until_drained=True),
                consumer.history.crashing,
            )
    consumer.history.crashing = False
    consumer.drain(replay.stream)
    return consumer.result()


def batch_error_isolation(
    spark: SparkSession,
    data_dir: str,
    outage_from: datetime = datetime(2025, 2, 3, tzinfo=UTC),
    outage_until: datetime = datetime(2025, 2, 10, tzinfo=UTC),
    policies: Sequence[ErrorPolicy] = ("skip", "quarantine", "fail"),
) -> DataFrame:
    """Report where each error policy stores each ticker when history is down for one micro-batch.

    One consumer per policy reads the messages before, during and after the outage. ``stored_in``
    is ``history`` or ``quarantine``; a dropped ticker has no row.
    """
    slice_col = time_slice_index(F.col("published_at"), [outage_from, outage_until])
    replay = Replay(MESSAGES.spread(spark, data_dir), slice_col)
    parse_cache = SharedParseCache()
    consumers = [
        _create_drill_consumer(spark, policy, parse_cache) for policy in policies
    ]
    for slice_index in replay.arrivals():
        in_outage = slice_index == 1
        # Clear the cache after each slice so a restart must recover its batch from its own checkpoint.
        with closing(parse_cache):
            for consumer in consumers:
                consumer.history.unreachable = in_outage
                query = consumer.start(replay.stream, until_drained=True)
                _await_expected_outcome(
                    query, must_fail=in_outage and consumer.on_error == "fail"
                )
    with closing(parse_cache):
        for consumer in consumers:
            if consumer.history.unreachable:
                consumer.history.unreachable = False
                consumer.drain(replay.stream)
    return reduce(DataFrame.unionByName, map(_get_message_locations, consumers))


def batch_audit(
    spark: SparkSession, data_dir: str, failing_batch: int = 1
) -> DataFrame:
    """Return the audit table after replaying weekly micro-batches and skipping one that fails."""
    replay = Replay(
        MESSAGES.spread(spark, data_dir), F.unix_date(utc_week("published_at"))
    )
    consumer = _create_drill_consumer(spark, "skip")
    for batch_id, _ in enumerate(replay.arrivals()):
        consumer.history.unreachable = batch_id == failing_batch
        consumer.drain(replay.stream)
    return consumer.audit.read().drop("stream_id", "logged_at")


def quarantine_retry(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[datetime] = tuple(
        datetime(2025, 2, day, tzinfo=UTC) for day in (1, 6, 11)
    ),
    failing_slices: Sequence[int] = (1, 2),
) -> DataFrame:
    """Return the history after an outage and an interrupted retry of the quarantined batches.

    Messages are split at ``boundaries`` into one micro-batch per time slice, and ``failing_slices``
    are quarantined. The first retry crashes between an append and its audit entry; the second
    succeeds. Each row includes its ``batch_no`` and whether it was ``retried``.
    """
    replay = Replay(
        MESSAGES.spread(spark, data_dir),
        time_slice_index(F.col("published_at"), boundaries),
    )
    consumer = _create_drill_consumer(spark, "quarantine")
    history = consumer.history
    for slice_index in replay.arrivals():
        history.unreachable = slice_index in failing_slices
        consumer.drain(replay.stream)
    history.unreachable, history.crashing = False, True
    with suppress(ConnectionAbortedError):
        consumer.retry_failed()
    history.crashing = False
    consumer.retry_failed()

    # Empty time slices produce no micro-batch, so batch IDs index only the non-empty slices.
    batches = consumer.audit.read().groupBy(
        F.concat_ws("-", "stream_id", "batch_id").alias("batch"),
        F.get(F.lit(replay.slices).cast("array<int>"), "batch_id").alias("batch_no"),
    )
    batches = batches.agg(F.bool_or(F.col("status") == "retried").alias("retried"))
    # Safe to broadcast: there is only one row per time slice.
    history_df = history.table.read_labelled().join(F.broadcast(batches), "batch")
    return history_df.select("msg_offset", "batch_no", "retried", *HISTORY_COLUMNS)


def _create_drill_consumer(
    spark: SparkSession,
    on_error: ErrorPolicy,
    parse_cache: SharedParseCache | None = None,
) -> Consumer:
    folder = new_scratch_path(spark, "drill")
    return Consumer(
        spark, folder, FaultInjectingHistory(spark, folder), on_error, parse_cache
    )


def _await_expected_outcome(query: StreamingQuery, must_fail: bool) -> None:
    """Wait for a bounded query and check that it fails if and only if ``must_fail`` is set."""
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not must_fail:
            raise
    else:
        if must_fail:
            raise RuntimeError(
                "the consumer carried on after a failure that should stop it"
            )


def _get_message_locations(consumer: Consumer) -> DataFrame:
    def tag_location(location: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(consumer.on_error).alias("policy"),
            "msg_offset",
            F.lit(location).alias("stored_in"),
            "symbol",
            "close_time",
            "last_price",
        )

    quarantined_df = tag_location("quarantine", consumer.failed_rows.read())
    return tag_location("history", consumer.history.read()).unionByName(quarantined_df)
