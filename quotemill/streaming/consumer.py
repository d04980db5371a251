"""Consumer that parses topic messages into typed rows and appends them to the history table."""

import json
import logging
import uuid
from contextlib import ExitStack, nullcontext
from datetime import UTC, datetime
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.tickers import sorted_out
from quotemill.sources import files
from quotemill.sources.history import History, message_quarantine, parquet_history
from quotemill.sources.parquet import BatchTable
from quotemill.sources.topics import RecordedTopic, Source
from quotemill.streaming.job import MicroBatch, StreamJob
from quotemill.workspace import new_scratch_path

log = logging.getLogger(__name__)

ErrorPolicy = Literal["quarantine", "skip", "fail"]
StartPosition = Literal["latest", "earliest"]


class BatchAudit:
    """Audit table that records the start and outcome of every micro-batch attempt."""

    _SCHEMA = (
        "stream_id string, batch_id bigint, logged_at timestamp, status string, "
        "messages bigint, rows_rejected bigint, rows_written bigint, error_text string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def record(self, batch: MicroBatch, status: str, **details: int | str) -> None:
        """Log an audit entry and write it to its own JSON file, which avoids a Spark job."""
        level = logging.ERROR if status == "failed" else logging.INFO
        log.log(level, "batch %d %s %s", batch.batch_id, status, details or "")
        entry = {
            **vars(batch),
            "logged_at": datetime.now(UTC).isoformat(),
            "status": status,
        }
        path = f"{self.path}/{batch.name}-{status}-{uuid.uuid4().hex}.json"
        files.write_text(self.spark, path, json.dumps(entry | details))

    def read(self) -> DataFrame:
        """Return all audit entries."""
        files.make_folder(self.spark, self.path)
        return self.spark.read.schema(self._SCHEMA).json(self.path)


class SharedParseCache:
    """Caches each parsed micro-batch for reuse by multiple consumers until `close` is called.

    The consumers must run sequentially and receive the same messages for the same batch ID.
    """

    def __init__(self):
        self._caches = ExitStack()
        self._parsed: dict[int, tuple[DataFrame, DataFrame]] = {}

    def of(self, batch_df: DataFrame, batch: MicroBatch) -> tuple[DataFrame, DataFrame]:
        """Return the tickers and invalid messages, parsing ``batch_df`` only on a cache miss."""
        if batch.batch_id not in self._parsed:
            self._parsed[batch.batch_id] = self._caches.enter_context(
                sorted_out(batch_df)
            )
        return self._parsed[batch.batch_id]

    def close(self) -> None:
        """Release the cached batches. A batch that is requested again is reparsed."""
        self._parsed.clear()
        self._caches.close()


class Consumer(StreamJob):
    """Appends every ticker with a symbol to ``history``, including duplicates and late data.

    Other messages go to the ``rejected`` table. ``on_error`` controls how a failed history write is
    handled: ``quarantine`` saves the batch to ``failed_rows`` and continues, ``skip`` drops it and
    continues, and ``fail`` stops the job so that the batch is retried on restart.

    Consumers that read the same micro-batches can share a ``parse_cache``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: History | None = None,
        on_error: ErrorPolicy = "quarantine",
        parse_cache: SharedParseCache | None = None,
    ):
        if on_error not in get_args(ErrorPolicy):
            raise ValueError(
                f"on_error must be one of {get_args(ErrorPolicy)}, not {on_error!r}"
            )
        super().__init__(spark, folder)
        self.on_error = on_error
        self.history = history or parquet_history(spark, f"{folder}/history")
        self.rejected = message_quarantine(spark, f"{folder}/rejected")
        self.failed_rows = parquet_history(
            spark,
            f"{folder}/failed",
            envelope=["msg_offset", "feed_id", "published_at"],
        )
        self.audit = BatchAudit(spark, f"{folder}/audit")
        self._shared = parse_cache

    def consume(
        self,
        source: Source,
        start_from: StartPosition = "latest",
        until_drained: bool = False,
        trigger_interval: str = "0 seconds",
        now: datetime | None = None,
    ) -> StreamingQuery:
        """Start or resume consuming ``source``.

        ``latest`` skips messages published before ``now``, which defaults to the current time. The
        start position is fixed on the first run, so a restart also reads messages published during
        downtime.
        """
        self.history.create()
        messages_df = source.subscribe(self._first_position(start_from, now))
        return self.start(messages_df, until_drained, trigger_interval)

    def load(self, source: Source, name: str | None = None) -> None:
        """Process all retained messages as one batch. Pass ``name`` to make reruns idempotent."""
        self.history.create()
        self.process(
            source.read(),
            MicroBatch(files.validate_folder_name(name or uuid.uuid4().hex), 0),
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Quarantine invalid messages, append the rest to history and audit the outcome."""
        self.audit.record(batch, "started")
        parse_context = (
            nullcontext(self._shared.of(batch_df, batch))
            if self._shared
            else sorted_out(batch_df)
        )
        with parse_context as (tickers_df, invalid_df):
            rejected_count = self.rejected.append(invalid_df, batch.name)
            try:
                written_count = self.history.append(tickers_df, batch.name)
            except Exception as error:
                # Stopping the query also interrupts the write. Re-raise to avoid committing the batch.
                if self.is_stopping(batch):
                    raise
                counts = {
                    "messages": rejected_count + tickers_df.count(),
                    "rows_rejected": rejected_count,
                }
                self.audit.record(
                    batch, "failed", **counts, **_failure_audit_fields(error)
                )
                if self.on_error == "fail":
                    raise
                if self.on_error == "quarantine":
                    self.failed_rows.append(tickers_df, batch.name)
            else:
                counts = {
                    "messages": rejected_count + written_count,
                    "rows_rejected": rejected_count,
                }
                self.audit.record(
                    batch, "written", **counts, rows_written=written_count
                )

    def retry_failed(self) -> int:
        """Append pending quarantined batches to history and return the number retried."""
        return retry_quarantined(self.failed_rows, self.history, self.audit)

    def result(self) -> DataFrame:
        """Return the history table."""
        return self.history.read()

    def _first_position(
        self, start_from: StartPosition, now: datetime | None
    ) -> datetime | None:
        """Return the starting publish time persisted by the first run, or None for ``earliest``."""
        if start_from not in get_args(StartPosition):
            raise ValueError(
                f"start_from must be 'latest' or 'earliest', not {start_from!r}"
            )
        requested = (
            (now or datetime.now(UTC)).isoformat()
            if start_from == "latest"
            else start_from
        )
        position = files.write_if_absent(
            self.spark, f"{self.folder}/start-position", requested
        )
        return None if position == "earliest" else datetime.fromisoformat(position)


def retry_quarantined(
    quarantine: BatchTable, history: History, audit: BatchAudit
) -> int:
    """Append pending batches from ``quarantine`` to ``history`` and return the number retried.

    A batch is marked ``retried`` only after its rows are written. It keeps its original name, so
    rerunning a retry that was interrupted between those steps creates no duplicates, provided that
    history writes are idempotent by batch name.
    """
    batch_name_col = F.concat_ws("-", "stream_id", "batch_id").alias("batch")
    completed_df = (
        audit.read()
        .filter(F.col("status").isin("written", "retried"))
        .select(batch_name_col)
    )
    quarantined_df = quarantine.read_labelled()
    pending_df = (
        quarantined_df.select("batch").distinct().join(completed_df, "batch", "anti")
    )
    retried_count = 0
    for (batch_name,) in pending_df.toLocalIterator():
        stream_id, _, batch_id = batch_name.rpartition("-")
        batch = MicroBatch(stream_id, int(batch_id))
        try:
            written_count = history.append(
                quarantined_df.filter(F.col("batch") == batch_name), batch_name
            )
        except Exception as error:
            audit.record(batch, "failed", **_failure_audit_fields(error))
            raise
        audit.record(batch, "retried", rows_written=written_count)
        retried_count += 1
    return retried_count


def _failure_audit_fields(error: Exception) -> dict[str, int | str]:
    error_text = f"{type(error).__name__}: {error}".partition("\n\tat ")[0]
    return {"rows_written": 0, "error_text": error_text}


def ticker_etl(
    spark: SparkSession,
    data_dir: str,
    source: Source | None = None,
    history: History | None = None,
    folder: str | None = None,
    on_error: ErrorPolicy = "fail",
) -> DataFrame:
    """Stream all messages into the typed 21-column history table, and return that table.

    By default, recorded messages are written to a new Parquet table. Pass a `KafkaTopic` as
    ``source``, a `JdbcHistory` as ``history`` and a persistent ``folder`` to run against live
    systems. By default a failed write stops the job, so the returned table is never missing a batch.
    """
    consumer = Consumer(
        spark, folder or new_scratch_path(spark, "consumer"), history, on_error
    )
    source = source or RecordedTopic(spark, data_dir)
    consumer.consume(source, "earliest", until_drained=True).awaitTermination()
    return consumer.result()


def ticker_etl_batch(
    spark: SparkSession,
    data_dir: str,
    source: Source | None = None,
    history: History | None = None,
) -> DataFrame:
    """Build the same history as `ticker_etl` with a single batch load instead of a stream."""
    consumer = Consumer(
        spark, new_scratch_path(spark, "consumer"), history, on_error="fail"
    )
    consumer.load(source or RecordedTopic(spark, data_dir))
    return consumer.result()


def start_from_latest(
    spark: SparkSession,
    data_dir: str,
    first_start: datetime = datetime(2025, 2, 4, tzinfo=UTC),
    start_from: StartPosition = "latest",
) -> DataFrame:
    """Return the history, with offsets, of a consumer that first subscribed at ``first_start``."""
    folder = new_scratch_path(spark, "consumer")
    history = parquet_history(spark, f"{folder}/history", ["msg_offset"])
    consumer = Consumer(spark, folder, history, on_error="fail")
    source = RecordedTopic(spark, data_dir)
    consumer.consume(
        source, start_from, until_drained=True, now=first_start
    ).awaitTermination()
    return consumer.result()
