"""Topics of unkeyed JSON messages, backed by Kafka or a folder.

Readers always see the columns ``msg_offset, feed_id, published_at, value``.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotemill.sources import files
from quotemill.sources.tables import MESSAGES, get_target_batch_bytes

# Kafka offsets are only unique per partition, so the partition ID is packed above these bits.
_OFFSET_BITS = 48
_MESSAGES_PER_CORE = 500_000


class Source(Protocol):
    """A message source for consumers."""

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""

    def subscribe(self, since: datetime | None = None) -> DataFrame:
        """Stream messages published at or after ``since``, or all messages if it is None."""


class Sink(Protocol):
    """A message sink for producers."""

    def publish(self, messages: DataFrame, idempotency_key: str | None = None) -> None:
        """Publish one message per ``value`` and block until all are stored.

        ``idempotency_key`` identifies the batch so that a topic can detect duplicate deliveries.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with the feed ID in a record header. Requires Spark's Kafka connector."""

    spark: SparkSession
    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame, idempotency_key: str | None = None) -> None:
        """Publish messages with at-least-once semantics. ``idempotency_key`` is ignored."""
        writer = to_kafka_records(messages).write.format("kafka")
        writer.options(**self._connection(), topic=self.name).save()

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""
        reader = self.spark.read.format("kafka").options(**self.reader_options())
        return from_kafka_records(reader.load())

    def subscribe(self, since: datetime | None = None) -> DataFrame:
        """Stream messages published at or after ``since``, or all messages if it is None."""
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(since)
        )
        return from_kafka_records(reader.load())

    def reader_options(self, since: datetime | None = None) -> dict[str, str]:
        """Return the connector options for reading this topic starting at ``since``.

        Unless overridden by ``options``, even a single-partition topic is parsed on all cores,
        and a backlog is consumed in micro-batches of bounded size.
        """
        cores = self.spark.sparkContext.defaultParallelism
        start_options = {"startingOffsets": "earliest"}
        if since:
            start_options = {
                "startingTimestamp": str(int(since.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            "subscribe": self.name,
            "includeHeaders": "true",
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(cores * _MESSAGES_PER_CORE),
            **start_options,
            **self._connection(),
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka records, with a ``feed_id`` header if available."""
    if "feed_id" not in messages.columns:
        return messages.select("value")
    feed_id = F.col("feed_id").cast("string").cast("binary")
    header = F.struct(F.lit("feed_id").alias("key"), feed_id.alias("value"))
    return messages.select("value", F.array(header).alias("headers"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. A missing or invalid ``feed_id`` header defaults to 0."""
    header = F.get(F.filter("headers", lambda entry: entry["key"] == "feed_id"), 0)
    feed_id = header["value"].cast("string").try_cast("long")
    base_offset = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS)
    return records.select(
        (base_offset + F.col("offset")).alias("msg_offset"),
        F.coalesce(feed_id, F.lit(0)).alias("feed_id"),
        F.col("timestamp").alias("published_at"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files, for use without a broker.

    Each batch is written to a hidden staging folder and then renamed into place, so readers never
    see a failed or partial write. Columns beyond the message envelope are also stored, and can be
    read back with a wider ``schema``.
    """

    spark: SparkSession
    path: str
    schema: str = MESSAGES.schema

    def publish(self, messages: DataFrame, idempotency_key: str | None = None) -> None:
        """Write the messages, unless a batch with this ``idempotency_key`` already exists.

        Messages get unique, increasing offsets, which may have gaps. All messages in a batch share
        one ``published_at`` timestamp.
        """
        target_path = f"{self.path}/{files.validate_folder_name(idempotency_key or uuid.uuid4().hex)}"
        if files.exists(self.spark, target_path):
            return
        start_offset = self._next_offset()
        metadata_columns = {
            "msg_offset": F.monotonically_increasing_id() + start_offset,
            "published_at": F.current_timestamp(),
        }
        observation = Observation()
        staging_path = f"{self.path}/_pending-{uuid.uuid4().hex}"
        end_offset = F.coalesce(F.max("msg_offset") + 1, F.lit(start_offset)).alias(
            "end"
        )
        messages.withColumns(metadata_columns).observe(
            observation, end_offset
        ).write.parquet(staging_path)
        files.write_text(self.spark, self._offset_file, str(observation.get["end"]))
        files.move(self.spark, staging_path, target_path)

    def read(self) -> DataFrame:
        """Read all messages as a batch."""
        return self._open(self.spark.read)

    def subscribe(self, since: datetime | None = None) -> DataFrame:
        """Stream messages published at or after ``since``, or all messages if it is None."""
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", get_target_batch_bytes(self.spark)
        )
        return _filter_published_since(self._open(reader), since)

    @property
    def _offset_file(self) -> str:
        return f"{self.path}/_next-offset"

    def _next_offset(self) -> int:
        """Return the next offset, recovering it from the data if a crash left its file empty."""
        if not files.exists(self.spark, self._offset_file):
            return 0
        if stored_offset := files.read_text(self.spark, self._offset_file):
            return int(stored_offset)
        return self.read().agg(F.max("msg_offset") + 1).first()[0] or 0

    def _open(self, reader) -> DataFrame:
        files.make_folder(self.spark, self.path)
        return (
            reader.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )


@dataclass(frozen=True)
class RecordedTopic:
    """A read-only topic backed by the table of recorded messages in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def read(self) -> DataFrame:
        """Read all messages as a batch."""
        return MESSAGES.spread(self.spark, self.data_dir)

    def subscribe(self, since: datetime | None = None) -> DataFrame:
        """Stream messages published at or after ``since``, or all messages if it is None."""
        return _filter_published_since(
            MESSAGES.stream(self.spark, self.data_dir), since
        )


def _filter_published_since(messages: DataFrame, since: datetime | None) -> DataFrame:
    return messages.filter(F.col("published_at") >= since) if since else messages
