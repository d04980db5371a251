"""Streaming producer that archives and publishes each response as it arrives."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.jsontext import has_elements, is_json
from quotemill.operators.snapshots import split_snapshots
from quotemill.operators.tickers import encode_messages
from quotemill.sources.archive import Archive
from quotemill.sources.parquet import BatchTable
from quotemill.sources.tables import FETCHES, MESSAGES
from quotemill.sources.topics import FolderTopic, Sink
from quotemill.streaming.job import MicroBatch, StreamJob
from quotemill.streaming.replay import run_unordered_stream
from quotemill.workspace import cached, new_scratch_path

# Messages in a folder topic also include the ID of their source fetch.
_TOPIC_SCHEMA = f"{MESSAGES.schema}, fetch_id bigint"


class StreamingProducer(StreamJob):
    """Archives and publishes a stream of fetches, including reruns, and records them in a ledger."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive: Archive | None = None,
        topic: Sink | None = None,
    ):
        super().__init__(spark, folder)
        self.archive = archive or Archive(spark, f"{folder}/archive")
        self.topic = topic or FolderTopic(spark, f"{folder}/topic", _TOPIC_SCHEMA)
        schema = "fetch_id bigint, feed_id bigint, ds date, outcome string"
        self._ledger = BatchTable(spark, f"{folder}/ledger", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Add an ``outcome`` column that classifies each fetch by its payload."""
        payload = F.col("payload")
        outcome = (
            F.when(~is_json(payload), "refused")
            .when(has_elements(payload), "published")
            .otherwise("archived_only")
        )
        return stream_df.withColumn("outcome", outcome)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Archive the batch, then publish it using the batch name as an idempotency key."""
        outcome = F.col("outcome")
        with cached(batch_df):
            self.archive.land(batch_df.filter(outcome != "refused"), validated=True)
            snapshots_df = batch_df.filter(outcome == "published").select(
                "fetch_id", "feed_id", "payload"
            )
            self.topic.publish(
                encode_messages(split_snapshots(snapshots_df)), batch.name
            )
            self._ledger.append(batch_df, batch.name)

    def result(self) -> DataFrame:
        """Return the ledger, with ``in_archive`` flagging fetches that are still in the archive."""
        archived_df = self.archive.read().select(
            "fetch_id", F.lit(True).alias("in_archive")
        )
        return (
            self._ledger.read()
            .join(archived_df, "fetch_id", "left")
            .fillna({"in_archive": False})
        )


def with_message_counts(ledger_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Add a ``messages`` column to the producer's ledger with each fetch's topic message count."""
    joined_df = ledger_df.join(
        messages_df.groupBy("fetch_id").count(), "fetch_id", "left"
    )
    message_count = F.coalesce("count", F.lit(0)).alias("messages")
    return joined_df.select(
        "fetch_id", "feed_id", "ds", "outcome", message_count, "in_archive"
    )


def stream_publish_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming producer on the recorded fetches and return the outcome of each."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"), _TOPIC_SCHEMA)
    producer_factory = partial(StreamingProducer, topic=topic)
    ledger_df = run_unordered_stream(producer_factory, spark, data_dir, FETCHES)
    return with_message_counts(ledger_df, topic.read())
