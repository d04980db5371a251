"""The daily producer: archive the responses, then publish their tickers from the archive."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.lookup import join_lookup
from quotemill.operators.snapshots import extract_elements_at_positions, split_snapshots
from quotemill.operators.tickers import (
    filter_accepted_tickers,
    accepted_tickers,
    decode_messages,
    encode_messages,
    history_messages,
    parse_typed_tickers,
)
from quotemill.plans.capture import archive_recorded_fetches
from quotemill.sources.archive import Archive
from quotemill.sources.history import History
from quotemill.sources.tables import HISTORY, MESSAGES
from quotemill.sources.topics import FolderTopic, Sink
from quotemill.streaming.consumer import Consumer
from quotemill.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)


def publish_archived_snapshots(
    archive: Archive,
    topic: Sink,
    start_date: date | None = None,
    end_date: date | None = None,
    delivery_id: str | None = None,
) -> DataFrame:
    """Publish one message per snapshot element from ``start_date`` to ``end_date``, inclusive.

    Returns the feeds and dates whose snapshot produced no messages (empty or an error object).
    """
    if (
        start_date
        and end_date
        and (missing_dates := archive.missing_dates(start_date, end_date))
    ):
        log.warning("no feed has a snapshot for %s", ", ".join(map(str, missing_dates)))
    snapshots = archive.read(start_date, end_date)
    records = split_snapshots(snapshots.select("feed_id", "ds", "payload"))
    topic.publish(encode_messages(records), delivery_id)

    skipped = snapshots.filter(~F.col("has_elements")).select("feed_id", "ds")
    count, latest = skipped.agg(F.count("*"), F.max(F.struct("ds", "feed_id"))).first()
    if count:
        log.warning(
            "%d archived snapshots gave no message, last on %s (feed %d)",
            count,
            *latest,
        )
    return skipped


def republish_missing_tickers(
    snapshots: DataFrame, messages: DataFrame, topic: Sink
) -> None:
    """Publish the distinct tickers in archived ``snapshots`` that are missing from ``messages``.

    Tickers are matched on feed, symbol and close time. The JSON of the missing ones is looked up
    afterwards by array position, which keeps it out of the comparison's shuffle.
    """
    ticker_keys = ["feed_id", "symbol", "close_time"]
    snapshot_keys = ["feed_id", "ds"]
    snapshots = snapshots.select(*snapshot_keys, "payload")
    archived = filter_accepted_tickers(
        parse_typed_tickers(split_snapshots(snapshots), ["close_time"])
    )
    published = accepted_tickers(messages, ["close_time"]).select(
        *ticker_keys, "msg_offset"
    )
    missing_positions = (
        archived.select(*ticker_keys, F.struct("ds", "pos").alias("origin"))
        .unionByName(published, allowMissingColumns=True)
        .groupBy(ticker_keys)
        .agg(F.min("origin").alias("origin"), F.count("msg_offset").alias("messages"))
        .filter(F.col("messages") == 0)
        .groupBy("feed_id", "origin.ds")
        .agg(F.sort_array(F.collect_list("origin.pos")).alias("positions"))
    )
    affected_snapshots = join_lookup(
        snapshots, materialize(missing_positions, "missing"), snapshot_keys
    )
    topic.publish(encode_messages(extract_elements_at_positions(affected_snapshots)))


def publish_snapshot(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
    archive_path: str | None = None,
    topic_path: str | None = None,
) -> DataFrame:
    """Archive and publish the recorded fetches, and return the topic's messages as text."""
    topic = _create_topic_with_lineage(spark, topic_path)
    publish_archived_snapshots(
        archive_recorded_fetches(spark, data_dir, archive_path),
        topic,
        start_date,
        end_date,
    )
    messages = parse_typed_tickers(decode_messages(topic.read()), ["symbol"])
    return messages.select(
        "feed_id", "ds", "pos", "symbol", F.col("json").alias("message")
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and publish the recorded fetches, and count the topic's messages per snapshot."""
    topic = _create_topic_with_lineage(spark)
    publish_archived_snapshots(archive_recorded_fetches(spark, data_dir), topic)
    return topic.read().groupBy("feed_id", "ds").agg(F.count("*").alias("messages"))


def resend_lost_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the archived tickers that are missing from the recorded topic."""
    topic = _create_topic_with_lineage(spark)
    snapshots = archive_recorded_fetches(spark, data_dir).read()
    republish_missing_tickers(snapshots, MESSAGES.spread(spark, data_dir), topic)
    columns = ["symbol", "close_time", "last_price"]
    return accepted_tickers(topic.read(), columns).select(
        "feed_id", "ds", "pos", *columns
    )


def snapshot_to_history(
    spark: SparkSession, data_dir: str, history: History | None = None
) -> DataFrame:
    """Run the pipeline end to end: archive responses, publish them and consume into history."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    publish_archived_snapshots(archive_recorded_fetches(spark, data_dir), topic)
    consumer = Consumer(
        spark, new_scratch_path(spark, "consumer"), history, on_error="fail"
    )
    consumer.consume(topic, "earliest", until_drained=True).awaitTermination()
    return consumer.result()


def republish_history(
    spark: SparkSession, data_dir: str, topic_path: str | None = None
) -> DataFrame:
    """Seed a topic from stored history without loss of precision, and return its messages."""
    topic = FolderTopic(spark, topic_path or new_scratch_path(spark, "topic"))
    topic.publish(history_messages(HISTORY.spread(spark, data_dir)))
    columns = ["symbol", "close_time", "last_price", "volume"]
    messages = parse_typed_tickers(decode_messages(topic.read()), columns)
    return messages.select(*columns, F.col("json").alias("message"))


def _create_topic_with_lineage(
    spark: SparkSession, path: str | None = None
) -> FolderTopic:
    """Create a topic whose messages include their source snapshot date and array position."""
    schema = f"{MESSAGES.schema}, ds date, pos int"
    return FolderTopic(spark, path or new_scratch_path(spark, "topic"), schema)
