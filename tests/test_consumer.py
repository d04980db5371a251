"""Tests for the delivery guarantees of the consumer, its topics and its sinks."""

import threading
import time

import pytest
from pyspark.sql import functions as F

from quotemill.operators.tickers import accepted_tickers, with_trend
from quotemill.schema import HISTORY_COLUMNS
from quotemill.sources import files
from quotemill.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from quotemill.streaming.consumer import Consumer, ticker_etl
from quotemill.streaming.drills import (
    FaultInjectingHistory,
    batch_audit,
    batch_error_isolation,
)
from quotemill.streaming.job import MicroBatch
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    message,
    collect_records,
    run_reference_sql,
    stored,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "consumer")


def publish_symbols(topic, *symbols, delivery=None):
    rows = (message(0, {"symbol": symbol}) for symbol in symbols)
    topic.publish(
        make_df(topic.spark, "ticker_messages", rows).select("feed_id", "value"),
        delivery,
    )


def consume_available(consumer, topic, start_from="earliest"):
    consumer.consume(topic, start_from, until_drained=True).awaitTermination()
    return "".join(
        symbol for (symbol,) in collect_sorted_tuples(consumer.result(), "symbol")
    )


def test_start_from_latest_skips_backlog_and_resumes_after_restart(
    spark, topic, folder
):
    publish_symbols(topic, "A")
    assert consume_available(Consumer(spark, folder), topic, "latest") == ""
    publish_symbols(topic, "B", "B")
    assert consume_available(Consumer(spark, folder), topic, "latest") == "BB"
    assert consume_available(Consumer(spark, folder), topic, "earliest") == "BB"


def test_running_consumer_processes_new_messages(spark, topic, folder):
    consumer = Consumer(spark, folder)
    query = consumer.consume(topic)
    try:
        publish_symbols(topic, "A")
        while not query.recentProgress or not query.recentProgress[-1]["numInputRows"]:
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(consumer.result(), "symbol") == [("A",)]


@pytest.mark.parametrize("on_error", ["skip", "quarantine"])
def test_stopping_query_mid_write_is_not_treated_as_write_failure(
    spark, topic, folder, on_error
):
    write_started = threading.Event()

    def write_slowly(df, batch):
        slow_df = df.sparkSession.range(1).selectExpr(
            "reflect('java.lang.Thread', 'sleep', 20000L)"
        )
        write_started.set()
        slow_df.write.format("noop").mode("append").save()

    consumer = Consumer(spark, folder, on_error=on_error)
    consumer.history.create()
    consumer.history.append = write_slowly
    publish_symbols(topic, "A")
    query = consumer.consume(topic, "earliest")
    assert write_started.wait(60)
    time.sleep(1)
    query.stop()
    assert consume_available(Consumer(spark, folder), topic) == "A"


def test_empty_history_table_exposes_schema_to_parquet_readers(spark, topic, folder):
    consume_available(Consumer(spark, folder), topic)
    assert spark.read.parquet(f"{folder}/history").columns == [
        *HISTORY_COLUMNS,
        "batch",
    ]


def test_messages_exceeding_json_parser_limits_are_read_once_and_counted(spark, folder):
    # Synthetic edge cases: an oversized key, deep nesting, an oversized number, non-string symbols.
    symbol_by_payload = {
        f'{{"symbol":"A","{"n" * 50_001}":1}}': "A",
        f'{{"symbol":"B","lastPrice":"?","x":{"[" * 999}{"]" * 999}}}': "B",
        f'{{"symbol":"C","volume":{"9" * 1001}}}': "C",
        '{"symbol":[1.50]}': "[1.50]",
        '{"symbol":{"a":1}}': '{"a":1}',
    }
    rows = (
        message(offset, payload.encode())
        for offset, payload in enumerate([*symbol_by_payload, "{}"])
    )
    messages = make_df(spark, "ticker_messages", rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    consumer = Consumer(spark, folder)
    consumer.process(
        messages.mapInArrow(count_rows, messages.schema), MicroBatch("stream", 0)
    )
    expected = [(symbol, None) for symbol in symbol_by_payload.values()]
    assert collect_sorted_tuples(consumer.result(), "symbol", "volume") == expected
    audit = collect_sorted_tuples(
        consumer.audit.read(), "status", "messages", "rows_rejected", "rows_written"
    )
    assert (audit[-1], rows_read.value) == (("written", 6, 1, 5), 6)


def test_retry_writes_quarantined_batch_exactly_once(spark, topic, folder):
    history = FaultInjectingHistory(spark, folder)
    consumer = Consumer(spark, folder, history)
    history.unreachable = True
    publish_symbols(topic, "A", None)
    assert consume_available(consumer, topic) == ""
    history.unreachable = False
    publish_symbols(topic, "B")
    assert consume_available(consumer, topic) == "B"
    history.crashing = True
    with pytest.raises(ConnectionAbortedError):
        consumer.retry_failed()
    history.crashing = False
    assert [consumer.retry_failed(), consumer.retry_failed()] == [1, 0]
    assert consume_available(consumer, topic) == "AB"


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_audit_records_start_and_outcome_of_each_batch(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for batch_id, message_count, rows_rejected in collect_sorted_tuples(
        run_reference_sql("weekly_batch_sizes", data_dir)
    ):
        status, rows_written = (
            ("failed", 0)
            if batch_id == 1
            else ("written", message_count - rows_rejected)
        )
        expected.append((batch_id, "started", None, None, None))
        expected.append((batch_id, status, message_count, rows_rejected, rows_written))
    audit = batch_audit(spark, data_dir)
    assert collect_sorted_tuples(audit.drop("error_text")) == sorted(expected)
    assert all(
        bool(row["error_text"]) == (row["status"] == "failed")
        for row in collect_records(audit)
    )


@pytest.mark.parametrize("weeks", [(0, 1), (1, 2), (0, 2)])
def test_error_policies_match_reference_when_any_period_is_empty(
    spark, tmp_path, weeks
):
    # Synthetic payloads: duplicate ticker, empty symbol, missing symbol, malformed JSON and null.
    payloads = [*[{"symbol": "A", "lastPrice": 1}] * 2, {"symbol": ""}, {}, b"{", None]
    events = [(payload, at(weeks=week)) for week in weeks for payload in payloads]
    rows = [message(offset, *event) for offset, event in enumerate(events)]
    data_dir = write_tables(tmp_path, ticker_messages=[*rows, rows[0]])
    cached_before = set(spark._jsc.getPersistentRDDs())
    result = batch_error_isolation(spark, data_dir)
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before
    assert_same_rows(result, run_reference_sql("batch_error_isolation", data_dir))


def test_rejects_invalid_consumer_options(spark, topic, folder):
    with pytest.raises(ValueError, match="on_error"):
        Consumer(spark, folder, on_error="ignore")
    with pytest.raises(ValueError, match="start_from"):
        Consumer(spark, folder).consume(topic, "middle")


@pytest.mark.parametrize("name", ["../elsewhere", "_hidden", "two/levels"])
def test_rejects_run_names_that_are_not_path_safe(spark, topic, folder, name):
    with pytest.raises(ValueError, match="letters and digits"):
        publish_symbols(topic, "A", delivery=name)
    with pytest.raises(ValueError, match="letters and digits"):
        Consumer(spark, folder).load(topic, name)


def test_named_delivery_is_idempotent(topic):
    for _ in range(2):
        publish_symbols(topic, "A", delivery="monday")
        publish_symbols(topic, "B")
    assert topic.read().count() == 3


def test_offsets_increase_monotonically_across_deliveries_and_crashes(topic):
    for symbols in ("ABC", "", "DE"):
        publish_symbols(topic, *symbols)
    files.write_text(topic.spark, f"{topic.path}/_next-offset", "")
    publish_symbols(topic, "F")
    offsets, symbols = zip(
        *collect_sorted_tuples(
            accepted_tickers(topic.read(), []), "msg_offset", "symbol"
        )
    )
    assert ("".join(symbols), len(set(offsets))) == ("ABCDEF", 6)


def test_failed_delivery_publishes_no_messages(spark, topic):
    failing_column = F.when(F.col("id") < 7, F.lit(b"{}")).otherwise(
        F.raise_error("made to fail")
    )
    with pytest.raises(Exception, match="made to fail"):
        topic.publish(spark.range(8).select(failing_column.alias("value")))
    assert topic.read().isEmpty()


def test_kafka_records_have_no_key_and_preserve_feed_id(spark):
    messages = make_df(spark, "ticker_messages", [message(5, b"{}", feed_id=42)])
    sent = to_kafka_records(messages)
    assert sent.columns == ["value", "headers"]
    received = sent.withColumns(
        {"offset": F.lit(5).cast("long"), "timestamp": F.lit(at())}
    )
    assert_same_rows(
        from_kafka_records(received.withColumn("partition", F.lit(0))), messages
    )
    other_partition_messages = from_kafka_records(
        received.withColumn("partition", F.lit(1))
    )
    assert collect_sorted_tuples(
        other_partition_messages, "msg_offset"
    ) != collect_sorted_tuples(messages, "msg_offset")


def test_kafka_subscription_starts_from_saved_position(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092", "tickers", {"minPartitions": "64"})
    assert topic.reader_options()["startingOffsets"] == "earliest"
    options = topic.reader_options(at())
    assert (options["startingTimestamp"], options["minPartitions"]) == (
        "1737936000000",
        "64",
    )
