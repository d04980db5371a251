"""Test that streaming results are independent of micro-batch boundaries, crashes and restarts."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemill.schema import ARRIVAL_ORDER
from quotemill.sources.tables import FETCHES, MESSAGES, PAIRS
from quotemill.streaming.alerts import PriceAlerts
from quotemill.streaming.consumer import Consumer
from quotemill.streaming.conversion import LiveConversion
from quotemill.streaming.dedup import FirstArrivals
from quotemill.streaming.lateness import LateRouter
from quotemill.streaming.producer import StreamingProducer, with_message_counts
from quotemill.streaming.quotes import LiveCandles, PriceBoard
from quotemill.streaming.replay import Replay
from quotemill.streaming.traffic import (
    HotSymbols,
    PublishBursts,
    SlidingBreadth,
    approx_hot_symbols,
)
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    message,
    run_reference_sql,
    collect_sorted_tuples,
    write_tables,
)

JOBS = {
    "ticker_etl": Consumer,
    "stream_dedup": FirstArrivals,
    "stream_latest_quotes": PriceBoard,
    "stream_candles": LiveCandles,
    "stream_sliding_breadth": SlidingBreadth,
    "stream_publish_bursts": PublishBursts,
    "stream_price_alerts": PriceAlerts,
    "stream_late_routing": LateRouter,
}


def run_with_crash(job_factory, rows, slice_number, job_dir):
    """Restart the job for each input slice, injecting a crash after the second is processed."""
    spark = rows.sparkSession
    replay = Replay(rows, slice_number)
    for slice_index, _ in enumerate(replay.arrivals()):
        if slice_index == 1:
            failing_job = job_factory(spark, str(job_dir))
            failing_job.process = partial(process_then_die, failing_job.process)
            with pytest.raises(StreamingQueryException, match="made to crash"):
                failing_job.drain(replay.stream)
        job = job_factory(spark, str(job_dir))
        job.drain(replay.stream)
    return job


def process_then_die(process, rows, batch):
    process(rows, batch)
    raise RuntimeError("made to crash")


def assign_equal_slices(count, *order_cols):
    """Assign rows to equal-sized slices; rows with the same timestamp may span slices."""
    return F.ntile(count).over(Window.orderBy(*order_cols))


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batch_boundaries_and_crashes(
    spark, odd_dir, tmp_path, name
):
    messages_df = MESSAGES.read(spark, odd_dir)
    job = run_with_crash(
        JOBS[name], messages_df, assign_equal_slices(4, *ARRIVAL_ORDER), tmp_path
    )
    assert_same_rows(job.result(), run_reference_sql(name, odd_dir))


@pytest.mark.parametrize("name", JOBS)
def test_state_persists_across_batches_without_tickers(spark, tmp_path, name):
    quotes = (
        {"symbol": "A", "closeTime": price * 10**7, "lastPrice": price}
        for price in (1, 2)
    )
    payloads = [None, next(quotes), None, next(quotes)]
    rows = [
        message(offset, payload, at(minutes=offset))
        for offset, payload in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path / "tables", ticker_messages=rows)
    replay = Replay(MESSAGES.read(spark, data_dir), F.col("msg_offset"))
    job = JOBS[name](spark, str(tmp_path / "job"))
    for _ in replay.arrivals():
        job.drain(replay.stream)
    assert_same_rows(job.result(), run_reference_sql(name, data_dir))


@pytest.mark.parametrize(
    "order", [ARRIVAL_ORDER, ["msg_offset"]], ids=["by_time", "shuffled"]
)
def test_conversion_joins_rates_regardless_of_arrival_batch(
    spark, odd_dir, tmp_path, order
):
    job_factory = partial(LiveConversion, pairs=PAIRS.read(spark, odd_dir))
    job = run_with_crash(
        job_factory,
        MESSAGES.read(spark, odd_dir),
        assign_equal_slices(4, *order),
        tmp_path,
    )
    assert_same_rows(job.result(), run_reference_sql("stream_common_currency", odd_dir))


def test_future_dated_message_does_not_affect_other_feed_counts(spark, tmp_path):
    times_by_feed = {1: [at(days=40)], 2: [at(), at(hours=1), at(hours=6)]}
    envelopes = [
        (time, feed_id) for feed_id, times in times_by_feed.items() for time in times
    ]
    rows = [
        message(offset, {"symbol": "A"}, *envelope)
        for offset, envelope in enumerate(envelopes)
    ]
    messages_df = make_df(spark, "ticker_messages", rows)
    job = run_with_crash(SlidingBreadth, messages_df, F.col("msg_offset"), tmp_path)
    windows = collect_sorted_tuples(
        job.result().filter("feed_id = 2"), "window_start", "tickers"
    )
    assert windows == [
        (at(hours=6 * n), count) for n, count in enumerate([2, 3, 3, 3, 1], -3)
    ]


def test_restarted_producer_does_not_republish_fetches(spark, odd_dir, tmp_path):
    slice_number = assign_equal_slices(3, "fetched_at", "fetch_id")
    job = run_with_crash(
        StreamingProducer, FETCHES.read(spark, odd_dir), slice_number, tmp_path
    )
    expected = run_reference_sql("stream_publish_fetches", odd_dir)
    assert_same_rows(with_message_counts(job.result(), job.topic.read()), expected)
    assert job.topic.read().count() == sum(expected["messages"].to_pylist())


def assert_hot_symbols(report_df, exact_counts):
    total = exact_counts.total()
    estimates = {
        symbol: estimate for symbol, estimate, _ in collect_sorted_tuples(report_df)
    }
    assert {row[2] for row in collect_sorted_tuples(report_df)} == {total}
    assert {
        symbol for symbol in exact_counts if exact_counts[symbol] >= 0.005 * total
    } <= set(estimates)
    for symbol, estimate in estimates.items():
        assert exact_counts[symbol] >= 0.004 * total
        assert abs(estimate - exact_counts[symbol]) <= 0.001 * total


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_hot_symbols_within_error_bounds_on_recorded_topic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = Counter(
        run_reference_sql("ticker_etl", data_dir)["symbol"].to_pylist()
    )
    assert_hot_symbols(approx_hot_symbols(spark, data_dir), exact_counts)


def test_hot_symbols_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    exact_counts = Counter({"": 20_000, "JUST_HOT": 500, "NOT_HOT": 399})
    exact_counts.update(
        f"RARE{index}" for index in range(100_000 - exact_counts.total())
    )
    symbols = list(exact_counts.elements())
    random.Random(1).shuffle(symbols)
    rows = (
        message(offset, {"symbol": symbol}) for offset, symbol in enumerate(symbols)
    )
    messages_df = make_df(spark, "ticker_messages", rows)
    job = run_with_crash(HotSymbols, messages_df, F.col("msg_offset") % 3, tmp_path)
    assert_hot_symbols(job.result(), exact_counts)
