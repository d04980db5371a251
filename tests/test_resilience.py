"""Test recovery from task failures and crashes, and shared scratch storage and its cleanup."""

from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from quotemill.plans.maintenance import KeyedHistory
from quotemill.sources import files
from quotemill.sources.archive import Archive
from quotemill.sources.tables import FETCHES, MESSAGES
from quotemill.sources.topics import FolderTopic
from quotemill.streaming.job import MicroBatch
from quotemill.streaming.quotes import LiveCandles
from quotemill.workspace import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_checkpoint_root,
)
from tests.support import (
    assert_same_rows,
    make_fetch,
    make_df,
    message,
    run_reference_sql,
    collect_sorted_tuples,
    with_task_failures,
)


@pytest.fixture(autouse=True)
def small_arrow_batches(configure):
    """Use small Arrow batches so that a task writes some rows before it fails."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})


def test_messages_are_published_exactly_once_despite_task_failures(
    spark, odd_dir, tmp_path
):
    messages = MESSAGES.spread(spark, odd_dir).select("feed_id", "value")
    topic = FolderTopic(spark, str(tmp_path))
    topic.publish(with_task_failures(messages))
    assert_same_rows(topic.read().select(messages.columns), messages)


def test_archive_merge_is_complete_despite_task_failures(spark, odd_dir, tmp_path):
    archive = Archive(spark, str(tmp_path), buckets=2)
    fetches = FETCHES.spread(spark, odd_dir)
    for remainder in (0, 1):
        archive.land(
            with_task_failures(fetches.filter(fetches.fetch_id % 2 == remainder))
        )
    expected = run_reference_sql("archive_snapshots", odd_dir)
    assert_same_rows(archive.read().select(expected.column_names), expected)


@pytest.fixture(params=["before the pointer", "inside the pointer"])
def crash_in_commit(request, monkeypatch):
    """Return a context manager that simulates a crash after a table's new files are written."""
    write_text = files.write_text

    def failing_write_text(spark, path, text):
        if request.param == "inside the pointer":
            write_text(spark, path, text[: len(text) // 2])
        raise RuntimeError("made to crash")

    @contextmanager
    def simulate_crash():
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="made to crash"
        ):
            patch.setattr(files, "write_text", failing_write_text)
            yield

    return simulate_crash


def test_failed_commit_leaves_archive_unchanged(spark, tmp_path, crash_in_commit):
    archive = Archive(spark, str(tmp_path))

    def archive_fetches(*fetches):
        archive.land(make_df(spark, "snapshot_fetches", fetches))

    archive_fetches(make_fetch(1, [1]), make_fetch(2, [2], feed_id=2))
    for fetch_id in (3, 4):
        rows_before = collect_sorted_tuples(archive.read())
        with crash_in_commit():
            archive_fetches(make_fetch(fetch_id, []))
        assert collect_sorted_tuples(archive.read()) == rows_before
        archive_fetches(make_fetch(fetch_id, []))
        assert collect_sorted_tuples(archive.read(), "fetch_id") == [(2,), (fetch_id,)]


def test_failed_commit_leaves_candles_and_keyed_history_unchanged(
    spark, tmp_path, crash_in_commit
):
    candles = LiveCandles(spark, str(tmp_path))
    history = KeyedHistory(spark, str(tmp_path))

    def make_write_steps(price):
        ticker = {"symbol": "A", "closeTime": 0, "lastPrice": price}
        messages = make_df(spark, "ticker_messages", [message(price, ticker)])
        yield lambda: candles.process(
            candles.prepare(messages), MicroBatch("stream", price - 1)
        )
        yield lambda: history.merge(messages, f"load-{price}")

    def read_state():
        highs = collect_sorted_tuples(candles.result(), "candle_high", "messages")
        return highs, collect_sorted_tuples(history.read(), "last_price")

    for step in make_write_steps(1):
        step()
    for step in make_write_steps(2):
        with crash_in_commit():
            step()
    assert read_state() == ([(1, 1)], [(1,)])
    for step in make_write_steps(2):
        step()
    assert read_state() == ([(2, 2)], [(2,)])


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_removes_only_its_own_files(spark):
    def write_scratch_file():
        return Path(
            urlparse(materialize(spark.range(1), "numbers").inputFiles()[0]).path
        )

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        outer_file = write_scratch_file()
        with scratch_scope(spark):
            inner_file = write_scratch_file()
        assert (outer_file.exists(), inner_file.exists()) == (True, False)
    assert (unscoped_file.exists(), outer_file.exists()) == (True, False)
