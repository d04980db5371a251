"""Tests that table maintenance jobs are idempotent and modify only the affected data."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException

from quotemill.plans.maintenance import (
    KeyedHistory,
    history_compaction,
    downsample_history,
)
from quotemill.plans.recovery import Recovery
from quotemill.quality.history import ticker_consistency
from quotemill.sources.tables import BATCH_LOG, HISTORY, MESSAGES
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_df,
    message,
    to_epoch_millis,
    run_reference_sql,
    stored,
    collect_sorted_tuples,
    with_task_failures,
    write_tables,
)


def test_merge_is_idempotent(spark, odd_dir, tmp_path):
    table = KeyedHistory(spark, str(tmp_path))
    table.seed(HISTORY.read(spark, odd_dir))
    for _ in range(2):
        table.merge(MESSAGES.read(spark, odd_dir), "all")
    expected = run_reference_sql("history_upsert", odd_dir).drop_columns("origin")
    assert_same_rows(table.read().drop("origin"), expected)


def test_merge_rewrites_only_affected_partitions_and_quarantines_null_keys(
    spark, tmp_path
):
    table = KeyedHistory(spark, str(tmp_path))
    rows = [
        stored("A", close_time, last_price=1)
        for close_time in (at(days=-1), at(), None)
    ]
    table.seed(make_df(spark, "ticker_history", rows))
    unaffected_partition = tmp_path / "history" / f"day={day(-1)}"
    files_before = set(unaffected_partition.rglob("*"))

    payloads = [
        {"symbol": "A", "closeTime": to_epoch_millis(at())},
        {"symbol": "A"},
        {},
    ]
    messages = make_df(
        spark, "ticker_messages", (message(*item) for item in enumerate(payloads))
    )
    table.merge(messages, "monday")
    assert collect_sorted_tuples(table.read(), "origin", "last_price") == [
        ("kept", 1),
        ("updated", None),
    ]
    assert files_before and set(unaffected_partition.rglob("*")) == files_before
    assert collect_sorted_tuples(table.rejected.read(), "reason") == [
        ("no_close_time",),
        ("no_symbol",),
    ]
    assert table.undated.read().count() == 1


def test_seed_deduplicates_by_key_and_stores_undated_rows_separately(spark, tmp_path):
    close_times = [
        datetime(year, 12, 31, tzinfo=UTC) for year in (1970, 1999, 2024, 2500)
    ]
    rows = [
        stored(symbol, close_time, last_id=last_id)
        for symbol in ("A", "", None)
        for close_time in (*close_times, None)
        for last_id in (None, 2, 2, 1)
    ]
    history = make_df(spark, "ticker_history", rows)
    table = KeyedHistory(spark, str(tmp_path))
    table.seed(with_task_failures(history))
    expected = history.filter("close_time IS NOT NULL AND last_id = 2").distinct()
    assert_same_rows(table.read().select(history.columns), expected)
    assert_same_rows(table.undated.read(), history.filter("close_time IS NULL"))


def test_reseeding_overwrites_undated_rows_and_preserves_other_keys(spark, tmp_path):
    table = KeyedHistory(spark, str(tmp_path))

    def seed_and_read_symbols(symbol, *close_times):
        table.seed(
            make_df(
                spark,
                "ticker_history",
                (stored(symbol, close_time) for close_time in close_times),
            )
        )
        rows_per_table = (
            collect_sorted_tuples(df, "symbol")
            for df in (table.read(), table.undated.read())
        )
        return ["".join(symbol for (symbol,) in rows) for rows in rows_per_table]

    assert seed_and_read_symbols("A", None, None) == ["", "AA"]
    assert seed_and_read_symbols("B", at(), None) == ["B", "B"]
    assert seed_and_read_symbols("B", at(), None) == ["B", "B"]
    assert seed_and_read_symbols("C") == ["B", ""]
    assert seed_and_read_symbols("D", at()) == ["BD", ""]


def test_repeated_recovery_writes_each_lost_message_once(spark, odd_dir, tmp_path):
    messages = MESSAGES.read(spark, odd_dir)
    batch_log = BATCH_LOG.read(spark, odd_dir)
    recovery = Recovery(spark, str(tmp_path))
    recovery.run(messages.filter(messages.feed_id == 1), batch_log)
    recovery.run(messages, batch_log.union(batch_log))
    recovery.run(messages, batch_log)
    assert_same_rows(
        recovery.history.read(), run_reference_sql("lost_message_replay", odd_dir)
    )
    lost_count = run_reference_sql("logged_outcomes", odd_dir)["written_at"].null_count
    assert (
        recovery.history.read().count() + recovery.rejected.read().count() == lost_count
    )


def test_downsampling_is_idempotent(spark, odd_dir):
    downsampled = downsample_history(HISTORY.read(spark, odd_dir), at(days=-17)).drop(
        "stands_for"
    )
    assert_same_rows(
        downsample_history(downsampled, at(days=-17)).drop("stands_for"), downsampled
    )


def test_compaction_does_not_overwrite_existing_directory(spark, tiny_dir, tmp_path):
    (tmp_path / "precious").write_text("keep me")
    with pytest.raises(AnalysisException, match="already exists"):
        history_compaction(spark, tiny_dir, target=str(tmp_path))
    assert (tmp_path / "precious").exists()


def test_inconsistent_rows_are_quarantined_with_violated_rules(spark, tmp_path):
    rows = [
        stored("FINE", at(), bid_price=1, ask_price=1, last_price=5, high_price=1),
        stored("TWICE", at(), bid_price=2, ask_price=1, last_price=-1),
    ]
    data_dir = write_tables(tmp_path / "tables", ticker_history=rows)
    ticker_consistency(spark, data_dir, quarantine=str(tmp_path / "quarantine"))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_tuples(quarantined, "symbol", "broken_rules") == [
        ("TWICE", ["book", "sign"])
    ]
