"""Capture, publishing and backfill. The broken payloads are made up for the tests."""

import json
import logging

import pytest

from quotemill.plans.backfill import Backfill
from quotemill.plans.capture import describe_responses
from quotemill.plans.publish import (
    publish_archived_snapshots,
    publish_snapshot,
    republish_history,
)
from quotemill.sources.archive import Archive
from quotemill.sources.response_files import read_response_files, write_response_files
from quotemill.sources.tables import FETCHES, HISTORY
from quotemill.sources.topics import FolderTopic
from tests.support import (
    assert_same_rows,
    day,
    make_fetch,
    make_df,
    collect_records,
    run_reference_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


def land(archive, *fetches):
    archive.land(make_df(archive.spark, "snapshot_fetches", fetches))


def test_out_of_order_incremental_loads_match_full_load(spark, archive, odd_dir):
    fetches = FETCHES.read(spark, odd_dir)
    for remainder in (2, 0, 1, 1):
        archive.land(fetches.filter(fetches.fetch_id % 3 == remainder))
    expected = run_reference_sql("archive_snapshots", odd_dir)
    assert_same_rows(archive.read().select(expected.column_names), expected)


def test_rerun_overwrites_only_matching_feed_and_date(archive, tmp_path):
    land(
        archive,
        make_fetch(1, [1], day(0)),
        make_fetch(2, [2], day(1)),
        make_fetch(3, [3], day(1), feed_id=2),
    )
    unaffected_partition = tmp_path / "archive" / f"ds={day(0)}"
    files_before = set(unaffected_partition.rglob("*"))
    land(
        archive,
        make_fetch(4, [], day(1)),
        make_fetch(5, "[cut off", day(1), 2),
        make_fetch(6, None, day(0)),
    )
    assert collect_sorted_tuples(archive.read(), "fetch_id", "payload") == [
        (1, "[1]"),
        (3, "[3]"),
        (4, "[]"),
    ]
    assert set(unaffected_partition.rglob("*")) == files_before


def test_rerun_rewrites_one_bucket_and_preserves_bucket_count(spark, tmp_path):
    land(
        Archive(spark, str(tmp_path), 4),
        *(make_fetch(n, [n], feed_id=n) for n in range(20)),
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    reopened = Archive(spark, str(tmp_path), 7)
    land(reopened, make_fetch(99, [], feed_id=5))
    assert (
        len(files_before),
        len(set(tmp_path.rglob("*.parquet")) ^ files_before),
    ) == (4, 1)
    assert dict(collect_sorted_tuples(reopened.read(), "fetch_id", "feed_id")) == {
        99 if feed_id == 5 else feed_id: feed_id for feed_id in range(20)
    }


def test_read_prunes_partitions_outside_date_range(archive, tmp_path):
    land(archive, make_fetch(1, [1], day(0)), make_fetch(2, [2], day(1)))
    for file in (tmp_path / "archive" / f"ds={day(1)}").rglob("*.parquet"):
        file.write_bytes(b"not Parquet")
    assert collect_sorted_tuples(archive.read(day(0), day(0)), "object_key") == [
        ("2025-01-27.json",)
    ]
    assert archive.read(day(5), day(5)).isEmpty()


def test_response_files_store_one_document_per_feed_and_date(spark, archive, tmp_path):
    responses_dir = tmp_path / "saved responses"
    fetches = [
        make_fetch(1, '[\n "岚",\r\n null\n]\n', day(0), 4),
        make_fetch(2, "<html>", day(1), -2),
    ]
    write_response_files(
        make_df(spark, "snapshot_fetches", fetches), str(responses_dir)
    )
    assert (responses_dir / "4" / "2025-01-27.json").read_bytes() == fetches[0][
        "payload"
    ].encode()

    (responses_dir / "4" / "2025-01-29.json").write_bytes(b'["\xff"]')
    (responses_dir / "4" / "notes.json").write_text("[]")
    responses = read_response_files(spark, str(responses_dir))
    assert collect_sorted_tuples(describe_responses(responses).drop("object_key")) == [
        (-2, day(1), 6, "invalid", None),
        (4, day(0), 19, "array", 2),
        (4, day(2), 5, "invalid", None),
    ]
    archive.land(read_response_files(spark, str(responses_dir / "4"), feed_id=9))
    assert collect_sorted_tuples(archive.read(), "feed_id", "ds") == [(9, day(0))]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_publish_emits_one_matching_message_per_archived_element(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    published = publish_snapshot(spark, data_dir).toArrow()
    assert {
        (feed_id, ds, pos): json.loads(text)
        for feed_id, ds, pos, _, text in collect_sorted_tuples(published)
    } == {
        (row["feed_id"], row["ds"], pos): element
        for row in collect_records(run_reference_sql("archived_fetches", data_dir))
        if row["kind"] == "array"
        for pos, element in enumerate(json.loads(row["payload"]))
    }
    key_columns = ("feed_id", "ds", "pos", "symbol")
    rows_with_symbol = [
        row
        for row in collect_sorted_tuples(published, *key_columns)
        if row[-1] is not None
    ]
    assert rows_with_symbol == collect_sorted_tuples(
        run_reference_sql("archived_tickers", data_dir), *key_columns
    )


def test_publish_filters_by_date_range_and_reports_snapshots_without_messages(
    archive, tmp_path, caplog
):
    payloads = [[0], [1, 1], [], {"code": -1}, [4]]
    land(
        archive, *(make_fetch(i, payload, day(i)) for i, payload in enumerate(payloads))
    )
    topic = FolderTopic(archive.spark, str(tmp_path / "topic"))
    with caplog.at_level(logging.WARNING):
        unpublished_snapshots = publish_archived_snapshots(
            archive, topic, day(1), day(3)
        )
    assert collect_sorted_tuples(topic.read(), "value") == [(b"1",), (b"1",)]
    assert collect_sorted_tuples(unpublished_snapshots, "ds") == [(day(2),), (day(3),)]
    assert "2 archived snapshots" in caplog.text


def test_republished_messages_match_stored_history(spark, small_dir):
    republished = republish_history(spark, small_dir).drop("message")
    assert_same_rows(
        republished, HISTORY.read(spark, small_dir).select(republished.columns)
    )


def test_overlapping_backfills_match_single_backfill(spark, archive, odd_dir, tmp_path):
    archive.land(FETCHES.read(spark, odd_dir))
    job = Backfill(spark, str(tmp_path / "backfill"))
    for start_day, end_day in [(0, 5), (3, 9), (3, 9)]:
        job.run(archive, day(start_day), day(end_day))
    assert_same_rows(job.history(), run_reference_sql("backfill", odd_dir))


def test_backfill_overwrites_only_replayed_dates_including_empty_snapshots(
    spark, archive, tmp_path
):
    land(
        archive, *(make_fetch(i, [None, {"symbol": "OLD"}], day(i)) for i in (0, 1, 3))
    )
    job = Backfill(spark, str(tmp_path / "backfill"))
    assert job.run(archive, day(0), day(4)) == [day(2), day(4)]

    new_payload = [{"symbol": "NEW"}]
    land(
        archive,
        make_fetch(10, new_payload, day(0)),
        make_fetch(11, [], day(1)),
        make_fetch(13, new_payload, day(3)),
    )
    job.run(archive, day(1), day(3))
    assert collect_sorted_tuples(job.history(), "ds", "pos", "symbol") == [
        (day(0), 1, "OLD"),
        (day(3), 0, "NEW"),
    ]
    assert collect_sorted_tuples(job.rejected(), "ds", "reason", "json") == [
        (day(0), "not_object", "null")
    ]
