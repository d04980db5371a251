"""Tests for CLI commands, chained as a scheduler would run them. Feeds use local file URLs."""

import json
from email.message import Message
from io import BytesIO
from urllib.error import HTTPError

import pytest

from quotemill import cli
from quotemill.catalog import LIVE_VIEWS, jobs
from quotemill.plans.backfill import Backfill
from quotemill.plans.maintenance import downsample_history
from quotemill.sources import endpoints
from quotemill.sources.archive import Archive
from quotemill.sources.tables import HISTORY
from quotemill.sources.topics import FolderTopic
from tests.support import (
    assert_same_rows,
    at,
    day,
    run_reference_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @ to the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def write_feed_list(directory, **responses):
    """Write feeds.csv with one feed per response. A None response simulates an unreachable feed."""
    lines = ["feed_id,url"]
    for feed_id, (name, response) in enumerate(responses.items()):
        if response is not None:
            (directory / name).write_text(json.dumps(response))
        lines.append(f"{feed_id},{(directory / name).as_uri()}")
    (directory / "feeds.csv").write_text("\n".join(lines))


@pytest.fixture
def published(run, tmp_path):
    write_feed_list(
        tmp_path, one=[{"symbol": "A", "priceChange": "1"}, {}], two=[{"symbol": "岚"}]
    )
    run("capture --feeds @feeds.csv --archive @archive --date 2025-01-27")
    run("publish --archive @archive --date 2025-01-27 --topic @topic")


def test_retry_loads_batches_quarantined_during_outage(spark, run, published, tmp_path):
    jdbc_url = f"jdbc:derby:{tmp_path}/database;create=true"
    spark.range(1).write.jdbc(jdbc_url, "wrong_columns")
    sink_args = f"--history wrong_columns --jdbc-url {jdbc_url}"
    run(
        f"consume --topic @topic {sink_args} --folder @consumer --start-from earliest --drain"
    )
    run("retry --history @history --folder @consumer")
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "history")), "symbol"
    ) == [("A",), ("岚",)]


def test_resend_publishes_only_missing_messages(spark, run, published, tmp_path):
    write_feed_list(
        tmp_path,
        one=[{"symbol": "A"}, {"symbol": "B", "note": 1}, {"symbol": "B"}, None],
    )
    run("capture --feeds @feeds.csv --archive @archive --date 2025-01-27")
    for _ in range(2):
        run("resend --archive @archive --date 2025-01-27 --topic @topic")
    messages = collect_sorted_tuples(
        FolderTopic(spark, str(tmp_path / "topic")).read(), "msg_offset", "value"
    )
    assert [value for _, value in messages[3:]] == [b'{"symbol": "B", "note": 1}']


def test_streaming_producer_and_audits_read_recorded_fetches(spark, run, tmp_path):
    for price in (1, 2):
        write_feed_list(tmp_path, one=[{"symbol": "A", "lastPrice": price}])
        run(
            "capture --feeds @feeds.csv --archive @archive --date 2025-01-27 --tables @lake"
        )
        run(
            "produce --tables @lake --archive @copy --topic @topic --folder @producer --drain"
        )
    assert FolderTopic(spark, str(tmp_path / "topic")).read().count() == 2
    changes = jobs()["refetch_diff"](spark, str(tmp_path / "lake"))
    assert collect_sorted_tuples(changes, "change_kind", "old_price", "new_price") == [
        ("repriced", 1, 2)
    ]


def test_named_runs_are_idempotent(spark, run, published, tmp_path):
    for _ in range(2):
        run("publish --archive @archive --date 2025-01-27 --topic @named --name monday")
        run("load --topic @named --history @history --folder @consumer --name monday")
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "history")), "symbol"
    ) == [("A",), ("岚",)]


def test_publish_fails_when_date_is_not_archived(run):
    with pytest.raises(SystemExit, match="has no snapshot"):
        run("publish --archive @nowhere --date 2025-01-27 --topic @topic")


def test_watch_updates_live_view_from_topic(spark, run, published, tmp_path):
    run("watch board --topic @topic --folder @view --drain")
    board = LIVE_VIEWS["board"](spark, str(tmp_path / "view")).result()
    assert collect_sorted_tuples(board, "symbol", "messages") == [("A", 1), ("岚", 1)]


def test_capture_fails_on_feed_errors_but_archives_valid_feeds(spark, run, tmp_path):
    write_feed_list(tmp_path, gone=None, fine=[], garbled=None)
    (tmp_path / "garbled").write_text("<html>made up for the test</html>")
    with pytest.raises(SystemExit, match="2 feeds could not be downloaded"):
        run(
            "capture --feeds @feeds.csv --archive @archive --date 2025-01-27 --attempts 1"
        )
    archive = Archive(spark, str(tmp_path / "archive"))
    assert collect_sorted_tuples(archive.read(), "feed_id", "payload") == [(1, "[]")]


@pytest.mark.parametrize(
    ("statuses", "arrives"),
    [([503, 429], True), ([404], False), ([500, 500, 500], False)],
)
def test_retries_only_transient_http_errors(monkeypatch, statuses, arrives):
    remaining_statuses = list(statuses)

    def fake_urlopen(url, timeout):
        if remaining_statuses:
            raise HTTPError(
                url, remaining_statuses.pop(0), "made up for the test", Message(), None
            )
        return BytesIO(b"[]")

    monkeypatch.setattr(endpoints, "urlopen", fake_urlopen)
    result = endpoints.request_with_retries(
        "https://feed.invalid", attempts=3, timeout=1, pause=0
    )
    assert (list(result), remaining_statuses) == (
        ["body" if arrives else "error_text"],
        [],
    )


def test_saved_responses_are_ingested_and_backfilled(spark, run, tmp_path):
    (tmp_path / "saved").mkdir()
    for day_offset in range(3):
        (tmp_path / "saved" / f"{day(day_offset)}.json").write_text(
            json.dumps([{"symbol": "A"}])
        )
    run("ingest --responses @saved --feed-id 7 --archive @archive")
    run(
        "backfill --archive @archive --date 2025-01-28 --until 2025-01-31 --folder @rebuilt"
    )
    history = Backfill(spark, str(tmp_path / "rebuilt")).history()
    assert collect_sorted_tuples(history, "feed_id", "ds") == [(7, day(1)), (7, day(2))]


def test_archive_round_trips_through_export_and_ingest(spark, run, published, tmp_path):
    run("export --archive @archive --date 2025-01-27 --responses @saved")
    run("ingest --responses @saved --archive @copy --report @report")
    original, copy = (
        Archive(spark, str(tmp_path / name)).read() for name in ("archive", "copy")
    )
    assert collect_sorted_tuples(
        copy, "feed_id", "ds", "payload"
    ) == collect_sorted_tuples(original, "feed_id", "ds", "payload")
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "report")), "elements"
    ) == [(1,), (2,)]


def test_streaming_output_tables_are_valid_job_inputs(spark, run, published, tmp_path):
    sink_args = "--history @lake/ticker_history.parquet"
    run(
        f"consume --topic @topic {sink_args} --folder @consumer --start-from earliest --drain"
    )
    run("watch recording --topic @topic --folder @lake --drain")
    for job in ("history_retention", "ticker_etl", "stream_late_routing"):
        run(f"run {job} --tables @lake --output @{job}")
        assert collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / job)), "symbol"
        ) == [("A",), ("岚",)]


def test_job_writes_result_to_output_path(spark, run, odd_dir, tmp_path):
    run(f"run top_movers --tables {odd_dir} --output @movers")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "movers")),
        run_reference_sql("top_movers", odd_dir),
    )


def test_job_accepts_cli_parameters_and_rejects_unknown_ones(
    spark, run, odd_dir, tmp_path
):
    run(
        f"run history_retention --tables {odd_dir} --set cutoff 2025-01-27 --set target @thinned"
    )
    expected = downsample_history(HISTORY.read(spark, odd_dir), at())
    assert_same_rows(spark.read.parquet(str(tmp_path / "thinned")), expected)
    with pytest.raises(ValueError, match=r"takes \['first_start', 'start_from'\]"):
        run(f"run start_from_latest --tables {odd_dir} --set start earliest")


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())
