"""Tests for connector configuration and for interrupting and rerunning exports and refreshes.

All endpoints and credentials are fake, and no endpoint is ever contacted.
"""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow.fs import LocalFileSystem

from quotemill import cli
from quotemill.sources import object_store
from quotemill.sources.object_store import Connection, ObjectStore
from quotemill.sources.response_files import sync_response_files
from quotemill.sources.topics import KafkaTopic
from quotemill.streaming.consumer import Consumer
from tests.support import at, day, make_fetch, make_df, stored, collect_sorted_tuples


def test_cli_passes_jdbc_options_to_sink(spark, tmp_path, monkeypatch):
    captured_options = {}
    monkeypatch.setenv(cli.PASSWORD_VARIABLE, "made-up")
    monkeypatch.setattr(
        Consumer,
        "retry_failed",
        lambda consumer: captured_options.update(consumer.history.options) or 0,
    )
    sink_args = (
        "--jdbc-url jdbc:postgresql://db.invalid/market --history tickers --user loader"
    )
    tuning_args = "--driver-class org.postgresql.Driver --connections 3 --jdbc-option batchsize 50"
    cli.main(f"retry --folder {tmp_path} {sink_args} {tuning_args}".split())
    assert captured_options.items() >= {
        ("dbtable", "tickers"),
        ("user", "loader"),
        ("password", "made-up"),
        ("driver", "org.postgresql.Driver"),
        ("numPartitions", "3"),
        ("batchsize", "50"),
    }


def test_kafka_reader_defaults_to_full_parallelism_and_bounded_batches(spark):
    options = KafkaTopic(spark, "broker.invalid:9092", "tickers").reader_options()
    assert int(options["minPartitions"]) == spark.sparkContext.defaultParallelism
    assert int(options["maxOffsetsPerTrigger"]) > 0


def test_object_store_uses_spark_config_unless_overridden(spark, monkeypatch):
    monkeypatch.setattr(object_store, "S3FileSystem", dict)
    session = spark.newSession()
    for name, value in {
        "endpoint": "general.invalid",
        "bucket.raw.endpoint": "store.invalid:9000",
        "connection.ssl.enabled": "false",
        "access.key": "configured-key",
        "secret.key": "configured-secret",
    }.items():
        session.conf.set(f"fs.s3a.{name}", value)

    def resolve_s3_options(*overrides):
        store = ObjectStore.at(session, "s3a://raw/tickers/", *overrides)
        assert store.connect().root == "raw/tickers" and "secret" not in repr(store)
        options = store.connect().system
        return [
            options[name] for name in ("endpoint_override", "access_key", "secret_key")
        ]

    assert resolve_s3_options() == [
        "http://store.invalid:9000",
        "configured-key",
        "configured-secret",
    ]
    explicit_options = ["https://other.invalid", "own-key", "own-secret"]
    assert resolve_s3_options(*explicit_options) == explicit_options


def test_export_uploads_only_new_and_changed_objects(spark, tmp_path):
    def export(*payloads):
        rows = [make_fetch(i, payload, day(i)) for i, payload in enumerate(payloads)]
        store = ObjectStore.at(spark, str(tmp_path))
        results = collect_sorted_tuples(
            sync_response_files(make_df(spark, "snapshot_fetches", rows), store)
        )
        return [row[-1] for row in results], [
            (tmp_path / row[-2]).stat().st_mtime_ns for row in results
        ]

    _, first_mtimes = export("[1]", "[2]")
    actions, second_mtimes = export("[1]", "[3]", "[]")
    assert actions == ["kept", "replaced", "created"]
    assert second_mtimes[0] == first_mtimes[0] and second_mtimes[1] > first_mtimes[1]
    assert export("[1]", "[3]", "[]") == (["kept"] * 3, second_mtimes)


def test_interrupted_upload_preserves_existing_object(tmp_path):
    def fail_after_partial_write(path):
        Path(path).write_text("[")
        raise OSError("made to fail")

    Connection(LocalFileSystem(), str(tmp_path), False).put("1/day.json", b"[1]")
    failing_fs = SimpleNamespace(
        create_dir=str, open_output_stream=fail_after_partial_write
    )
    with pytest.raises(OSError, match="made to fail"):
        Connection(failing_fs, str(tmp_path), False).put("1/day.json", b"[2]")
    assert (tmp_path / "1" / "day.json").read_text() == "[1]"
