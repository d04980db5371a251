"""The command line: one command for each step that a scheduler or an operator starts."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quotemill.catalog import LIVE_VIEWS, jobs, parse_job_parameter
from quotemill.plans.backfill import Backfill
from quotemill.plans.capture import describe_responses
from quotemill.plans.publish import (
    publish_archived_snapshots,
    republish_missing_tickers,
)
from quotemill.session import build_session
from quotemill.sources.archive import Archive
from quotemill.sources.endpoints import download_responses
from quotemill.sources.history import (
    JdbcHistory,
    RepeatableJdbcHistory,
    parquet_history,
)
from quotemill.sources.object_store import ObjectStore
from quotemill.sources.response_files import read_response_files, sync_response_files
from quotemill.sources.tables import FETCHES
from quotemill.sources.topics import FolderTopic, KafkaTopic
from quotemill.streaming.consumer import Consumer
from quotemill.streaming.producer import StreamingProducer
from quotemill.workspace import scratch_scope

log = logging.getLogger(__name__)

# Secrets come from the environment, so that they show in no process list.
PASSWORD_VARIABLE = "QUOTEMILL_JDBC_PASSWORD"
SECRET_KEY_VARIABLE = "QUOTEMILL_STORE_SECRET_KEY"
_SECRET_PARAMETERS = {"password": PASSWORD_VARIABLE, "secret_key": SECRET_KEY_VARIABLE}


def capture(spark: SparkSession, options: argparse.Namespace) -> None:
    """Download every feed and archive the responses; fail afterwards if a feed gave none."""
    reader = spark.read.schema("feed_id bigint, url string")
    feeds = reader.csv(options.feeds, header=True, mode="FAILFAST")
    fetches = download_responses(feeds, options.date, options.attempts)
    if options.tables:
        FETCHES.append(fetches, options.tables)
    Archive(spark, options.archive).land(fetches)
    failures, example = fetches.agg(F.count("error_text"), F.min("error_text")).first()
    if failures:
        sys.exit(
            f"{failures} feeds could not be downloaded, for example with {example}"
        )


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive a folder of saved responses."""
    responses = read_response_files(spark, options.responses, options.feed_id)
    if options.report:
        describe_responses(responses).write.parquet(options.report)
    Archive(spark, options.archive).land(responses)


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Mirror the archived dates as plain JSON files, sending only new and changed ones."""
    archive, first, last = _resolve_archive_range(spark, options)
    credentials = options.access_key, os.environ.get(SECRET_KEY_VARIABLE)
    store = ObjectStore.at(spark, options.responses, options.endpoint, *credentials)
    actions = (
        sync_response_files(archive.read(first, last), store).groupBy("action").count()
    )
    log.info("exported: %s", dict(actions.collect()))


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Send the tickers of the archived dates to the topic."""
    archive, first, last = _resolve_archive_range(spark, options)
    publish_archived_snapshots(
        archive, _create_topic(spark, options), first, last, options.name
    )


def produce(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive and publish each fetch as soon as it is recorded."""
    archive = Archive(spark, options.archive)
    topic = _create_topic(spark, options)
    producer = StreamingProducer(spark, options.folder, archive, topic)
    fetches = FETCHES.stream(spark, options.tables)
    producer.start(fetches, options.drain, options.every).awaitTermination()


def resend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Send those tickers of the archived dates that the topic does not hold."""
    archive, first, last = _resolve_archive_range(spark, options)
    topic = _create_topic(spark, options)
    republish_missing_tickers(archive.read(first, last), topic.read(), topic)


def consume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream the topic into the history table."""
    consumer = _create_consumer(spark, options)
    topic = _create_topic(spark, options)
    consumer.consume(
        topic, options.start_from, options.drain, options.every
    ).awaitTermination()


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append everything that the topic retains to the history table, as one batch."""
    _create_consumer(spark, options).load(_create_topic(spark, options), options.name)


def retry(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the batches that the consumer set aside while the history table was down."""
    log.info(
        "appended %d quarantined batches",
        _create_consumer(spark, options).retry_failed(),
    )


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a live view of the topic up to date."""
    view = LIVE_VIEWS[options.view](spark, options.folder)
    view.start(
        _create_topic(spark, options).subscribe(), options.drain, options.every
    ).awaitTermination()


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild history for a range of dates straight from the archive."""
    Backfill(spark, options.folder).run(*_resolve_archive_range(spark, options))


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job over a folder of tables, and store its result or show the first rows."""
    job = jobs()[options.job]
    parameters = {
        name: parse_job_parameter(job, name, text) for name, text in options.set
    }
    for name in _SECRET_PARAMETERS.keys() & inspect.signature(job).parameters.keys():
        parameters.setdefault(name, os.environ.get(_SECRET_PARAMETERS[name]))
    result = job(spark, options.tables, **parameters)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _resolve_archive_range(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Archive, date, date]:
    """The archive and the dates asked for; a wrong path or date must not pass for a quiet day."""
    archive = Archive(spark, options.archive)
    first = options.date
    last = options.until or options.date
    if not archive.dates(first, last):
        sys.exit(f"{options.archive} has no snapshot from {first} through {last}")
    return archive, first, last


def _create_topic(
    spark: SparkSession, options: argparse.Namespace
) -> KafkaTopic | FolderTopic:
    if options.kafka:
        return KafkaTopic(
            spark, options.kafka, options.topic, dict(options.kafka_option)
        )
    return FolderTopic(spark, options.topic)


def _create_consumer(spark: SparkSession, options: argparse.Namespace) -> Consumer:
    if options.jdbc_url:
        password = os.environ.get(PASSWORD_VARIABLE)
        kind = RepeatableJdbcHistory if options.repeatable else JdbcHistory
        table = (
            options.jdbc_url,
            options.history,
            options.user,
            password,
            options.connections,
        )
        history = kind(
            spark, *table, {"driver": options.driver_class, **dict(options.jdbc_option)}
        )
    else:
        history = parquet_history(spark, options.history)
    return Consumer(spark, options.folder, history, options.on_error)


def _archive_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--archive", required=True, help="folder of the archive")


def _date_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--date", required=True, type=date.fromisoformat, help="logical date"
    )
    parser.add_argument(
        "--until", type=date.fromisoformat, help="last date, for a range"
    )


def _topic_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--topic", required=True, help="a folder, or with --kafka a topic name"
    )
    parser.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    _add_key_value_option(
        parser, "--kafka-option", "an option of Spark's Kafka connector"
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    metavar = ("NAME", "VALUE")
    parser.add_argument(
        flag, nargs=2, action="append", default=[], metavar=metavar, help=meaning
    )


def _folder_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--folder", required=True, help="lasting folder for the job's own tables"
    )


def _history_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--history", required=True, help="a folder, or with --jdbc-url a table"
    )
    parser.add_argument("--jdbc-url", help="address of the database")
    parser.add_argument(
        "--user", help=f"database user; the password is in ${PASSWORD_VARIABLE}"
    )
    parser.add_argument(
        "--driver-class", help="JDBC driver, such as org.postgresql.Driver"
    )
    parser.add_argument(
        "--connections", type=int, default=16, help="database connections at once"
    )
    _add_key_value_option(
        parser, "--jdbc-option", "a further option of Spark's JDBC source"
    )
    parser.add_argument(
        "--repeatable",
        action="store_true",
        help="keep two more columns in the database, so that a repeated batch is stored once",
    )
    parser.set_defaults(on_error="quarantine")


def _name_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--name", help="name of this run; a folder stores runs of one name once"
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--drain", action="store_true", help="stop when all input is processed"
    )
    parser.add_argument(
        "--every", default="10 seconds", help="least time between micro-batches"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Exchange tickers on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *option_groups: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__,
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(action=action)
        for add_options in option_groups:
            add_options(added)
        return added

    added = command(capture, _archive_options)
    added.add_argument(
        "--feeds", required=True, help="CSV file with the columns feed_id and url"
    )
    added.add_argument(
        "--date", required=True, type=date.fromisoformat, help="logical date"
    )
    added.add_argument(
        "--attempts", type=int, default=3, help="requests per feed, at most"
    )
    added.add_argument(
        "--tables", help="folder of input tables in which to record the fetches"
    )

    added = command(ingest, _archive_options)
    added.add_argument(
        "--responses", required=True, help="folder of <feed_id>/<date>.json files"
    )
    added.add_argument(
        "--feed-id", type=int, help="the feed, for a flat folder of <date>.json"
    )
    added.add_argument(
        "--report", help="new folder for a table of each file's size and JSON kind"
    )

    added = command(export, _archive_options, _date_options)
    added.add_argument(
        "--responses", required=True, help="folder or s3a:// URI for the files"
    )
    added.add_argument(
        "--endpoint", help="address of the object store, if not as set for Spark"
    )
    added.add_argument(
        "--access-key", help=f"its key; the secret is in ${SECRET_KEY_VARIABLE}"
    )

    command(publish, _archive_options, _date_options, _topic_options, _name_options)
    command(resend, _archive_options, _date_options, _topic_options)

    added = command(
        produce, _archive_options, _topic_options, _folder_options, _stream_options
    )
    added.add_argument(
        "--tables", required=True, help="folder with the growing table of fetches"
    )

    added = command(
        consume, _topic_options, _history_options, _folder_options, _stream_options
    )
    added.add_argument("--start-from", choices=["latest", "earliest"], default="latest")
    added.add_argument("--on-error", choices=["quarantine", "skip", "fail"])

    added = command(
        load, _topic_options, _history_options, _folder_options, _name_options
    )
    added.set_defaults(on_error="fail")

    command(retry, _history_options, _folder_options)

    added = command(watch, _topic_options, _folder_options, _stream_options)
    added.add_argument("view", choices=LIVE_VIEWS, metavar="VIEW")
    added.epilog = _format_listing(LIVE_VIEWS)

    command(backfill, _archive_options, _date_options, _folder_options)

    added = command(run)
    added.add_argument("job", choices=jobs(), metavar="JOB")
    added.add_argument("--tables", required=True, help="folder of the input tables")
    added.add_argument("--output", help="new folder for the result, as Parquet")
    _add_key_value_option(
        added, "--set", "a parameter of the job's function, such as: cutoff 2025-03-01"
    )
    added.epilog = _format_listing(jobs())
    return parser


def _format_listing(documented: dict[str, Callable]) -> str:
    summaries = (
        (name, inspect.getdoc(item).splitlines()[0])
        for name, item in documented.items()
    )
    return "\n".join(f"{name}\n    {summary}" for name, summary in sorted(summaries))


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or else in a new one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        options.action(spark, options)
