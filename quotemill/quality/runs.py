"""Consumer health metrics derived from the batch log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import micros_between
from quotemill.operators.segments import with_balanced_segments, with_preceding_max
from quotemill.sources.tables import BATCH_LOG
from quotemill.workspace import materialize

_BATCH_KEYS = ["feed_id", "run_id", "batch_id"]


def group_failures(batch_log: DataFrame) -> DataFrame:
    """Count the affected batches, affected feeds and never-written batches per failure ``cause``.

    The cause is the first line of the error with its numbers masked, so grouping ignores stack
    traces, ids and addresses.
    """
    first_line = F.trim(F.regexp_extract("error_text", r"\A\s*([^\r\n]*)", 1))
    cause = F.when(
        first_line != "", F.regexp_replace(first_line, r"\d+", "#")
    ).otherwise("unknown")
    failures = (
        batch_log.filter(F.col("status") == "failed")
        .groupBy(*_BATCH_KEYS, cause.alias("cause"))
        .agg(
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    written_batches = (
        batch_log.filter(F.col("status") == "written")
        .select(*_BATCH_KEYS, "status")
        .distinct()
    )
    return (
        failures.join(written_batches, _BATCH_KEYS, "left")
        .groupBy("cause")
        .agg(
            F.count("*").alias("batches"),
            F.count_if(F.col("status").isNull()).alias("never_written"),
            F.count_distinct("feed_id").alias("feeds"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def summarise_runs(batch_log: DataFrame) -> DataFrame:
    """Return the time span and written, failed and unfinished batch counts per feed and run.

    ``silent_seconds`` is the gap between the last log entry of the feed's earlier runs and the
    start of this run, or zero if they overlap.
    """
    status = F.col("status")
    written = F.col("written")
    failed = F.col("failed")
    time_bounds = (
        F.min("first_logged").alias("first_logged"),
        F.max("last_logged").alias("last_logged"),
    )
    runs = (
        batch_log.withColumns(
            dict.fromkeys(["first_logged", "last_logged"], F.col("logged_at"))
        )
        .groupBy(_BATCH_KEYS)
        .agg(
            *time_bounds,
            *(F.bool_or(status == name).alias(name) for name in ("written", "failed")),
        )
        .groupBy("feed_id", "run_id")
        .agg(
            *time_bounds,
            F.count_if(written).alias("written"),
            F.count_if(~written & failed).alias("failed"),
            F.count_if(~written & ~failed).alias("unfinished"),
        )
    )
    order_by = ["first_logged", "run_id"]
    segments = materialize(with_balanced_segments(runs, ["feed_id"], order_by), "runs")
    gap_seconds = micros_between("last_heard", "first_logged") / 1e6
    return with_preceding_max(
        segments, ["feed_id"], order_by, F.col("last_logged"), "last_heard"
    ).select(
        *runs.columns,
        F.when(gap_seconds < 0, 0.0).otherwise(gap_seconds).alias("silent_seconds"),
    )


def write_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the causes of failed history writes and their impact, to help prioritise fixes."""
    return group_failures(BATCH_LOG.read(spark, data_dir))


def consumer_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged consumer run's batch outcome counts and the idle time before it."""
    return summarise_runs(BATCH_LOG.read(spark, data_dir))
