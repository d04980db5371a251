"""Detect stale tickers: symbols that a feed keeps publishing without new trades."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.times import to_micros, micros_between
from quotemill.operators.segments import with_balanced_segments, segment_window
from quotemill.operators.tickers import accepted_tickers
from quotemill.schema import ARRIVAL_ORDER
from quotemill.sources.tables import MESSAGES
from quotemill.workspace import materialize

_FEED_SYMBOL_KEYS = ["feed_id", "symbol"]


def find_stale_spans(
    messages: DataFrame, min_duration: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Return runs of at least ``min_duration`` with an unchanged last trade id per feed and symbol.

    Runs are first found within segments of each key's messages. Only a segment's first and last
    runs can cross its boundaries, so only those are shuffled to a single task for merging.
    """
    tickers = accepted_tickers(messages, ["last_id"]).filter(
        F.col("last_id").isNotNull()
    )
    arrival = F.struct(*ARRIVAL_ORDER)
    initial_runs = with_balanced_segments(
        materialize(tickers, "trade-ids"), _FEED_SYMBOL_KEYS, ARRIVAL_ORDER
    )
    initial_runs = initial_runs.withColumns(
        {"first": arrival, "last": arrival, "messages": F.lit(1), "opens": F.lit(True)}
    )
    local_runs = _join_runs(
        initial_runs, "segment", segment_window(_FEED_SYMBOL_KEYS, ["first"])
    )

    is_boundary = F.col("opens") | F.col("closes")
    meets_min_duration = micros_between(
        "first.published_at", "last.published_at"
    ) >= to_micros(min_duration)
    # Interior runs are already complete, so each gets its own window partition.
    candidate_runs = local_runs.filter(is_boundary | meets_min_duration).withColumn(
        "inner", F.when(~is_boundary, F.col("first"))
    )
    runs = _join_runs(
        candidate_runs,
        "inner",
        Window.partitionBy(*_FEED_SYMBOL_KEYS, "inner").orderBy("first"),
    )
    return runs.filter(meets_min_duration).select(
        F.col("first.msg_offset").alias("first_offset"),
        *_FEED_SYMBOL_KEYS,
        "last_id",
        F.col("first.published_at").alias("stale_from"),
        F.col("last.published_at").alias("stale_until"),
        "messages",
        (F.col("closes") & F.col("inner").isNull()).alias("ongoing"),
    )


def _join_runs(runs: DataFrame, group_column: str, window: WindowSpec) -> DataFrame:
    """Merge consecutive runs with the same trade id (gaps and islands).

    ``opens`` and ``closes`` flag each group's first and last run. An input run that was not first
    in its previous group directly followed another id, so it is never merged into its predecessor.
    """
    previous_id = F.lag("last_id").over(window)
    next_id = F.lead("last_id").over(window)
    flags = {
        "changed": (previous_id != F.col("last_id")) | ~F.col("opens"),
        "opens": previous_id.isNull(),
        "closes": next_id.isNull(),
    }
    return (
        runs.withColumns(flags)
        .withColumn("run", F.count_if("changed").over(window))
        .groupBy(*_FEED_SYMBOL_KEYS, group_column, "run", "last_id")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("messages").alias("messages"),
            F.max("opens").alias("opens"),
            F.max("closes").alias("closes"),
        )
    )


def stale_ticker_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of two days or more in which a feed published a symbol without new trades."""
    return find_stale_spans(MESSAGES.spread(spark, data_dir))
