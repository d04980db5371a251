"""Maintenance jobs for the append-only history: upserts, compaction and downsampling."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.tickers import latest_first_order, latest_ticker
from quotemill.functions.times import utc_date, utc_week
from quotemill.operators.tickers import sorted_out, with_trend
from quotemill.schema import (
    ARRIVAL_ORDER,
    HISTORY_COLUMNS,
    TICKER_COLUMNS,
    history_schema,
)
from quotemill.sources.history import message_quarantine
from quotemill.sources.parquet import BatchTable, PartitionedTable, write_new_table
from quotemill.sources.tables import HISTORY, MESSAGES
from quotemill.workspace import new_scratch_path

_KEY = ["symbol", "close_time"]
_VALUE_COLUMNS = [name for name in HISTORY_COLUMNS if name not in _KEY]

# Clamp partition dates to this range so that outlier close times do not create extra partitions.
_FIRST_DAY = date(2000, 1, 1)
_LAST_DAY = date(2100, 1, 1)
# Out-of-range partition that stages rows with a null close time for copying to their own table.
_NULL_DAY_SENTINEL = date(1999, 12, 31)


class KeyedHistory:
    """A history table under ``folder`` with one row per symbol and close time.

    It is partitioned by day, and a merge rewrites only the affected partitions. ``origin`` records
    each row's lineage: ``kept`` from the initial load, or ``inserted`` or ``updated`` by a merge.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = history_schema().add("origin", "string").add("day", "date")
        self._table = PartitionedTable(spark, f"{folder}/history", schema, "day")
        self.undated = BatchTable(
            spark, f"{folder}/undated", history_schema(TICKER_COLUMNS)
        )
        self.rejected = message_quarantine(spark, f"{folder}/rejected")

    def seed(self, history: DataFrame) -> None:
        """Seed the table from append-only history, deduplicating to the greatest row per key.

        The same scan routes rows with a null close time to ``undated``. They are identified by
        position, so a retried task must read ``history`` in the same order, as it does from files.
        """
        position = F.when(F.col("close_time").isNull(), F.monotonically_increasing_id())
        indexed = history.select(position.alias("position"), *TICKER_COLUMNS)
        # Like an aggregate, the rank = 1 filter runs before the shuffle, but it decodes no decimals.
        rank = F.row_number().over(
            Window.partitionBy(*_KEY, "position").orderBy(latest_first_order())
        )
        deduplicated = indexed.withColumn("rank", rank).filter("rank = 1")
        rows = with_trend(
            deduplicated.select(
                *TICKER_COLUMNS, F.lit("kept").alias("origin"), _partition_day()
            )
        )
        self._table.drop(_NULL_DAY_SENTINEL)
        self._table.merge(
            rows,
            lambda existing, new: existing.join(new, _KEY, "anti").unionByName(new),
        )
        self.undated.append(self._table.read([_NULL_DAY_SENTINEL]), "seed")

    def merge(self, messages: DataFrame, batch_name: str) -> None:
        """Upsert the latest message per key and quarantine invalid ones under ``batch_name``."""
        with sorted_out(messages, require_time=True) as (tickers, rejected):
            self.rejected.append(rejected, batch_name)
            self._table.merge(
                tickers.select("*", _partition_day()), self._apply, cache=False
            )

    def read(self) -> DataFrame:
        """Return the history rows with their ``origin``."""
        return self._table.read().filter(F.col("day") != _NULL_DAY_SENTINEL).drop("day")

    @staticmethod
    def _apply(existing: DataFrame, updates: DataFrame) -> DataFrame:
        # Existing rows have null arrival columns, which sort first, so messages take precedence.
        latest_values = F.max_by(F.struct(*_VALUE_COLUMNS), F.struct(*ARRIVAL_ORDER))
        origin = (
            F.when(F.count("msg_offset") == 0, F.max("origin"))
            .when(F.max("origin").isNull(), "inserted")
            .otherwise("updated")
        )
        return (
            existing.unionByName(updates, allowMissingColumns=True)
            .groupBy(*_KEY, "day")
            .agg(latest_values.alias("row"), origin.alias("origin"))
            .select(*_KEY, "day", "origin", "row.*")
        )


def _partition_day() -> Column:
    day = F.least(
        F.greatest(utc_date("close_time"), F.lit(_FIRST_DAY)), F.lit(_LAST_DAY)
    )
    return (
        F.when(F.col("close_time").isNull(), _NULL_DAY_SENTINEL)
        .otherwise(day)
        .alias("day")
    )


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Drop exact duplicates, adding ``close_date`` and the occurrence count ``copies``."""
    return (
        history.groupBy(*TICKER_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .select(*TICKER_COLUMNS, utc_date("close_time").alias("close_date"), "copies")
    )


def downsample_history(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Downsample rows before ``cutoff`` to the latest per symbol and week; keep all other rows.

    ``stands_for`` is the number of input rows that each output row represents, including itself.
    """
    close_time = F.col("close_time")
    recent = history.filter(close_time.isNull() | (close_time >= cutoff))
    weekly = (
        history.filter(close_time < cutoff)
        .groupBy("symbol", utc_week(close_time))
        .agg(latest_ticker().alias("row"), F.count("*").alias("stands_for"))
        .select("symbol", "row.*", "stands_for")
    )
    return recent.withColumn("stands_for", F.lit(1).cast("long")).unionByName(weekly)


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the recorded messages into history, so that corrections overwrite existing rows."""
    table = KeyedHistory(spark, new_scratch_path(spark, "keyed-history"))
    table.seed(HISTORY.read(spark, data_dir))
    table.merge(MESSAGES.spread(spark, data_dir), "recorded")
    return table.read()


def history_compaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write history to the new folder ``target``, partitioned by date, without exact duplicates."""
    compacted = deduplicate_history(HISTORY.read(spark, data_dir)).hint(
        "rebalance", "close_date"
    )
    # Sorted files let queries that filter on one symbol skip most row groups.
    compacted = compacted.sortWithinPartitions("close_date", *_KEY)
    return write_new_table(
        compacted, target or new_scratch_path(spark, "compacted"), "close_date"
    )


def history_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 1, 6, tzinfo=UTC),
    target: str | None = None,
) -> DataFrame:
    """Write history to the new folder ``target``, downsampled to weekly rows before ``cutoff``."""
    downsampled = downsample_history(HISTORY.read(spark, data_dir), cutoff)
    return write_new_table(downsampled, target or new_scratch_path(spark, "thinned"))
