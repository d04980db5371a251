"""Approximate market-wide statistics computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import utc_date
from quotemill.schema import AMOUNT_TYPE
from quotemill.sources.parquet import PartitionedTable
from quotemill.sources.tables import HISTORY
from quotemill.workspace import new_scratch_path

# 2^14 registers take 8 KB at most and give a standard error below 1%.
_REGISTER_BITS = 14

_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Below this, a value with eight decimal places has at most 15 digits and round-trips via a double.
_EXACT_DOUBLE_LIMIT = 10**7


class ActiveSymbolSketches:
    """A table of daily HyperLogLog sketches of the symbols that had trades."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "close_date date, sketch binary, year int"
        self._table = PartitionedTable(spark, path, schema, "year")

    def add(self, history: DataFrame) -> None:
        """Merge the rows into their daily sketches. This operation is idempotent."""
        # Hash symbols first, because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(F.xxhash64("symbol"), _REGISTER_BITS)
        sketches = (
            history.filter(F.col("close_time").isNotNull() & (F.col("count") > 0))
            .groupBy(utc_date("close_time").alias("close_date"))
            .agg(sketch.alias("sketch"))
            .withColumn("year", F.year("close_date"))
        )
        self._table.merge(sketches, self._united)

    def estimates(self, window_days: Sequence[int] = (1, 7, 30)) -> DataFrame:
        """Estimate the distinct active symbols in each trailing window, for every stored date."""
        age = F.col("age")
        distinct_counts = (
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(age < days, F.col("sketch")))
            ).alias(f"symbols_{days}d")
            for days in window_days
        )
        return (
            self._table.read()
            .withColumn(
                "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
            )
            .groupBy(F.date_add("close_date", age).alias("close_date"))
            .agg(F.min(age).alias("age"), *distinct_counts)
            .filter(age == 0)
            .drop("age")
        )

    @staticmethod
    def _united(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        by_date = incoming.unionByName(existing).groupBy("close_date", "year")
        return by_date.agg(F.hll_union_agg("sketch").alias("sketch"))


def daily_change_quantiles(history: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return five approximate quantiles of the percentage change per date, without interpolation.

    The sketch uses doubles. For the rare quantile that exceeds double precision, the exact decimal
    is recovered by joining against the few rows of that magnitude.
    """
    percent = F.col("price_change_percent")
    changes = history.dropna(subset=["close_time", "price_change_percent"]).select(
        utc_date("close_time").alias("close_date"),
        percent,
        percent.cast("double").alias("estimate"),
    )
    estimates = F.percentile_approx(
        "estimate", list(_QUANTILES.values()), round(1 / rank_error)
    )
    exact_lookup = (
        changes.filter(~percent.between(-_EXACT_DOUBLE_LIMIT, _EXACT_DOUBLE_LIMIT))
        .groupBy("close_date", "estimate")
        .agg(F.min(percent).alias("exact"))
    )
    value = F.coalesce("exact", F.col("estimate").try_cast(AMOUNT_TYPE))
    quantile_columns = (
        F.max(F.when(F.col("place") == position, value)).alias(name)
        for position, name in enumerate(_QUANTILES)
    )
    return (
        changes.groupBy("close_date")
        .agg(F.count("*").alias("tickers"), estimates.alias("estimates"))
        .select(
            "close_date",
            "tickers",
            F.posexplode("estimates").alias("place", "estimate"),
        )
        .join(exact_lookup, ["close_date", "estimate"], "left")
        .groupBy("close_date", "tickers")
        .agg(*quantile_columns)
    )


def approx_active_symbols(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Store daily sketches and estimate the distinct pairs traded in the last 1, 7 and 30 days."""
    sketches = ActiveSymbolSketches(
        spark, sketch_path or new_scratch_path(spark, "sketches")
    )
    sketches.add(HISTORY.read(spark, data_dir))
    return sketches.estimates()


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide quantiles of the 24-hour price change for each day."""
    return daily_change_quantiles(HISTORY.read(spark, data_dir))
