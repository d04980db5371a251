"""Skew-tolerant joins against lookup tables with one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.session import get_broadcast_threshold, get_shuffle_partitions
from quotemill.workspace import materialize, materialize_with_metrics

JoinType = Literal["inner", "left"]


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with one row per key, and its metrics.

    ``measures`` always includes the row count (``rows``) and uncompressed size (``bytes``).
    """

    table: DataFrame
    measures: dict[str, Any]

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Wrap an already materialized table and compute its size metrics."""
        size_aggs = [
            metric.alias(name) for name, metric in _size_metrics(table).items()
        ]
        return cls(table, table.agg(*size_aggs).first().asDict())

    @classmethod
    def store(cls, df: DataFrame, label: str, **metrics: Column) -> Self:
        """Materialize ``df`` as a scratch table, collecting metrics during the write."""
        return cls(*materialize_with_metrics(df, label, **_size_metrics(df), **metrics))

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return not self.measures["rows"]

    def join(
        self, df: DataFrame, keys: Sequence[str], how: JoinType = "inner"
    ) -> DataFrame:
        """Join ``df``, whose rows must be distinct, to this table on ``keys``.

        The table is broadcast if it fits the session's threshold. Otherwise each hot key is salted
        in proportion to its share of the rows, which requires an extra pass over ``df``.
        """
        if (self.measures["bytes"] or 0) <= get_broadcast_threshold(df.sparkSession):
            return df.join(F.broadcast(self.table), list(keys), how)

        hot_keys = F.broadcast(_find_skewed_keys(df, keys))
        num_salts = F.coalesce("salts", F.lit(1))
        salted = df.join(hot_keys, list(keys), "left").select(
            *df.columns, F.pmod(F.xxhash64(*df.columns), num_salts).alias("salt")
        )
        replicated_lookup = self.table.join(hot_keys, list(keys), "left").select(
            *self.table.columns,
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
        )
        return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")

    def renamed(self, *columns: str) -> Self:
        """Return a copy of the lookup table with its columns renamed by position."""
        return type(self)(self.table.toDF(*columns), self.measures)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Run a one-off `LookupTable.join` against an already materialized table."""
    return LookupTable.of(lookup).join(df, keys, how)


def _size_metrics(table: DataFrame) -> dict[str, Column]:
    row_as_string = F.struct(*table.columns).cast("string")
    return {"rows": F.count("*"), "bytes": F.sum(F.octet_length(row_as_string))}


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that need multiple ``salts``, at one salt per 1/32 of a shuffle partition.

    There are at most 32 salts per partition in total, which bounds the size of the result.
    """
    total_salts = 32 * get_shuffle_partitions(df.sparkSession)
    counts = df.groupBy(*keys).agg(F.count("*").alias("size"))
    num_salts = F.floor(
        total_salts * F.col("size") / counts.agg(F.sum("size")).scalar()
    )
    return materialize(
        counts.select(*keys, num_salts.alias("salts")).filter("salts > 1"), "hot-keys"
    )
