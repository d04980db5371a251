"""As-of join that matches each row to the closest quote in time without a range join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.times import to_micros, micros_between, period_number
from quotemill.session import get_shuffle_partitions


def asof_join(
    df: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    nearest: bool = False,
) -> DataFrame:
    """Add each value column of ``quotes`` to ``df``, as of the row's ``time_col``.

    Each column takes the latest non-null value at most ``tolerance`` old or, with ``nearest``, the
    closest one in either direction. Ties resolve to the greatest value. Unmatched rows get nulls.

    Distinct timestamps are bucketed into periods of length ``tolerance``, and each quote is
    replicated to the adjacent periods it can match. Window size is therefore bounded by time,
    regardless of key skew. Rows in ``df`` must be distinct: rows that share a timestamp are salted
    by a hash of their values, and the match is replicated to each salt in use at that timestamp.
    """
    value_cols = [name for name in quotes.columns if name not in (*keys, time_col)]
    period = period_number(time_col, tolerance)
    candidate_periods = F.sequence(period - 1 if nearest else period, period + 1)
    salt = F.pmod(F.hash(*df.columns), F.lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("salt", salt)
    probes = salted.select(*keys, time_col, period.alias("period"), "salt")
    timeline = (
        probes.unionByName(
            quotes.withColumn("period", F.explode(candidate_periods)),
            allowMissingColumns=True,
        )
        .groupBy(*keys, "period", time_col)
        .agg(
            F.collect_set("salt").alias("salts"),
            *(F.max(name).alias(name) for name in value_cols)
        )
    )

    def last_quote(name: str, sort_order: Column) -> Column:
        """Return the last non-null quote in ``sort_order`` as a (closeness, value) struct."""
        window = Window.partitionBy(*keys, "period").orderBy(sort_order)
        quote = F.when(F.col(name).isNotNull(), F.struct(time_col, name))
        candidate = F.last(quote, ignorenulls=True).over(window)
        closeness = -F.abs(micros_between(candidate[time_col], time_col))
        return F.struct(closeness.alias("closeness"), candidate[name].alias("value"))

    def closest_quote(name: str) -> Column:
        backward_match = last_quote(name, F.asc(time_col))
        return (
            F.greatest(backward_match, last_quote(name, F.desc(time_col)))
            if nearest
            else backward_match
        )

    def value_within_tolerance(name: str) -> Column:
        return F.when(
            F.col(name)["closeness"] >= -to_micros(tolerance), F.col(name)["value"]
        )

    matches = (
        timeline.select(
            *keys,
            time_col,
            "salts",
            *(closest_quote(name).alias(name) for name in value_cols)
        )
        .withColumn("salt", F.explode("salts"))
        .select(
            *keys,
            time_col,
            "salt",
            *(value_within_tolerance(name).alias(name) for name in value_cols)
        )
    )
    return salted.join(matches, [*keys, time_col, "salt"], "left").drop("salt")
