"""Window computations over groups that are too large for one task.

A window partitioned by key sends all of a key's rows to one task. These operators split the rows
into consecutive segments, process them independently and combine the results using one summary row
per segment. The ``segment`` column can be any value that is non-decreasing in the sort order: a
calendar period if that bounds the segment size, or the ID assigned by `with_balanced_segments`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.workspace import materialize

# Session config key and default for the maximum number of rows per segment.
SEGMENT_ROWS_CONF_KEY = "spark.quotemill.segmentRows"
_DEFAULT_SEGMENT_ROWS = 2**15


def with_balanced_segments(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    max_rows: int | None = None,
) -> DataFrame:
    """Add a ``segment`` ID that splits the sorted rows into segments of at most ``max_rows``.

    Rows must be unique on ``keys`` and ``order_by``. Range partition boundaries are sampled, so
    cache or materialize the result before reusing it.
    """
    max_rows = max_rows or int(
        df.sparkSession.conf.get(SEGMENT_ROWS_CONF_KEY, None) or _DEFAULT_SEGMENT_ROWS
    )
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    segment = F.call_function("div", F.monotonically_increasing_id(), F.lit(max_rows))
    return sorted_df.withColumn("segment", segment)


def segment_window(keys: Sequence[str], order_by: Sequence[Column | str]) -> WindowSpec:
    """Return an ordered window partitioned by ``keys`` and ``segment``."""
    return Window.partitionBy(*keys, "segment").orderBy(*order_by)


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of ``value`` per key, excluding the current row."""
    return _with_preceding_extremum(
        df, keys, order_by, F.max(value), F.max, F.greatest, output_col
    )


def with_preceding_min(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running minimum of ``value`` per key, excluding the current row."""
    return _with_preceding_extremum(
        df, keys, order_by, F.min(value), F.min, F.least, output_col
    )


def _with_preceding_extremum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    extremum: Column,
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, str], Column],
    output_col: str,
) -> DataFrame:
    summaries = df.groupBy(*keys, "segment").agg(extremum.alias("extreme"))
    prefix_extremum = (
        agg_fn("extreme").over(_preceding_segments_window(keys)).alias("carried")
    )
    prefixes = summaries.select(*keys, "segment", prefix_extremum).filter(
        F.col("carried").isNotNull()
    )
    local_extremum = extremum.over(
        segment_window(keys, order_by).rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.join(prefixes, [*keys, "segment"], "left").select(
        *df.columns, combine_fn(local_extremum, "carried").alias(output_col)
    )


def _preceding_segments_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order_by``. Ties are broken arbitrarily."""
    segmented = materialize(with_balanced_segments(df, keys, order_by), "segments")
    segment_sizes = segmented.groupBy(*keys, "segment").agg(F.count("*").alias("size"))
    offset = F.coalesce(
        F.sum("size").over(_preceding_segments_window(keys)), F.lit(0)
    ).alias("skipped")
    row_number = F.col("skipped") + F.row_number().over(segment_window(keys, order_by))
    joined = segmented.join(
        segment_sizes.select(*keys, "segment", offset), [*keys, "segment"]
    )
    return joined.select(*df.columns, row_number.alias(output_col))


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact order statistics of ``value_col``, returning one row per key.

    ``rank_fns`` maps each output column to a function that computes its 1-based rank from the
    number of non-null values. The result also includes ``row_count`` and ``value_count``.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    counts = materialize(
        with_balanced_segments(counts, keys, [value_col]), "value-counts"
    )
    counts = counts.withColumn("weight", F.nvl2(value_col, "copies", F.lit(0)))

    key_window = Window.partitionBy(*keys)
    segments = (
        counts.groupBy(*keys, "segment")
        .agg(F.sum("copies").alias("copies"), F.sum("weight").alias("weight"))
        .select(
            *keys,
            "segment",
            F.coalesce(
                F.sum("weight").over(_preceding_segments_window(keys)), F.lit(0)
            ).alias("skipped"),
            F.sum("copies").over(key_window).alias("row_count"),
            F.sum("weight").over(key_window).alias("value_count"),
        )
    )
    last_rank = F.col("skipped") + F.sum("weight").over(
        segment_window(keys, [value_col])
    )
    ranked = counts.join(segments, [*keys, "segment"]).withColumn(
        "last_rank", last_rank
    )
    statistics = [
        F.min(
            F.when(
                F.col("last_rank") >= rank_fn(F.col("value_count")), F.col(value_col)
            )
        ).alias(name)
        for name, rank_fn in rank_fns.items()
    ]
    return ranked.groupBy(*keys, "row_count", "value_count").agg(*statistics)
