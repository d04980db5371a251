"""Data quality checks for stored history: rule violations, date gaps and price outliers."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.numeric import ratio, twice_median
from quotemill.functions.times import utc_date
from quotemill.operators.daily import symbol_date_window, filter_valid_prices
from quotemill.operators.segments import with_balanced_segments, segment_window
from quotemill.sources.parquet import write_new_table
from quotemill.sources.tables import HISTORY
from quotemill.workspace import new_scratch_path


def consistency_rules() -> dict[str, Column]:
    """Return the cross-field validation rules by name; each is null if any input is null."""
    last, low, high, count = map(
        F.col, ("last_price", "low_price", "high_price", "count")
    )
    id_span = F.col("last_id").cast("decimal(20,0)") - F.col("first_id") + 1
    return {
        "change": F.col("price_change") == last - F.col("open_price"),
        "range": F.when(low.isNotNull() & high.isNotNull(), last.between(low, high)),
        "book": F.col("bid_price") <= F.col("ask_price"),
        "sign": last >= 0,
        "trades": F.when(id_span.isNotNull(), (count == 0) | (count == id_span)),
    }


def find_inconsistent_rows(history: DataFrame) -> DataFrame:
    """Return the rows that violate any rule, listing all violations in ``broken_rules``."""
    rules = consistency_rules()
    violations = F.array_compact(
        F.array(*(F.when(~rule, name) for name, rule in rules.items()))
    )
    return history.filter(~reduce(operator.and_, rules.values())).withColumn(
        "broken_rules", violations
    )


def count_rule_outcomes(history: DataFrame) -> DataFrame:
    """Count the rows that passed, failed or could not be checked, per date and rule."""
    rules = consistency_rules()
    outcomes = (rule.alias(name) for name, rule in rules.items())
    passed, row_count = F.col("holds"), F.col("count")
    return (
        history.groupBy(utc_date("close_time").alias("close_date"), *outcomes)
        .count()
        .unpivot(["close_date", "count"], list(rules), "rule_name", "holds")
        .groupBy("close_date", "rule_name")
        .agg(
            F.sum(F.when(passed, row_count).otherwise(0)).alias("passed"),
            F.sum(F.when(~passed, row_count).otherwise(0)).alias("broken"),
            F.sum(F.when(passed.isNull(), row_count).otherwise(0)).alias("unchecked"),
        )
    )


def find_date_gaps(history: DataFrame) -> DataFrame:
    """Return the ranges of missing dates between each symbol's observed dates."""
    return (
        history.filter(F.col("close_time").isNotNull())
        .select("symbol", utc_date("close_time").alias("close_date"))
        .distinct()
        .select(
            "symbol",
            F.date_add(F.lag("close_date").over(symbol_date_window()), 1).alias(
                "gap_start"
            ),
            F.date_sub("close_date", 1).alias("gap_end"),
        )
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("missing_days") > 0)
    )


def find_price_outliers(
    history: DataFrame, radius: int = 5, factor: int = 3, min_neighbours: int = 4
) -> DataFrame:
    """Return prices that differ from their neighbours' median by more than a factor of ``factor``.

    Neighbours are the ``radius`` observations on either side, first collected within balanced
    segments. Rows whose window is truncated get a second pass over the boundary rows: the outer
    ``2 * radius`` rows of each of the symbol's segments, which are few even for a skewed symbol.
    """
    order_by = ["close_time", "last_price"]
    price = F.col("last_price")
    doubled_median = F.col("twice_median")

    def collect_neighbours(window: WindowSpec) -> Column:
        offsets = (offset for offset in range(-radius, radius + 1) if offset)
        return F.array(*(F.lag(price, offset).over(window) for offset in offsets))

    local_window = segment_window(["symbol"], order_by)

    def is_near_boundary(distance: int) -> Column:
        before = F.lag(price, distance).over(local_window)
        after = F.lead(price, distance).over(local_window)
        return before.isNull() | after.isNull()

    # Prefilter: a price can only be far from the median if it is far from the min or max neighbour.
    is_candidate = (price > factor * F.array_min("neighbours")) | (
        factor * price < F.array_max("neighbours")
    )
    boundary_window = Window.partitionBy(
        "symbol", F.when(~F.col("on_seam"), F.col("segment"))
    ).orderBy(order_by)
    all_neighbours = F.when(
        F.col("incomplete"), collect_neighbours(boundary_window)
    ).otherwise(F.col("neighbours"))
    return (
        with_balanced_segments(
            filter_valid_prices(history).distinct(), ["symbol"], order_by
        )
        .withColumns(
            {
                "neighbours": collect_neighbours(local_window),
                "incomplete": is_near_boundary(radius),
                "on_seam": is_near_boundary(2 * radius),
            }
        )
        .filter(F.col("on_seam") | is_candidate)
        .withColumn("neighbours", F.sort_array(F.array_compact(all_neighbours)))
        .filter(F.size("neighbours") >= min_neighbours)
        .withColumn("twice_median", twice_median(F.col("neighbours")))
        .filter(
            (2 * price > factor * doubled_median)
            | (2 * factor * price < doubled_median)
        )
        .select(
            "symbol",
            *order_by,
            (doubled_median.cast("double") / 2).alias("neighbour_median"),
            ratio(2 * price, doubled_median).alias("ratio"),
        )
    )


def ticker_consistency(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Copy the inconsistent rows to the new folder ``quarantine``; return daily counts per rule."""
    history = HISTORY.read(spark, data_dir)
    write_new_table(
        find_inconsistent_rows(history),
        quarantine or new_scratch_path(spark, "inconsistent"),
    )
    return count_rule_outcomes(history)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date gaps in each symbol's history, which indicate lost batches or downtime."""
    return find_date_gaps(HISTORY.read(spark, data_dir))


def bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored prices over three times, or under a third of, their neighbours' median."""
    return find_price_outliers(HISTORY.read(spark, data_dir))
