"""Match positions to their covering ranges without materializing every pair.

A range join emits a row for every position and covering range, and compares all ranges of a key
with all its positions. Instead, each range is split into aligned blocks of 1, 16, 256, ...
positions. Identical blocks from overlapping ranges are merged, and each position looks up its
enclosing block of each size. The result is an equi-join with at most one match per block size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.lookup import LookupTable

_BITS_PER_LEVEL = 4
_MAX_INDEX_IN_GROUP = 2**_BITS_PER_LEVEL - 1
_BITS_PER_MASK = 6
_MAX_SHIFT = 60


def with_min_over_covering_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    position_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Add to each point the minimum of each value column over its key's covering ``ranges``.

    A range covers the integers from ``start_col`` to ``end_col`` inclusive, and is empty if either
    bound is null. Points must be distinct rows. Uncovered points get nulls.
    """
    value_cols = [
        name for name in ranges.columns if name not in (*keys, start_col, end_col)
    ]
    min_aggs = [F.min(name).alias(name) for name in value_cols]
    blocks = (
        _explode_range_levels(ranges, start_col, end_col, _BITS_PER_LEVEL)
        .withColumn("block", F.explode(_boundary_blocks(F.col("low"), F.col("high"))))
        .groupBy(*keys, "shift", "block")
        .agg(*min_aggs)
    )
    blocks = LookupTable.store(blocks, "blocks", widest=F.max("shift"))
    shifts = list(range(0, (blocks.measures["widest"] or 0) + 1, _BITS_PER_LEVEL))
    probes = points.withColumn("shift", F.explode(F.lit(shifts)))
    probes = probes.withColumn(
        "block", _block_index(F.col(position_col), F.col("shift"))
    )
    matches = blocks.join(probes, [*keys, "shift", "block"], "left")
    return matches.groupBy(points.columns).agg(*min_aggs)


def with_coverage_flags(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    position_col: str,
    start_col: str,
    end_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Add a flag per entry in ``conditions``, true if a range that satisfies it covers the point.

    A flag needs only one bit per block, so 64 adjacent blocks are packed into a bitmask. Each point
    needs one lookup per block size in use, usually one or two, and is never exploded or regrouped.
    """
    low = F.col("low")
    high = F.col("high")
    group = F.col("group")
    group_start = F.shiftleft(group, _BITS_PER_MASK)
    all_ones = F.lit(-1).cast("long")
    low_mask = F.call_function(
        "shiftleft", all_ones, F.greatest(low, group_start) - group_start
    )
    high_mask = F.call_function(
        "shiftrightunsigned",
        all_ones,
        group_start + 63 - F.least(high, group_start + 63),
    )
    mask = low_mask.bitwiseAND(high_mask)
    boundary_groups = F.array(
        F.shiftright(low, _BITS_PER_MASK), F.shiftright(high, _BITS_PER_MASK)
    )
    masks = (
        _explode_range_levels(ranges, start_col, end_col, _BITS_PER_MASK)
        .withColumn("group", F.explode(boundary_groups))
        .groupBy(*keys, "shift", "group")
        .agg(
            F.array(
                *(
                    F.bit_or(F.when(condition, mask))
                    for condition in conditions.values()
                )
            ).alias("masks")
        )
    )
    masks = LookupTable.store(masks, "masks", shifts=F.collect_set("shift"))

    points = points.withColumns(dict.fromkeys(conditions, F.lit(False)))
    for shift in masks.measures["shifts"]:
        block = F.shiftright(position_col, shift)
        lookup_keys = {
            "shift": F.lit(shift),
            "group": F.shiftright(block, _BITS_PER_MASK),
        }
        bits = (
            F.bit_get(F.get("masks", i), block.bitwiseAND(63))
            for i in range(len(conditions))
        )
        flags = {
            name: F.col(name) | bit.eqNullSafe(1) for name, bit in zip(conditions, bits)
        }
        joined = masks.join(
            points.withColumns(lookup_keys), [*keys, *lookup_keys], "left"
        )
        points = joined.withColumns(flags).select(points.columns)
    return points


def _explode_range_levels(
    ranges: DataFrame, start_col: str, end_col: str, bits_per_level: int
) -> DataFrame:
    """Emit a row per range and ``shift``, with its fully covered blocks ``low`` to ``high``."""
    # Overestimate by up to one bit so that rounding error in log2 cannot drop a level.
    length = (
        F.coalesce(F.try_subtract(end_col, start_col).cast("double"), F.lit(2.0**64))
        + 1
    )
    max_shift = F.least(F.floor(F.log2(length) + 0.001).cast("int"), F.lit(_MAX_SHIFT))
    shift = F.col("shift")
    block_size = F.call_function("shiftleft", F.lit(1).cast("long"), shift)
    low = _block_index(F.col(start_col), shift) + (
        F.pmod(start_col, block_size) != 0
    ).cast("long")
    high = _block_index(F.col(end_col), shift) - (
        F.pmod(end_col, block_size) != block_size - 1
    ).cast("long")
    return (
        ranges.filter(F.col(start_col) <= F.col(end_col))
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), max_shift, F.lit(bits_per_level)))
        )
        .withColumns({"low": low, "high": high})
        .filter(F.col("low") <= F.col("high"))
    )


def _block_index(position: Column, shift: Column) -> Column:
    return F.call_function("shiftright", position, shift)


def _boundary_blocks(low: Column, high: Column) -> Column:
    """Return one level's blocks at both ends of a range; larger blocks cover the interior."""
    head = F.sequence(low, F.least(high, low.bitwiseOR(_MAX_INDEX_IN_GROUP)))
    tail = F.sequence(F.greatest(low, high.bitwiseAND(~_MAX_INDEX_IN_GROUP)), high)
    return F.array_union(head, tail)
