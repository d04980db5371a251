"""Test the skew-safe operators against brute-force results on small random inputs."""

import math
import random
from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotemill.catalog import jobs
from quotemill.operators.asof import asof_join
from quotemill.operators.coverage import (
    with_min_over_covering_ranges,
    with_coverage_flags,
)
from quotemill.operators.graphs import connected_components, resolve_chains
from quotemill.operators.lookup import join_lookup
from quotemill.operators.segments import (
    SEGMENT_ROWS_CONF_KEY,
    compute_order_statistics,
    with_balanced_segments,
    with_preceding_max,
)
from quotemill.workspace import materialize
from tests.support import assert_same_rows, at, run_reference_sql, collect_sorted_tuples


@pytest.fixture
def chance():
    return random.Random(3)


def table(spark, names, rows):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=names.split())
    )


def test_segments_preserve_order_and_split_hot_key(spark, chance):
    positions = chance.sample(range(8000), 8000)
    df = table(spark, "key place", ((min(pos, 100), pos) for pos in positions))
    segments = [
        row[2]
        for row in collect_sorted_tuples(with_balanced_segments(df, ["key"], ["place"]))
    ]
    assert segments == sorted(segments)
    assert max(Counter(segments).values()) == int(spark.conf.get(SEGMENT_ROWS_CONF_KEY))


def test_running_maximum_carries_across_segments(spark, chance):
    rows = [
        (chance.choice("aaab"), pos, chance.choice([None, chance.randrange(pos + 1)]))
        for pos in range(400)
    ]
    segments = with_balanced_segments(
        table(spark, "key place value", rows), ["key"], ["place"]
    )
    segments = materialize(segments, "segments")
    result = with_preceding_max(segments, ["key"], ["place"], F.col("value"), "best")

    def get_preceding_max(key, pos):
        preceding = (
            value
            for row_key, _, value in rows[:pos]
            if row_key == key and value is not None
        )
        return max(preceding, default=None)

    assert collect_sorted_tuples(result, "place", "best") == [
        (pos, get_preceding_max(key, pos)) for key, pos, _ in rows
    ]


def test_order_statistics_count_duplicates_and_skip_nulls(spark, chance):
    rows = [
        (chance.choice("aaab"), chance.choice([None, 0, chance.randrange(99)]))
        for _ in range(600)
    ]
    ranks = {"third": lambda count: F.ceil(count / 3), "top": lambda count: count}
    df_with_null_group = table(spark, "key value", [*rows, ("c", None)])
    result = compute_order_statistics(df_with_null_group, ["key"], "value", ranks)
    expected = []
    for key in "ab":
        group = [value for row_key, value in rows if row_key == key]
        values = sorted(value for value in group if value is not None)
        first_tercile = values[math.ceil(len(values) / 3) - 1]
        expected.append((key, len(group), len(values), first_tercile, values[-1]))
    assert collect_sorted_tuples(result) == [*expected, ("c", 1, 0, None, None)]


@pytest.mark.parametrize("nearest", [False, True])
def test_asof_join_matches_closest_quote_within_tolerance(spark, chance, nearest):
    left_rows = [
        (row_id, chance.choice("abc"), chance.randrange(200)) for row_id in range(300)
    ]
    quotes = [
        (chance.choice("ab"), chance.randrange(200), chance.randrange(9))
        for _ in range(50)
    ]
    result = asof_join(
        table(
            spark,
            "number key time",
            ((n, key, at(seconds=time)) for n, key, time in left_rows),
        ),
        table(
            spark,
            "key time value",
            ((key, at(seconds=time), v) for key, time, v in quotes),
        ),
        ["key"],
        "time",
        timedelta(seconds=7),
        nearest,
    )

    def find_closest_quote(key, time):
        candidates = (
            (-abs(time - quote_time), value)
            for quote_key, quote_time, value in quotes
            if quote_key == key and time - 7 <= quote_time <= time + 7 * nearest
        )
        return max(candidates, default=(0, None))[1]

    assert collect_sorted_tuples(result, "number", "value") == [
        (n, find_closest_quote(key, time)) for n, key, time in left_rows
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", ["1kb", "1MB"], ids=["salted", "broadcast"])
def test_lookup_join_matches_plain_join(spark, configure, chance, how, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    keys = [
        chance.choice([1, 1, 1, 2, 99, None, chance.randrange(60)]) for _ in range(900)
    ]
    df = table(spark, "number key", enumerate(keys))
    lookup = table(spark, "key value", ((key, -key) for key in range(-200, 50)))
    result = join_lookup(df, lookup, ["key"], how)
    assert_same_rows(result, df.join(lookup, "key", how))


def test_salted_lookup_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    df = spark.range(40_000).withColumn("key", F.least("id", F.lit(20_000)))
    joined = join_lookup(df, spark.range(30_000).toDF("key"), ["key"])
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (sum(partition_sizes), max(partition_sizes) < 10_000) == (40_000, True)


@pytest.mark.parametrize(
    "name",
    [
        "asset_conversion_routes",
        "common_currency_prices",
        "comovement_groups",
        "lost_message_replay",
        "resend_lost_tickers",
        "stream_common_currency",
        "triangular_price_gaps",
    ],
)
def test_lookup_jobs_match_reference_with_broadcast_disabled(
    spark, configure, odd_dir, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_same_rows(jobs()[name](spark, odd_dir), run_reference_sql(name, odd_dir))


def test_coverage_is_exact_for_ranges_of_any_size(spark, chance):
    min_long, max_long = -(2**63), 2**63 - 1
    ranges = [(2, min_long, max_long, 999), (1, max_long - 20, max_long, 5)]
    ranges += [(1, None, 9, 0), (1, 9, 1, 0)]
    for _ in range(60):
        first = chance.randrange(
            -(16 ** chance.randrange(1, 12)), 16 ** chance.randrange(1, 12)
        )
        length = chance.choice(
            [1, 15, 16, 17, 256, chance.randrange(1, abs(first) + 2)]
        )
        ranges.append(
            (chance.choice([1, 2]), first, first + length - 1, chance.randrange(999))
        )
    ranges += [(1, 4096, 8191, 1), (1, -256, -1, 2)]
    bounded_ranges = [entry for entry in ranges if entry[1] is not None]
    positions = {min_long, max_long} | {
        position
        for _, first, last, _ in bounded_ranges[2:]
        for position in (first - 1, first, (first + last) // 2, last, last + 1)
    }
    points = sorted((key, position) for key in (1, 2, 3) for position in positions)
    tables = table(spark, "key position", points), table(
        spark, "key first last value", ranges
    )
    args = *tables, ["key"], "position", "first", "last"
    result = with_min_over_covering_ranges(*args)

    def get_covering_min(key, position):
        key_ranges = (entry[1:] for entry in bounded_ranges if entry[0] == key)
        covering_values = (
            value for first, last, value in key_ranges if first <= position <= last
        )
        return min(covering_values, default=None)

    assert collect_sorted_tuples(result) == [
        (*point, get_covering_min(*point)) for point in points
    ]
    flags = with_coverage_flags(
        *args, {"at_all": F.lit(True), "by_small": F.col("value") < 300}
    )
    assert collect_sorted_tuples(flags) == [
        (*p, get_covering_min(*p) is not None, get_covering_min(*p) in range(300))
        for p in points
    ]


def test_resolves_long_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1, 2.0) for node in range(1, 71)]
    cycles = [
        (100, 100, 1.0),
        (101, 102, 1.0),
        (102, 103, 1.0),
        (103, 101, 1.0),
        (104, 101, 1.0),
    ]
    result = resolve_chains(table(spark, "node target factor", chain + cycles))
    assert collect_sorted_tuples(result) == [
        (node, 0, node, 2.0**node) for node in range(1, 71)
    ]


def test_connected_components_of_random_path_and_star_graphs(spark, chance):
    nodes = chance.sample(range(1000), 260)
    groups = [nodes[:200], nodes[200:203], nodes[203:]]
    edges = [edge for group in groups[:2] for edge in zip(group, group[1:])]
    edges += [(max(groups[2]), node) for node in groups[2]]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert collect_sorted_tuples(
        connected_components(table(spark, "a b", edges * 2))
    ) == sorted(expected)
