"""Scaling tests: cost depends on batch size, not table size, and hot keys do not cause skew."""

import json
import re
import tracemalloc
from collections import defaultdict
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from quotemill.market.correlation import plan_block_pairs, find_correlated_pairs
from quotemill.market.routes import find_conversion_routes
from quotemill.models.neighbours import find_nearest_neighbours
from quotemill.operators.graphs import connected_components
from quotemill.operators.vectors import build_return_series
from quotemill.plans.maintenance import KeyedHistory
from quotemill.sources.tables import HISTORY
from quotemill.streaming.alerts import PriceAlerts
from quotemill.streaming.conversion import LiveConversion
from quotemill.streaming.dedup import FirstArrivals
from quotemill.streaming.deltas import FAN_IN_CONF_KEY, DeltaTable
from quotemill.streaming.drills import batch_error_isolation
from quotemill.streaming.job import MicroBatch
from quotemill.streaming.quotes import LiveCandles, PriceBoard
from quotemill.streaming.traffic import SlidingBreadth
from tests.support import (
    at,
    make_df,
    message,
    to_epoch_millis,
    make_pair,
    make_returns_df,
    stored,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def recorded_stages(spark, tmp_path_factory):
    """Return a context manager for per-stage task metrics, loaded from the event log on exit."""

    @contextmanager
    def record_stage_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        jvm = spark._jvm
        sc = spark._jsc.sc()
        conf = sc.getConf()
        for name in ("compress", "rolling.enabled"):
            conf.set(f"spark.eventLog.{name}", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        sc.addSparkListener(listener)
        metrics_by_stage = defaultdict(list)
        try:
            yield metrics_by_stage.values()
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, (log_dir / "events").read_bytes().splitlines()):
            if "Task Metrics" in event:
                metrics_by_stage[event["Stage ID"]].append(event["Task Metrics"])

    return record_stage_metrics


def count_input_rows(stages):
    return sum(
        task["Input Metrics"]["Records Read"] for stage in stages for task in stage
    )


def assert_balanced_shuffles(stages, min_rows):
    shuffle_reads = (
        [task["Shuffle Read Metrics"]["Total Records Read"] for task in stage]
        for stage in stages
    )
    large_shuffles = [counts for counts in shuffle_reads if sum(counts) >= min_rows]
    assert large_shuffles and all(
        max(counts) <= 2 * sum(counts) / 8 for counts in large_shuffles
    ), large_shuffles


@pytest.fixture
def plain_shuffles(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )


@pytest.mark.parametrize(
    "kind",
    [
        FirstArrivals,
        PriceBoard,
        LiveCandles,
        SlidingBreadth,
        PriceAlerts,
        LiveConversion,
    ],
)
def test_single_message_batch_reads_and_writes_few_state_rows(
    spark, tmp_path, recorded_stages, kind
):
    spark = spark.newSession()
    spark.conf.set(FAN_IN_CONF_KEY, "8")
    spark.conf.set("parquet.page.row.count.limit", "100")
    pairs_df = make_df(spark, "trading_pairs", [make_pair("S7", "ORUX")])
    job = kind(spark, str(tmp_path), *[pairs_df] * (kind is LiveConversion))

    def process_batch(batch_id, indices):
        def make_quote(n):
            symbol = "S7ORUX" if kind is LiveConversion else f"S{n}ORUX"
            return {
                "symbol": symbol,
                "closeTime": to_epoch_millis(at(minutes=n)),
                "lastPrice": 1,
            }

        rows = (
            message(n + 10**6 * batch_id, make_quote(n), at(minutes=n)) for n in indices
        )
        job.process(
            job.prepare(make_df(spark, "ticker_messages", rows)),
            MicroBatch("stream", batch_id),
        )

    process_batch(0, range(20_000))
    with recorded_stages() as stages:
        process_batch(1, [20_000 if kind is FirstArrivals else 7777])
    tasks = sum(stages, [])
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 1000
    assert 0 < sum(task["Output Metrics"]["Records Written"] for task in tasks) <= 3


def test_error_policies_share_one_scan_per_batch(spark, tmp_path, recorded_stages):
    rows = (message(n, {"symbol": "A"}, at(weeks=n // 1000)) for n in range(3000))
    data_dir = write_tables(tmp_path, ticker_messages=rows)
    with recorded_stages() as stages:
        result_df = batch_error_isolation(spark, data_dir)
    # Expect one scan to split the table, one to parse each batch, and a re-read of the failed
    # batch on restart.
    assert 7000 <= count_input_rows(stages) < 8000
    assert result_df.count() == 8000


def test_seeding_reads_history_once(spark, tmp_path, recorded_stages):
    rows = (stored("A", at(minutes=n) if n % 100 else None) for n in range(1000))
    history_df = HISTORY.read(
        spark, write_tables(tmp_path / "tables", ticker_history=rows)
    )
    table = KeyedHistory(spark, str(tmp_path / "keyed"))
    with recorded_stages() as stages:
        table.seed(history_df)
    assert (table.read().count(), table.undated.read().count()) == (990, 10)
    assert count_input_rows(stages) == 1000 + 10


@pytest.mark.parametrize("close_time", [at(), None], ids=["dated", "undated"])
def test_seeding_avoids_skew_from_duplicate_rows(
    spark, tmp_path, plain_shuffles, recorded_stages, close_time
):
    rows = [
        stored(f"S{n}", at()) if n % 3 else stored("HOT", close_time)
        for n in range(6000)
    ]
    history_df = make_df(spark, "ticker_history", rows)
    with recorded_stages() as stages:
        KeyedHistory(spark, str(tmp_path)).seed(history_df)
    assert_balanced_shuffles(stages, 4000)


def test_compaction_merges_runs_without_losing_or_duplicating_rows(spark, tmp_path):
    table = DeltaTable(spark, str(tmp_path), "id bigint", cluster=F.col("id"))
    for batch_id in [0, 1, 1, 2, 3, 3, 4, 5]:
        table.add(
            spark.range(1000 * batch_id, 1000 * batch_id + 1000),
            MicroBatch("stream", batch_id),
        )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        spark.range(6000)
    )
    assert (
        len({re.search("level[^/]+", path)[0] for path in table.read().inputFiles()})
        == 2
    )
    for keys_df in (spark.range(4998, 5002), spark.range(2000, 5002)):
        assert collect_sorted_tuples(
            table.before(MicroBatch("stream", 5), keys_df)
        ) == collect_sorted_tuples(keys_df.where("id < 5000"))
    with pytest.raises(ValueError, match="other progress"):
        table.add(spark.range(1), MicroBatch("another", 0))


def test_connected_components_avoids_skew_on_giant_component_root(
    spark, plain_shuffles, recorded_stages
):
    edges_df = spark.range(1, 20_000).select(
        F.least(F.col("id") - 1, F.lit(3)).alias("a"), "id"
    )
    with recorded_stages() as stages:
        components_df = connected_components(edges_df.toDF("a", "b"))
        assert collect_sorted_tuples(components_df.groupBy("component").count()) == [
            (0, 19_999)
        ]
    assert_balanced_shuffles(stages, 10_000)


def test_conversion_routes_avoid_skew_on_common_currency(
    spark, plain_shuffles, recorded_stages
):
    pairs = [make_pair(f"A{n}", "VELD" if n % 3 else "ORUX") for n in range(6000)]
    pairs.append(make_pair("ORUX", "VELD"))
    prices = (stored(row["symbol"], at(), last_price=2) for row in pairs)
    history_df = make_df(spark, "ticker_history", prices)
    with recorded_stages() as stages:
        routes_df = find_conversion_routes(
            history_df, make_df(spark, "trading_pairs", pairs)
        )
        assert collect_sorted_tuples(routes_df.groupBy("common_value").count()) == [
            (1, 1),
            (4, 2000),
            (2, 4001),
        ]
    assert_balanced_shuffles(stages, 3000)


def test_block_pruning_by_date_and_distance_keeps_all_correlated_pairs(spark):
    rng, series = np.random.default_rng(0), {}
    for period in range(2):
        for sector in range(3):
            sector_returns = rng.normal(size=40)
            for member in range(40):
                symbol_returns = sector_returns + rng.normal(0, 0.001, 40) * (
                    member > 2
                )
                padded = [*[None] * 20 * period, *symbol_returns, *[None] * 20]
                series[f"{period}-{sector}-{member:02}"] = padded[:60]
    returns_df = make_returns_df(spark, series)
    _, block_pairs_df = plan_block_pairs(
        build_return_series(returns_df, 30), 0.9, 30, block_size=10
    )
    assert block_pairs_df.count() == 6 * 4 * 4

    exact_corr = pd.DataFrame(series, dtype=float).corr(min_periods=30).stack()
    actual = collect_sorted_tuples(
        find_correlated_pairs(returns_df, block_size=10),
        "symbol_a",
        "symbol_b",
        "correlation",
    )
    assert actual == [
        (a, b, pytest.approx(r))
        for (a, b), r in exact_corr[exact_corr >= 0.9].items()
        if a < b
    ]


def matrix_to_returns_df(spark, matrix):
    return make_returns_df(
        spark, {f"{index:04}": row for index, row in enumerate(matrix)}
    )


@pytest.mark.parametrize(
    ("alike", "symbols", "days"), [(2, 4000, 90), (300, 300, 1200)]
)
def test_tile_peak_memory_is_small_multiple_of_input_size(
    spark, monkeypatch, alike, symbols, days
):
    matrix = np.random.default_rng(0).normal(size=(symbols, days))
    matrix[:alike] = matrix[0] + 0.01 * matrix[:alike]
    calls = []
    original_apply = GroupedData.applyInArrow

    def spy_apply_in_arrow(grouped, func, schema):
        calls.append((grouped._df.toArrow().to_batches(), func))
        return original_apply(grouped, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    find_correlated_pairs(matrix_to_returns_df(spark, matrix), block_size=symbols)
    [(tile_batches, search_tile)] = calls
    tracemalloc.start()
    try:
        pair_count = sum(map(len, search_tile(iter(tile_batches))))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pair_count == alike * (alike - 1) // 2
    assert peak_bytes < 5 * matrix.nbytes


def assert_exact_neighbours(neighbours_df, matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -2)
    rows = np.array(
        collect_sorted_tuples(
            neighbours_df, "symbol", "place", "neighbour", "similarity"
        ),
        dtype=float,
    )
    symbols, ranks, neighbours = rows[:, :3].astype(int).T
    assert ranks.tolist() == [1, 2, 3, 4, 5] * len(matrix)
    assert len(set(zip(symbols, neighbours))) == len(rows)
    assert abs(rows[:, 3] - cosines[symbols, neighbours]).max() < 1e-12
    assert abs(rows[:, 3] - np.sort(cosines)[:, :-6:-1].ravel()).max() < 1e-12


def test_neighbour_search_bounds_shuffle_size_for_uncorrelated_series(
    spark, recorded_stages
):
    matrix = np.random.default_rng(0).normal(size=(3000, 64))
    with recorded_stages() as stages:
        neighbours_df = find_nearest_neighbours(matrix_to_returns_df(spark, matrix))
        neighbours_df.write.format("noop").mode("append").save()
    tasks = sum(stages, [])
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    output_bytes = sum(task["Output Metrics"]["Bytes Written"] for task in tasks)
    assert shuffle_bytes + output_bytes < 15 * matrix.nbytes
    assert_exact_neighbours(neighbours_df, matrix)


def test_neighbour_search_is_exact_with_duplicate_and_near_duplicate_series(spark):
    matrix = np.random.default_rng(1).normal(size=(1200, 40))
    matrix[:300] = matrix[0]
    matrix[300:600] = matrix[300] + 1e-4 * matrix[300:600]
    assert_exact_neighbours(
        find_nearest_neighbours(matrix_to_returns_df(spark, matrix)), matrix
    )
