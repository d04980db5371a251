"""Edge-case tests for market analytics."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from quotemill.market.correlation import find_correlated_pairs, find_correlation_groups
from quotemill.market.indicators import ema_macd, relative_strength
from quotemill.market.returns import compute_betas, max_drawdown
from quotemill.market.routes import asset_conversion_routes
from quotemill.market.sketches import (
    ActiveSymbolSketches,
    approx_active_symbols,
    approx_change_quantiles,
)
from quotemill.operators.daily import daily_returns
from quotemill.sources.tables import HISTORY
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_df,
    make_pair,
    collect_records,
    make_returns_df,
    run_reference_sql,
    stored,
    collect_sorted_tuples,
    write_tables,
)


def closes(symbol, prices):
    return [
        stored(symbol, at(days=day_offset), last_price=price)
        for day_offset, price in enumerate(prices)
    ]


def test_max_drawdown_breaks_ties_by_earliest_trough(spark, tmp_path):
    rows = closes("A", ["0.3", "0.3", "0.27", "0.29", "1", "0.9"]) + closes(
        "B", [1, 1, 2]
    )
    actual = collect_sorted_tuples(
        max_drawdown(spark, write_tables(tmp_path, ticker_history=rows))
    )
    assert actual == [
        ("A", pytest.approx(0.1), day(0), day(2), day(4)),
        ("B", 0, None, None, None),
    ]


@pytest.mark.parametrize("job", [ema_macd, relative_strength])
def test_recursive_indicators_match_reference_on_multi_year_history(
    spark, tmp_path, job
):
    rng = random.Random(5)
    rows = closes("LONG", [rng.randrange(1, 999) for _ in range(1500)]) + closes(
        "ONCE", [1]
    )
    data_dir = write_tables(tmp_path, ticker_history=rows)
    assert_same_rows(job(spark, data_dir), run_reference_sql(job.__name__, data_dir))


@pytest.mark.parametrize("extra_pairs", [0, 12, 80])
def test_conversion_routes_handle_long_paths_cycles_and_shortcuts(
    spark, tmp_path, extra_pairs
):
    rng = random.Random(extra_pairs)
    assets = ["VELD", *(f"C{i}" for i in range(70))]
    edges = [*zip(assets, assets[1:]), ("R1", "R2"), ("R2", "R3"), ("R3", "R1")]
    edges += [rng.choices(assets, k=2) for _ in range(extra_pairs)]
    symbols = rng.sample(range(999), len(edges))
    pairs = [
        make_pair(*rng.sample(edge, 2), symbol=str(symbol))
        for edge, symbol in zip(edges, symbols)
    ]
    history = [
        stored(row["symbol"], at(), last_price=rng.uniform(0.5, 2)) for row in pairs
    ]
    data_dir = write_tables(tmp_path, ticker_history=history, trading_pairs=pairs)
    expected = run_reference_sql("asset_conversion_routes", data_dir)
    assert_same_rows(asset_conversion_routes(spark, data_dir), expected)


@pytest.mark.parametrize("block_size", [3, 40])
def test_correlations_are_independent_of_block_size(spark, small_dir, block_size):
    returns = daily_returns(HISTORY.read(spark, small_dir))
    pairs = find_correlated_pairs(returns, block_size=block_size)
    assert_same_rows(pairs, run_reference_sql("correlated_symbols", small_dir))
    groups = find_correlation_groups(returns, block_size=block_size)
    assert_same_rows(groups, run_reference_sql("comovement_groups", small_dir))


def test_correlations_use_only_overlapping_days_and_skip_constant_series(spark):
    base_returns = np.random.default_rng(1).normal(0, 0.01, 40)
    series = {
        "SPIKE_FIRST": [50.0, *base_returns, None],
        "SPIKE_LAST": [None, *base_returns, -50.0],
        "STEADY_CLIMB": [None, *(0.1 + base_returns * 1e-6), None],
        "CONSTANT": [None, *[0.1] * 40, None],
        "CONSTANT_TOO": [None, *[0.1] * 40, None],
        "TOO_SHORT": [0.1, *base_returns[:28], *[None] * 12, 0.1],
    }
    assert collect_sorted_tuples(
        find_correlated_pairs(make_returns_df(spark, series))
    ) == [
        ("SPIKE_FIRST", "SPIKE_LAST", 40, pytest.approx(1)),
        ("SPIKE_FIRST", "STEADY_CLIMB", 40, pytest.approx(1)),
        ("SPIKE_LAST", "STEADY_CLIMB", 40, pytest.approx(1)),
    ]


def test_correlation_prefilter_has_no_false_negatives_near_threshold(spark):
    rng, series = np.random.default_rng(3), {}
    for i in range(150):
        noise = rng.normal(size=(40, 2))
        basis_x, basis_y = np.linalg.qr(noise - noise.mean(axis=0)).Q.T
        target_corr = 0.9 + (-1) ** i * 1e-8
        spike = 10.0 ** (i % 5)
        series[f"{i:03}A"] = [spike, *basis_x, None]
        series[f"{i:03}B"] = [
            None,
            *(target_corr * basis_x + (1 - target_corr**2) ** 0.5 * basis_y),
            3.0,
        ]
    actual = collect_sorted_tuples(
        find_correlated_pairs(make_returns_df(spark, series)), "symbol_a", "symbol_b"
    )
    exact_corr = pd.DataFrame(series).corr(min_periods=30).stack()
    assert actual == [(a, b) for a, b in exact_corr[exact_corr >= 0.9].index if a < b]
    assert [int(a[:3]) for a, b in actual if a[:3] == b[:3]] == list(range(0, 150, 2))


def test_many_identical_series_form_one_group(spark):
    rng = np.random.default_rng(2)
    base_returns = rng.normal(size=35)
    series = {f"COPY{i:03}": base_returns for i in range(700)}
    series["ALONE"] = rng.normal(size=35)
    groups = find_correlation_groups(
        make_returns_df(spark, series), block_size=400
    ).drop("symbol")
    assert collect_sorted_tuples(groups.distinct()) == [("ALONE", 1), ("COPY000", 700)]


def test_beta_is_undefined_for_constant_or_missing_benchmark(spark):
    returns = make_returns_df(spark, {"FLAT": [0.1] * 20, "MOVING": [0.1, -0.2] * 10})
    assert collect_sorted_tuples(compute_betas(returns, "FLAT")) == [
        ("FLAT", 20, None, None),
        ("MOVING", 20, None, None),
    ]
    assert collect_sorted_tuples(compute_betas(returns, "MOVING"))[0] == (
        "FLAT",
        20,
        0.0,
        None,
    )
    assert compute_betas(returns, "ABSENT").isEmpty()


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_active_symbol_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    active_symbols_by_date = defaultdict(set)
    for row in collect_records(
        run_reference_sql("dated_history", data_dir).select(
            ["close_date", "symbol", "count"]
        )
    ):
        if (row["count"] or 0) > 0:
            active_symbols_by_date[row["close_date"]].add(row["symbol"])
    estimates = collect_sorted_tuples(approx_active_symbols(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(active_symbols_by_date)
    for date, *counts in estimates:
        for window_days, estimate in zip((1, 7, 30), counts):
            exact_count = len(
                set().union(
                    *(
                        active_symbols_by_date[date - timedelta(lag)]
                        for lag in range(window_days)
                    )
                )
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_sketches_update_incrementally_and_ignore_duplicates(spark, tmp_path):
    sketches = ActiveSymbolSketches(spark, str(tmp_path / "sketches"))
    for symbol_ids in (range(30_000), range(20_000, 50_000)):
        rows = (stored(str(symbol_id), at(), count=1) for symbol_id in symbol_ids)
        sketches.add(make_df(spark, "ticker_history", rows))
    assert collect_sorted_tuples(sketches.estimates([1])) == [
        (day(0), pytest.approx(50_000, rel=0.03))
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_change_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    changes_by_date = defaultdict(list)
    columns = ["close_date", "price_change_percent"]
    for date, change in collect_sorted_tuples(
        run_reference_sql("dated_history", data_dir).select(columns).drop_null()
    ):
        changes_by_date[date].append(change)
    actual = collect_sorted_tuples(approx_change_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (date, len(values)) for date, values in changes_by_date.items()
    ]
    for date, count, *estimates in actual:
        for quantile, estimate in zip((0.01, 0.25, 0.5, 0.75, 0.99), estimates):
            ranks = [
                rank
                for rank, value in enumerate(changes_by_date[date], 1)
                if value == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_change_quantiles_preserve_decimal_precision(spark, tmp_path):
    values = ["999999999999.99999999", "-123456789012.12345678", "9999999.99999999"]
    rows = [
        stored("A", at(days=n), price_change_percent=value)
        for n, value in enumerate(values)
    ]
    actual = approx_change_quantiles(spark, write_tables(tmp_path, ticker_history=rows))
    assert collect_sorted_tuples(actual) == [
        (day(n), 1, *[Decimal(value)] * 5) for n, value in enumerate(values)
    ]
