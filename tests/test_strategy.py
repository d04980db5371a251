"""Test the trend strategy backtest against a day-by-day portfolio simulation."""

from collections import defaultdict

import pytest

from quotemill.market.strategy import trend_strategy_backtest
from tests.support import (
    at,
    day,
    make_pair,
    read_rows,
    stored,
    collect_sorted_tuples,
    write_tables,
)


def simulate_strategy(data_dir, quote_asset, fee_rate):
    pairs = read_rows(data_dir, "trading_pairs")
    eligible_symbols = {
        row["symbol"] for row in pairs if row["quote_asset"] == quote_asset
    }
    quotes_by_date = defaultdict(lambda: defaultdict(list))
    for row in read_rows(data_dir, "ticker_history"):
        if (
            row["symbol"] in eligible_symbols
            and row["close_time"]
            and (row["last_price"] or 0) > 0
        ):
            quote = row["close_time"], row["last_price"], (row["price_change"] or 0) > 0
            quotes_by_date[row["close_time"].date()][row["symbol"]].append(quote)
    cash, holdings, prices = 100, {}, {}
    for date, quotes_by_symbol in sorted(quotes_by_date.items()):
        prices |= {
            symbol: float(max(quotes)[1]) for symbol, quotes in quotes_by_symbol.items()
        }
        current_values = {
            symbol: quantity * prices[symbol] for symbol, quantity in holdings.items()
        }
        gross = cash + sum(current_values.values())
        selected = [
            symbol for symbol, quotes in quotes_by_symbol.items() if max(quotes)[2]
        ]
        target_values = {symbol: gross / len(selected) for symbol in selected}
        turnover = sum(
            abs(target_values.get(symbol, 0) - current_values.get(symbol, 0))
            for symbol in current_values | target_values
        )
        net = gross - fee_rate * turnover
        cash, holdings = 0 if selected else net, {
            symbol: net / len(selected) / prices[symbol] for symbol in selected
        }
        yield date, len(selected), pytest.approx(gross, rel=1e-9), pytest.approx(
            net, rel=1e-9
        )


@pytest.mark.parametrize(
    ("tables", "quote_asset", "fee_rate"),
    [
        ("small_dir", "VELD", 0.001),
        ("odd_dir", "VELD", 0.001),
        ("small_dir", "ORUX", 0.02),
    ],
)
def test_backtest_matches_daily_simulation(
    spark, request, tables, quote_asset, fee_rate
):
    data_dir = request.getfixturevalue(tables)
    expected = list(simulate_strategy(data_dir, quote_asset, fee_rate))
    assert expected
    assert (
        collect_sorted_tuples(
            trend_strategy_backtest(spark, data_dir, quote_asset, fee_rate)
        )
        == expected
    )


def test_backtest_buys_rebalances_and_exits_to_cash(spark, tmp_path):
    history = [
        stored("AVELD", at(), last_price=1, price_change=1),
        stored("AVELD", at(days=1), last_price=2, price_change=0),
        stored("BVELD", at(days=1), last_price=5, price_change=1),
        stored("AVELD", at(days=5), last_price=9),
    ]
    pairs = [make_pair("A", "VELD"), make_pair("B", "VELD")]
    data_dir = write_tables(tmp_path, ticker_history=history * 2, trading_pairs=pairs)
    actual = collect_sorted_tuples(
        trend_strategy_backtest(spark, data_dir, fee_rate=0.1)
    )
    expected = [(0, 1, 100, 90), (1, 1, 180, 144), (5, 0, 144, 129.6)]
    assert actual == [
        (day(n), position_count, *map(pytest.approx, values))
        for n, position_count, *values in expected
    ]
