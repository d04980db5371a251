"""Test the query plan properties that jobs need in order to scale to a large cluster."""

import re
from datetime import UTC, datetime

import pytest

from quotemill.catalog import jobs
from quotemill.operators.snapshots import extract_latest_tickers, split_snapshots
from quotemill.operators.tickers import (
    accepted_tickers,
    history_messages,
    unfit_messages,
)
from quotemill.plans.maintenance import downsample_history
from quotemill.sources.tables import FETCHES, HISTORY, MESSAGES

DAILY_JOBS = [
    "daily_price_grid",
    "ema_macd",
    "history_gaps",
    "max_drawdown",
    "moving_average_crossovers",
    "relative_strength",
    "rolling_volatility",
    "top_movers",
    "trades_without_overlap",
    "trailing_returns",
    "trend_streaks",
    "volume_spikes",
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("table", "step"),
    [
        (MESSAGES, accepted_tickers),
        (MESSAGES, unfit_messages),
        (FETCHES, split_snapshots),
        (HISTORY, history_messages),
    ],
)
def test_ingestion_steps_avoid_shuffles_and_python_udfs(
    spark, tiny_dir, plan_of, table, step
):
    assert not re.search(
        "Exchange|Python|Arrow", plan_of(step(table.read(spark, tiny_dir)))
    )


def test_filters_do_not_duplicate_json_parsing(spark, tiny_dir, plan_of):
    tickers = accepted_tickers(MESSAGES.read(spark, tiny_dir))
    filtered = tickers.filter("last_price > 0 AND close_time IS NOT NULL AND trend")
    assert plan_of(filtered).count("from_json") == plan_of(tickers).count("from_json")


@pytest.mark.parametrize("name", DAILY_JOBS)
def test_daily_jobs_prune_columns_and_aggregate_before_shuffle(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(jobs()[name](spark, tiny_dir))
    *later_stages, first_stage = plan.split("Exchange ")
    assert len(later_stages) == 2
    assert "Aggregate" in first_stage
    assert "IsNotNull(close_time)" in first_stage
    assert re.search("ReadSchema: (.*)", first_stage)[1].count(":") <= 3


def test_top_movers_applies_window_group_limit_before_shuffle(spark, tiny_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(jobs()["top_movers"](spark, tiny_dir))
    )


def test_deduplicating_reruns_does_not_shuffle_payload(spark, tiny_dir, plan_of):
    plan = plan_of(extract_latest_tickers(FETCHES.read(spark, tiny_dir)), "formatted")
    [exchange_input] = re.findall(r"Exchange\nInput .*", plan)
    assert "payload" not in exchange_input


def test_retention_cutoff_is_pushed_down_to_scan(spark, tiny_dir, plan_of):
    downsampled = downsample_history(
        HISTORY.read(spark, tiny_dir), datetime(2025, 1, 6, tzinfo=UTC)
    )
    assert "LessThan(close_time" in plan_of(downsampled, "formatted")
