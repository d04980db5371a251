"""Forecast each trading pair's next-day turnover."""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.models.linear import FIRST_TEST_DATE, BacktestResult, fit_least_squares
from quotemill.operators.daily import (
    symbol_date_window,
    daily_turnovers,
    previous_day_value,
)
from quotemill.sources.tables import HISTORY
from quotemill.workspace import materialize

_AVERAGE_DAYS = (2, 7, 28)


def backtest_volume(
    history: DataFrame, first_test_date: date = FIRST_TEST_DATE
) -> BacktestResult:
    """Fit a linear model to the daily change in log turnover and forecast the test dates.

    Turnover is mean-reverting and has weekly seasonality, so the features are the previous day's
    deviation from each moving average and the target date's weekday.
    """
    actual = F.col("actual_level")
    previous = F.col("previous_level")
    features = {
        f"pull_{days}d": F.avg(actual).over(
            symbol_date_window().rangeBetween(-days, -1)
        )
        - previous
        for days in _AVERAGE_DAYS
    } | {
        day.name.lower(): F.weekday("close_date") == day.value
        for day in list(calendar.Day)[1:]
    }
    features_df = materialize(
        daily_turnovers(history)
        .select("symbol", "close_date", F.log("turnover").alias("actual_level"))
        .withColumn("previous_level", previous_day_value(actual))
        .withColumns({**features, "step": actual - previous})
        .filter(previous.isNotNull()),
        "volume-examples",
    )
    is_test = F.col("close_date") >= first_test_date
    model = fit_least_squares(features_df.filter(~is_test), list(features), "step")
    predictions = features_df.filter(is_test).select(
        "symbol",
        F.col("close_date").alias("target_date"),
        previous,
        actual,
        (previous + model.value()).alias("predicted_level"),
    )

    def rmse(forecast: Column) -> Column:
        return F.sqrt(F.avg((forecast - actual) ** 2))

    metrics = predictions.agg(
        rmse(F.col("predicted_level")).alias("rmse"),
        rmse(previous).alias("baseline_rmse"),
    )
    return BacktestResult(predictions, metrics.first().asDict())


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_test_date: date = FIRST_TEST_DATE,
    reports: str | None = None,
) -> DataFrame:
    """Return the predicted, actual and previous log turnover for each symbol and test date."""
    backtest = backtest_volume(HISTORY.read(spark, data_dir), first_test_date)
    return backtest.reported("volume_forecast", reports)
