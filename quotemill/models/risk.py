"""Next-day value at risk (VaR) by filtered historical simulation."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.numeric import grid_quantile, twice_median
from quotemill.models.linear import FIRST_TEST_DATE, BacktestResult
from quotemill.operators.daily import symbol_date_window, get_daily_closes, log_return
from quotemill.sources.tables import HISTORY
from quotemill.workspace import materialize_with_metrics

_SCALE_WINDOW = 30
_LEVEL_WINDOW = 5

# A price that doubles or halves overnight is more often a bad tick than a market move.
_OUTLIER_MOVE_THRESHOLD = math.log(2)

# Weight of the market-wide volatility prior, in observations. Stabilises estimates for new symbols.
_PRIOR_WEIGHT = 2

# Defaults without training data: the typical absolute daily return, and VaR as a multiple of it.
_DEFAULT_MOVE = 0.02
_DEFAULT_MULTIPLE = -2.0


def backtest_risk(
    closes: DataFrame, first_test_date: date = FIRST_TEST_DATE, alpha: float = 0.05
) -> BacktestResult:
    """Predict the ``alpha`` quantile of each test return from the symbol's earlier closes.

    A close far above its recent median is expected to revert. Training residuals are standardised
    by each symbol's recent volatility and pooled. The predicted floor is the expected reversion
    plus the pooled quantile scaled by the symbol's volatility.
    """
    actual = F.col("actual_return")
    is_test = F.col("target_date") >= first_test_date
    train_return = F.when(~is_test, actual)
    examples, train_stats = materialize_with_metrics(
        _build_examples(closes),
        "risk-examples",
        move=grid_quantile(F.when(actual != 0, F.abs(train_return)), 0.5, bound=1),
        constant_floor=grid_quantile(train_return, alpha, bound=10),
    )
    prior = _PRIOR_WEIGHT * (train_stats["move"] or _DEFAULT_MOVE)
    volatility = (F.col("moved") + prior) / (F.col("moves") + _PRIOR_WEIGHT)
    scaled_residual = (actual - F.col("fallback")) / volatility
    multiple = (
        examples.filter(~is_test)
        .agg(grid_quantile(scaled_residual, alpha, bound=1000))
        .first()[0]
    )

    floor = F.col("fallback") + volatility * (
        _DEFAULT_MULTIPLE if multiple is None else multiple
    )
    predictions = examples.filter(is_test).select(
        "symbol",
        "target_date",
        actual,
        floor.alias("predicted_floor"),
        (actual < floor).alias("breached"),
    )

    def pinball_loss(prediction: Column) -> Column:
        error = actual - prediction
        return F.avg(F.greatest(alpha * error, (alpha - 1) * error))

    metrics = predictions.agg(
        F.avg(F.col("breached").cast("int")).alias("breach_share"),
        pinball_loss(F.col("predicted_floor")).alias("loss"),
        pinball_loss(F.lit(train_stats["constant_floor"])).alias("baseline_loss"),
    )
    return BacktestResult(predictions, metrics.first().asDict())


def _build_examples(closes: DataFrame) -> DataFrame:
    """Pair each return with trailing volatility inputs (outliers excluded) and expected reversion."""
    trailing_window = symbol_date_window().rowsBetween(-_SCALE_WINDOW, -1)
    abs_return = F.abs("actual_return")
    inlier_move = F.when(abs_return < _OUTLIER_MOVE_THRESHOLD, abs_return)
    log_prices = F.collect_list("level").over(
        symbol_date_window().rowsBetween(-_LEVEL_WINDOW, -1)
    )
    excess = (
        F.lag("level").over(symbol_date_window())
        - twice_median(F.sort_array(log_prices)) / 2
    )
    return (
        closes.withColumns(
            {"actual_return": log_return(), "level": F.log("close_price")}
        )
        .select(
            "symbol",
            F.col("close_date").alias("target_date"),
            "actual_return",
            F.count(inlier_move).over(trailing_window).alias("moves"),
            F.coalesce(F.sum(inlier_move).over(trailing_window), F.lit(0.0)).alias(
                "moved"
            ),
            F.when(excess >= _OUTLIER_MOVE_THRESHOLD, -excess)
            .otherwise(0.0)
            .alias("fallback"),
        )
        .filter(F.col("actual_return").isNotNull())
    )


def downside_risk_model(
    spark: SparkSession,
    data_dir: str,
    first_test_date: date = FIRST_TEST_DATE,
    reports: str | None = None,
) -> DataFrame:
    """Predict each symbol's 5% VaR for every test date and flag the returns that breach it."""
    backtest = backtest_risk(
        get_daily_closes(HISTORY.read(spark, data_dir)), first_test_date
    )
    return backtest.reported("downside_risk_model", reports)
