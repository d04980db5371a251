"""Linear models trained with MLlib and scored with native column expressions.

Scoring needs neither vectors nor Python UDFs, so it works the same in batch and streaming queries.
"""

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.sources import files
from quotemill.workspace import get_checkpoint_root

log = logging.getLogger(__name__)

# Backtests train on the dates before this one and are evaluated on the rest.
FIRST_TEST_DATE = date(2025, 1, 6)

# A small ridge penalty keeps the fit well defined when features are constant or duplicated.
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class BacktestResult:
    """A model's out-of-sample ``predictions`` and their evaluation metrics."""

    predictions: DataFrame
    quality: Mapping[str, float | None]

    def reported(self, name: str, report_dir: str | None = None) -> DataFrame:
        """Log the metrics, save them for `read_backtest_metrics` and return the predictions."""
        spark = self.predictions.sparkSession
        log.info("%s on the test dates: %s", name, self.quality)
        files.write_text(
            spark, _report_path(spark, name, report_dir), json.dumps(self.quality)
        )
        return self.predictions


def read_backtest_metrics(
    spark: SparkSession, name: str, report_dir: str | None = None
) -> dict[str, float | None]:
    """Read the metrics that the latest backtest of job ``name`` saved in ``report_dir``."""
    return json.loads(files.read_text(spark, _report_path(spark, name, report_dir)))


def _report_path(spark: SparkSession, name: str, report_dir: str | None) -> str:
    return f"{report_dir or f'{get_checkpoint_root(spark)}/model-quality'}/{name}.json"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column. Null features are treated as zero."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (
            weight * _feature_column(name) for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the linear predictor from log odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        return cls(**json.loads(files.read_text(spark, path)))


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a logistic regression on a boolean label; use its smoothed rate if a class is absent."""
    num_positive, num_negative = examples.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    if not (num_positive and num_negative):
        return LinearModel(math.log((num_positive + 1) / (num_negative + 1)))
    return _fit(
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4),
        examples,
        feature_cols,
        label_col,
    )


def fit_least_squares(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a linear regression in a single pass. With no examples, the model predicts zero."""
    if examples.isEmpty():
        return LinearModel()
    return _fit(
        LinearRegression(regParam=_RIDGE_PENALTY, solver="normal"),
        examples,
        feature_cols,
        label_col,
    )


def area_under_roc(
    predictions: DataFrame, probability_col: str, label_col: str
) -> float | None:
    """Return the area under the ROC curve, or None if either class is absent.

    Probabilities are rounded to five decimal places, so at most 100,001 bins are sorted.
    """
    bins = predictions.groupBy(F.round(probability_col, 5).alias("level")).agg(
        F.count_if(label_col).cast("double").alias("positive"),
        F.count_if(~F.col(label_col)).cast("double").alias("negative"),
    )
    negatives_below = (
        F.sum("negative").over(Window.orderBy("level")) - F.col("negative") / 2
    )
    concordance = bins.withColumn("wins", F.col("positive") * negatives_below)
    return concordance.agg(
        F.try_divide(F.sum("wins"), F.sum("positive") * F.sum("negative"))
    ).first()[0]


def _feature_column(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def _fit(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> LinearModel:
    vector = array_to_vector(F.array(*map(_feature_column, feature_cols)))
    model = estimator.fit(
        examples.select(
            vector.alias("features"), F.col(label_col).cast("double").alias("label")
        )
    )
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(feature_cols, weights)))
