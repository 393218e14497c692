"""Shared model utilities: the time-based train/test split, target encoding and linear scoring."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from ridelake.operators.keyed import null_safe_join

# By default, jobs train on readings before this timestamp and predict on readings at or after it.
DEFAULT_SPLIT = datetime(2025, 3, 24, tzinfo=UTC)


def with_target_encoding(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    target_sum: Column,
    weight: Column,
    smoothing: float,
) -> DataFrame:
    """Add ``output_col`` as ``sum(target_sum) / sum(weight)`` over the row's group on *other* training days.

    ``df`` must have ``day`` and ``is_training`` columns. A training row's own day is excluded to prevent target
    leakage; other rows use all training days. ``smoothing`` is added to the denominator, which shrinks groups with
    few observations towards zero.
    """
    is_training = col("is_training")
    daily_totals = df.groupBy(*keys, "day", "is_training").agg(
        F.sum(when(is_training, target_sum).otherwise(0)).alias("total"),
        F.sum(when(is_training, weight).otherwise(0)).alias("weight"),
    )
    other_total, other_weight = (
        F.sum(name).over(Window.partitionBy(*keys)) - col(name)
        for name in ("total", "weight")
    )
    encodings = daily_totals.select(
        *keys,
        "day",
        "is_training",
        (other_total / (other_weight + smoothing)).alias(output_col),
    )
    return null_safe_join(df, encodings, [*keys, "day", "is_training"])


def fit_linear_score(
    estimator: Estimator, training_data: DataFrame, feature_cols: Sequence[str]
) -> Column:
    """Fit a linear model to the ``label`` of ``training_data`` and return its score as a column expression."""
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector(array(*feature_cols)))
    )
    terms = (
        col(feature) * float(weight)
        for feature, weight in zip(feature_cols, model.coefficients, strict=True)
    )
    return sum(terms, lit(model.intercept))
