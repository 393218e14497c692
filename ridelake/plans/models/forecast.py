"""Forecast each ride's mean wait for the next hour.

A linear model predicts the change from the previous hour on a log scale, so one model fits both low- and high-demand
rides and outliers such as 999 have little effect. The features are the previous hour's last wait relative to its mean,
that hour's deviation from the ride's average, and the park's average change at that hour of day.
"""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lag,
    least,
    lit,
    struct,
    zeroifnull,
)

from ridelake.functions.clock import (
    HOUR,
    elapsed_micros,
    to_utc,
    period_start,
    add_micros,
    utc_day,
    utc_hour,
)
from ridelake.functions.waits import RIDE_KEY, filter_valid_waits
from ridelake.operators.keyed import null_safe_join
from ridelake.operators.timeline import with_bounded_window
from ridelake.plans.models.fitting import (
    DEFAULT_SPLIT,
    fit_linear_score,
    with_target_encoding,
)
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# Minutes added before the log transform, so that a change from 0 to 5 is not disproportionately large.
_LOG_OFFSET = 5.0
_FEATURES = ("late_trend", "pull_to_level", "usual_change")


class ForecastErrors(NamedTuple):
    """Mean absolute errors in minutes for the model and the persistence (previous hour) baseline."""

    hours: int
    model: float | None
    baseline: float | None


def _log_transform(wait_col: str) -> Column:
    return F.log(col(wait_col) + _LOG_OFFSET)


def _get_consecutive_hours(readings: DataFrame) -> DataFrame:
    """Aggregate valid waits per ride and hour, keeping only hours whose preceding hour also has data."""
    hourly_waits = (
        filter_valid_waits(readings, *RIDE_KEY)
        .groupBy(*RIDE_KEY, period_start("timestamp", HOUR).alias("hour_start"))
        .agg(
            avg("wait_time").alias("actual_wait"),
            F.max(struct("timestamp", "wait_time"))["wait_time"].alias("last_wait"),
        )
    )
    previous_row = lag(struct("hour_start", "actual_wait", "last_wait"))
    return (
        with_bounded_window(
            hourly_waits,
            RIDE_KEY,
            "hour_start",
            lambda window: {"before": previous_row.over(window)},
            before=HOUR,
        )
        .filter(elapsed_micros("before.hour_start", "hour_start") == HOUR)
        .selectExpr(
            *RIDE_KEY,
            "hour_start",
            "actual_wait",
            "before.actual_wait AS previous_wait",
            "before.last_wait",
        )
    )


def forecast_waits(readings: DataFrame, split: datetime = DEFAULT_SPLIT) -> DataFrame:
    """Train on hours that end by ``split`` and return a ``predicted_wait`` for hours that start at or after it.

    If the training set is empty, the forecast falls back to the last wait reported in the previous hour.
    """
    split = to_utc(split)
    hourly_waits = checkpoint(
        _get_consecutive_hours(readings).withColumns(
            {
                "day": utc_day("hour_start"),
                "hour_of_day": utc_hour("hour_start"),
                "is_training": add_micros("hour_start", HOUR) <= split,
                "label": _log_transform("actual_wait")
                - _log_transform("previous_wait"),
                "late_trend": _log_transform("last_wait")
                - _log_transform("previous_wait"),
            }
        )
    )
    training_data = hourly_waits.filter("is_training")
    ride_means = training_data.groupBy(*RIDE_KEY).agg(
        avg(_log_transform("previous_wait")).alias("level")
    )
    features = with_target_encoding(
        hourly_waits,
        ["park_id", "hour_of_day"],
        "usual_change",
        col("label"),
        lit(1),
        10,
    )
    features = null_safe_join(features, ride_means, RIDE_KEY, "left").withColumn(
        "pull_to_level", zeroifnull(col("level") - _log_transform("previous_wait"))
    )

    if training_data.isEmpty():
        log.warning(
            "no hour to learn from ends by %s; repeating the last posted wait", split
        )
        log_change = col("late_trend")
    else:
        regression = LinearRegression(
            solver="normal", regParam=1e-6, standardization=False
        )
        log_change = fit_linear_score(
            regression, features.filter("is_training"), _FEATURES
        )
    predicted_wait = greatest(
        exp(_log_transform("previous_wait") + least(log_change, lit(50.0)))
        - _LOG_OFFSET,
        lit(0.0),
    )
    return features.filter(col("hour_start") >= split).select(
        *RIDE_KEY,
        "hour_start",
        "actual_wait",
        "previous_wait",
        predicted_wait.alias("predicted_wait"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> ForecastErrors:
    """Compute the mean absolute error of ``forecasts`` and of the persistence baseline."""
    errors = (
        avg(F.abs(col(name) - col("actual_wait")))
        for name in ("predicted_wait", "previous_wait")
    )
    return ForecastErrors(*forecasts.agg(count("*"), *errors).first())


@job
def wait_forecast_next_hour(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Forecast hourly waits for the test period from the earlier history and log the mean absolute errors."""
    forecasts = checkpoint(
        forecast_waits(read_dataset(spark, data_dir, "ride_history"), split)
    )
    log.info(
        "mean absolute error over %d hours: model %s, past hour %s",
        *evaluate_forecasts(forecasts),
    )
    return forecasts
