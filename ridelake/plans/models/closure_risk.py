"""Predict the probability that an open ride closes within 30 minutes.

A logistic regression uses three features: the ride's closure rate on other days, the park's closure rate at that
time of day, and whether the ride recently reopened.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    exp,
    lead,
    lit,
    pmod,
    rint,
    when,
)

from ridelake.functions.clock import (
    DAY,
    MINUTE,
    elapsed_micros,
    to_utc,
    time_bucket_index,
    add_micros,
    utc_day,
)
from ridelake.functions.waits import RIDE_KEY
from ridelake.operators.keyed import null_safe_join
from ridelake.operators.timeline import with_bounded_window
from ridelake.plans.gold.availability import compute_ride_states
from ridelake.plans.models.fitting import (
    DEFAULT_SPLIT,
    fit_linear_score,
    with_target_encoding,
)
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.workspace import checkpoint

log = logging.getLogger(__name__)

HORIZON = 30 * MINUTE

# Cases with the same key have identical features, so the model works on counts aggregated by this key.
_FEATURE_GROUP_KEY = (*RIDE_KEY, "day", "time_of_day", "just_reopened", "is_training")
_ODDS_GROUP_KEYS = {"ride_odds": RIDE_KEY, "time_odds": ("park_id", "time_of_day")}
_PRIOR_CASES = 50


def build_closure_cases(readings: DataFrame) -> DataFrame:
    """Return open readings followed by a reading within the horizon, with ``closes_soon`` and ``just_reopened``."""
    closed_at = when(~col("is_open"), col("timestamp"))

    def build_horizon_flags(ride_window: WindowSpec) -> dict[str, Column]:
        past, future = (
            window.rowsBetween(Window.unboundedPreceding, 0)
            for window in (ride_window, ride_window.orderBy(desc("timestamp")))
        )
        gaps = {
            "is_followed": elapsed_micros(
                "timestamp", lead("timestamp").over(ride_window)
            ),
            "closes_soon": elapsed_micros("timestamp", F.min(closed_at).over(future)),
            "just_reopened": elapsed_micros(F.max(closed_at).over(past), "timestamp"),
        }
        return {name: (gap <= HORIZON).eqNullSafe(True) for name, gap in gaps.items()}

    states = with_bounded_window(
        compute_ride_states(readings),
        RIDE_KEY,
        "timestamp",
        build_horizon_flags,
        before=HORIZON,
        after=HORIZON,
    )
    return states.filter("is_open AND is_followed").select(
        *RIDE_KEY, "timestamp", "closes_soon", "just_reopened"
    )


def predict_closures(
    readings: DataFrame, split: datetime = DEFAULT_SPLIT, odds_step: float = 0.05
) -> DataFrame:
    """Train on cases whose label window ends before ``split`` and predict ``risk`` for cases at or after it.

    For training only, log odds are rounded to ``odds_step`` and identical cases are aggregated into one weighted row.
    This bounds the training set size regardless of history length. No case is dropped, and scoring uses exact odds.
    """
    split = to_utc(split)
    cases = checkpoint(build_closure_cases(readings)).withColumns(
        {
            "day": utc_day("timestamp"),
            "time_of_day": pmod(
                time_bucket_index("timestamp", HORIZON), lit(DAY // HORIZON)
            ),
            "is_training": add_micros("timestamp", HORIZON) < split,
        }
    )
    feature_groups = cases.groupBy(*_FEATURE_GROUP_KEY).agg(
        count("*").alias("cases"), count_if("closes_soon").alias("closures")
    )
    risks = _with_risk(checkpoint(feature_groups), odds_step)
    predictions = null_safe_join(
        cases.filter(col("timestamp") >= split), risks, _FEATURE_GROUP_KEY
    )
    return predictions.select(*RIDE_KEY, "timestamp", "closes_soon", "risk")


def _with_risk(feature_groups: DataFrame, odds_step: float) -> DataFrame:
    """Add the predicted ``risk``, using the smoothed base rate if the training set has fewer than two classes."""
    totals = (
        feature_groups.filter("is_training")
        .agg(F.sum("closures"), F.sum("cases"))
        .first()
    )
    closure_count, case_count = (total or 0 for total in totals)
    base_rate = (closure_count + 1) / (case_count + 2)
    if closure_count in (0, case_count):
        return feature_groups.withColumn("risk", lit(base_rate))

    excess_closures = col("closures") - col("cases") * base_rate
    for name, keys in _ODDS_GROUP_KEYS.items():
        rate = col(name) + base_rate
        feature_groups = with_target_encoding(
            feature_groups, keys, name, excess_closures, col("cases"), _PRIOR_CASES
        )
        feature_groups = feature_groups.withColumn(name, F.log(rate / (1 - rate)))
    feature_groups = checkpoint(
        feature_groups.withColumn("reopened", col("just_reopened").cast("double"))
    )

    feature_cols = [*_ODDS_GROUP_KEYS, "reopened"]
    training_data = (
        feature_groups.filter("is_training")
        .withColumns(
            {name: rint(col(name) / odds_step) * odds_step for name in _ODDS_GROUP_KEYS}
        )
        .selectExpr(
            *feature_cols,
            "stack(2, 1D, closures, 0D, cases - closures) AS (label, weight)",
        )
        .groupBy(*feature_cols, "label")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 0")
    )
    regression = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4)
    score = fit_linear_score(regression, checkpoint(training_data), feature_cols)
    return feature_groups.withColumn("risk", 1 / (1 + exp(-score)))


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of ``risk`` against ``closes_soon``, or None if either class is missing."""
    counts = checkpoint(
        predictions.groupBy(
            "risk", col("closes_soon").cast("double").alias("label")
        ).count()
    )
    if counts.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    ).evaluate(counts)


@job
def ride_closure_risk(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Predict closure risk for open readings in the test period and log the ROC AUC."""
    predictions = checkpoint(
        predict_closures(read_dataset(spark, data_dir, "ride_history"), split)
    )
    log.info("area under the ROC curve: %s", area_under_roc(predictions))
    return predictions
