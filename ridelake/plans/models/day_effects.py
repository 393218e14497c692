"""Estimate daily park wait times, adjusted for which rides were operating.

A park's unadjusted mean wait drops when its most popular ride is closed. To correct for this, each ride's daily mean
is modelled as a ride effect plus a day effect, and the two are fitted alternately (backfitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from ridelake.functions.clock import utc_day
from ridelake.functions.waits import RIDE_KEY, filter_valid_waits
from ridelake.operators.keyed import null_safe_join
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.workspace import checkpoint

_PARK_DAY = ("park_id", "day")


def _run_backfitting_iteration(ride_days: DataFrame) -> DataFrame:
    """Fit the ride effects given the current ``day_effect``, then refit the day effects.

    Each row is also weighted by 1 / (its ride's day count), so weighted sums over a park's days count each ride once.
    """
    ride_window = Window.partitionBy(*RIDE_KEY)
    fitted = ride_days.withColumns(
        {
            "ride_effect": avg(expr("wait - day_effect")).over(ride_window),
            "part": 1 / count("*").over(ride_window),
        }
    )
    return fitted.groupBy(*_PARK_DAY).agg(
        expr("avg(wait - ride_effect) AS day_effect"),
        expr("count(*) AS rides"),
        expr("avg(wait) AS raw_wait"),
        expr("sum(part) AS ride_parts"),
        expr("sum(part * ride_effect) AS effect_parts"),
    )


def compute_adjusted_daily_waits(
    readings: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Return the observed mean wait and the estimated mean with all rides operating, per park and UTC day."""
    ride_days = checkpoint(
        filter_valid_waits(readings, *RIDE_KEY)
        .groupBy(*RIDE_KEY, utc_day("timestamp").alias("day"))
        .agg(avg("wait_time").alias("wait"))
    )
    park_days = _run_backfitting_iteration(ride_days.withColumn("day_effect", lit(0.0)))
    for _ in range(num_iterations - 1):
        park_days = _run_backfitting_iteration(
            null_safe_join(
                ride_days,
                checkpoint(park_days.select(*_PARK_DAY, "day_effect")),
                _PARK_DAY,
            )
        )

    park_window = Window.partitionBy("park_id")
    mean_ride_effect = F.sum("effect_parts").over(park_window) / F.sum(
        "ride_parts"
    ).over(park_window)
    return park_days.select(
        *_PARK_DAY,
        "rides",
        "raw_wait",
        (col("day_effect") + mean_ride_effect).alias("adjusted_wait"),
    )


@job
def ride_mix_adjusted_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily waits per park that are comparable across days with different rides open."""
    return compute_adjusted_daily_waits(read_dataset(spark, data_dir, "ride_history"))
