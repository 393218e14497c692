"""Check that the models beat their baselines on held-out days without leaking future data."""

from datetime import timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from ridelake.functions.duckdb_sql import RIDE_WAITS
from ridelake.plans.models import closure_risk, demand, forecast, visit_plan
from ridelake.plans.models.fitting import DEFAULT_SPLIT
from ridelake.sources.datasets import read_dataset
from tests.support import assert_same_rows, at, make_dataframe, reading, run_sql, values

OVERRIDE_CUTOFF = DEFAULT_SPLIT + timedelta(days=2)


@pytest.fixture(scope="module")
def readings(spark, sample_dir):
    return read_dataset(spark, sample_dir, "ride_history")


@pytest.fixture(scope="module")
def forecasts(readings):
    return forecast.forecast_waits(readings)


@pytest.fixture(scope="module")
def risks(readings):
    return closure_risk.predict_closures(readings)


def override_from_cutoff(readings, column, value):
    return readings.withColumn(
        column,
        when(F.col("timestamp") >= OVERRIDE_CUTOFF, value).otherwise(F.col(column)),
    )


def test_forecast_beats_persistence_baseline(forecasts):
    pdf = forecasts.toArrow().to_pandas()
    model_mae, baseline_mae = (
        (pdf[col] - pdf.actual_wait).abs().mean()
        for col in ("predicted_wait", "previous_wait")
    )
    assert forecast.evaluate_forecasts(forecasts) == pytest.approx(
        (len(pdf), model_mae, baseline_mae)
    )
    assert pdf.predicted_wait.between(0, 10_000).all()
    assert len(pdf) >= 1000
    assert model_mae <= 0.95 * baseline_mae


def test_forecast_has_no_leakage_from_target_hour_onward(readings, forecasts):
    perturbed_df = forecast.forecast_waits(
        override_from_cutoff(readings, "wait_time", F.col("wait_time") * 3)
    )
    assert_same_rows(
        *(
            df.where(F.col("hour_start") <= OVERRIDE_CUTOFF)
            .drop("actual_wait")
            .toArrow()
            for df in (perturbed_df, forecasts)
        )
    )


def test_closure_risk_auc_beats_chance(risks):
    pdf = risks.toArrow().to_pandas()
    positives = pdf.closes_soon.sum()
    negatives = (~pdf.closes_soon).sum()
    auc = (pdf.risk.rank()[pdf.closes_soon].mean() - (positives + 1) / 2) / negatives
    assert closure_risk.area_under_roc(risks) == pytest.approx(auc)
    assert pdf.risk.between(0, 1).all()
    assert min(positives, negatives) >= 500
    assert auc >= 0.6


def test_closure_risk_has_no_leakage_from_later_readings(readings, risks):
    perturbed_df = closure_risk.predict_closures(
        override_from_cutoff(readings, "is_open", ~F.col("is_open"))
    )
    assert_same_rows(
        *(
            df.where(F.col("timestamp") < OVERRIDE_CUTOFF).drop("closes_soon").toArrow()
            for df in (perturbed_df, risks)
        )
    )


def test_forecast_and_closure_risk_fall_back_without_training_data(spark):
    readings = make_dataframe(
        spark,
        "ride_history",
        [reading(at(minutes), wait=minutes) for minutes in (0, 30, 60)],
    )
    assert values(forecast.forecast_waits(readings), "predicted_wait") == [
        pytest.approx((30,))
    ]
    risks = closure_risk.predict_closures(readings)
    assert (values(risks, "risk"), closure_risk.area_under_roc(risks)) == (
        [(0.5,), (0.5,)],
        None,
    )


@pytest.mark.parametrize("hours", [1, 10])
def test_forecast_fits_small_training_sets(spark, hours):
    def make_rising_readings(start, ride_id):
        return [
            reading(start + timedelta(hours=hour), ride_id, wait)
            for hour, wait in enumerate((15, 35))
        ]

    history = [
        row
        for ride_id in range(hours)
        for row in make_rising_readings(DEFAULT_SPLIT - timedelta(days=1), ride_id)
    ]
    readings = make_dataframe(
        spark, "ride_history", history + make_rising_readings(DEFAULT_SPLIT, 0)
    )
    assert values(forecast.forecast_waits(readings), "predicted_wait") == [
        pytest.approx((35,))
    ]


def test_demand_clusters_are_compact_and_ordered_by_demand(spark, sample_dir):
    rides = demand.ride_demand_clusters(spark, sample_dir).toArrow().to_pandas()
    profiles = rides[list(demand.SHARE_COLUMNS)].to_numpy()
    centroids = rides.groupby("cluster")[list(demand.SHARE_COLUMNS)].mean().to_numpy()
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rides)), rides.cluster]
    assert set(rides.cluster) == {0, 1, 2, 3}
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2
    )
    assert (np.diff(centroids @ np.arange(4)) > 0).all()


def test_identical_profiles_share_a_cluster(spark):
    readings = make_dataframe(
        spark, "ride_history", [reading(at(), ride_id) for ride_id in range(6)] * 20
    )
    assert (
        values(
            demand.cluster_profiles(demand.build_demand_profiles(readings)), "cluster"
        )
        == [(0,)] * 6
    )


def total_queue_minutes(waits, order, opening_hour):
    current_minute = opening_hour * 60
    for ride in order:
        current_minute += (
            waits[ride, int(current_minute // 60) % 24]
            + visit_plan.MINUTES_BETWEEN_QUEUES
        )
    return (
        current_minute
        - opening_hour * 60
        - len(order) * visit_plan.MINUTES_BETWEEN_QUEUES
    )


def test_planned_order_is_close_to_brute_force_optimum():
    rng, ratios = np.random.default_rng(1), []
    for _ in range(20):
        peak_hours = rng.uniform(11, 17, (6, 1))
        peak_waits = rng.uniform(5, 90, (6, 1))
        waits = peak_waits * np.exp(-(((np.arange(24) - peak_hours) / 4) ** 2))
        optimum = min(
            total_queue_minutes(waits, order, 9) for order in permutations(range(6))
        )
        ratios.append(
            total_queue_minutes(waits, visit_plan.find_best_order(waits, 9), 9)
            / optimum
        )
    assert np.mean(ratios) <= 1.02


def test_planning_cost_scales_roughly_linearly_with_ride_count(monkeypatch):
    original_queueing = visit_plan._queueing
    step_counts = []

    def queueing_spy(waits, orders, start):
        step_counts[-1] += orders.size
        return original_queueing(waits, orders, start)

    monkeypatch.setattr(visit_plan, "_queueing", queueing_spy)
    for num_rides in (100, 1000):
        step_counts.append(0)
        waits = np.random.default_rng(2).uniform(5, 60, (num_rides, 24))
        assert sorted(visit_plan.find_best_order(waits, 9)) == list(range(num_rides))
    assert step_counts[1] < 14 * step_counts[0]


def test_large_park_gets_single_continuous_schedule(spark):
    readings = make_dataframe(
        spark,
        "ride_history",
        [reading(at(), ride_id, wait=ride_id) for ride_id in range(40)],
    )
    plan_df = visit_plan.plan_visits(
        readings, make_dataframe(spark, "park_history", [])
    )
    stops = plan_df.toArrow().to_pandas().sort_values("position")
    assert (sorted(stops.ride_id), list(stops.position)) == (
        list(range(40)),
        list(range(1, 41)),
    )
    expected_intervals = stops.expected_wait[:-1] + visit_plan.MINUTES_BETWEEN_QUEUES
    assert stops.arrival_local.iloc[0] == "12:00"
    assert np.diff(stops.minutes_after_opening) == pytest.approx(
        list(expected_intervals)
    )


def test_visit_plans_include_each_ride_once_per_day_and_reduce_wait(spark, sample_dir):
    stops = visit_plan.ride_visit_plan(spark, sample_dir).toArrow().to_pandas()
    rides = run_sql(f"SELECT DISTINCT park_id, ride_id FROM {RIDE_WAITS}", sample_dir)
    assert len(stops.groupby(["park_id", "ride_id"])) == rides.num_rows
    assert not stops.duplicated(["park_id", "weekday", "ride_id"]).any()
    for _, visit in stops.groupby(["park_id", "weekday"]):
        assert sorted(visit.position) == list(range(1, len(visit) + 1))
        assert visit.expected_wait.sum() == pytest.approx(visit.planned_wait.iloc[0])
    assert (stops.planned_wait <= stops.unplanned_wait + 1e-9).all()
    assert stops.planned_wait.sum() < 0.9 * stops.unplanned_wait.sum()
