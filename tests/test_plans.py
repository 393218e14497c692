"""Test physical plan properties that affect performance on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from ridelake.operators.keyed import top_n_per_key, null_safe_join
from ridelake.operators.timeline import join_as_of
from ridelake.plans.gold.wait_series import compute_land_correlations
from ridelake.plans.gold.wait_statistics import top_rides_per_park
from ridelake.plans.ingest.responses import response_classify
from ridelake.plans.silver.incremental import watermark_backlog
from ridelake.plans.silver.transform import PARKS_TRANSFORM, QUEUE_TRANSFORM
from ridelake.registry import get_all_jobs
from ridelake.sources.datasets import read_dataset
from ridelake.sources.workspace import checkpoint, new_workspace, get_shared_folder
from tests.support import (
    assert_same_rows,
    at,
    get_file_mtimes,
    make_dataframe,
    get_physical_plan,
    reading,
    settings,
)

TRANSFORMS = {"bronze_queue": QUEUE_TRANSFORM, "bronze_parks": PARKS_TRANSFORM}
NO_OPTIMIZATIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("dataset", TRANSFORMS)
def test_transform_uses_single_scan_without_shuffle_or_python_udfs(
    spark, sample_dir, dataset
):
    bronze_df = read_dataset(spark, sample_dir, dataset)
    transform = TRANSFORMS[dataset]
    transformed_df = transform.apply(bronze_df)
    valid_df = transform.good_rows(bronze_df)
    operators = get_plan_operators(valid_df)
    assert get_physical_plan(valid_df).count("from_json") == get_physical_plan(
        transformed_df
    ).count("from_json")
    assert operators.count("Scan") == 1
    assert set(operators) <= {"Scan", "ColumnarToRow", "Project", "Generate"}


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(top_rides_per_park(spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*EqualTo\(is_open,true\).*GreaterThanOrEqual\(wait_time,0\)",
        plan,
    )
    assert "ride_name" not in plan


def test_watermark_backlog_prunes_json_columns(spark, sample_dir):
    assert not re.search(
        "lands|rides", get_physical_plan(watermark_backlog(spark, sample_dir))
    )


def test_response_classify_does_not_shuffle_bodies(spark, sample_dir):
    (shuffled_columns,) = re.findall(
        r"\) Exchange\nInput (.*)",
        get_physical_plan(response_classify(spark, sample_dir)),
    )
    assert "body" not in shuffled_columns


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    operators = get_plan_operators(
        top_n_per_key(
            spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 3
        )
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_join_with_aggregated_lookup_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 7, nullif(id, 1)) AS key", "sha1(string(id)) AS payload"
    )
    with settings(spark, skew_join_conf):
        joined_df = null_safe_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        )
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("readings_with_park_asof", 1),
        ("waits_by_park_name", 0),
        ("park_attribute_history", 0),
        ("lookback_loss_report", 1),
    ],
)
def test_reused_dataframes_do_not_rescan_source_tables(spark, sample_dir, name, scans):
    assert (
        get_physical_plan(get_all_jobs()[name](spark, sample_dir)).count(
            ") Scan parquet"
        )
        == scans
    )


def max_partition_rows(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def test_as_of_join_spreads_identical_hot_key_rows_across_partitions(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key", "timestamp_seconds(5) AS at"
    )
    events_df = spark.range(10).selectExpr(
        "id AS key", "timestamp_seconds(0) AS since", "id AS value"
    )
    with settings(spark, NO_OPTIMIZATIONS_CONF):
        joined_df = join_as_of(
            skewed_df, events_df, ["key"], "at", "since", rows_per_task=500
        )
        assert joined_df.filter("value = 7").count() == 10_001
        assert (
            max_partition_rows(joined_df.filter("value IS NULL OR value >= 0")) < 3000
        )


def test_land_correlations_are_independent_of_block_size(spark):
    rows = [
        reading(at(60 * hour), ride_id, ride_id * hour % 17, land_id=1)
        for hour in range(6)
        for ride_id in range(30)
    ]
    single_block_df, multi_block_df = (
        compute_land_correlations(
            make_dataframe(spark, "ride_history", rows), block_rides=size
        )
        for size in (256, 4)
    )
    assert single_block_df.count() == 30 * 29 // 2
    assert_same_rows(multi_block_df.toArrow(), single_block_df.toArrow())
    assert re.search(r"Left keys .*block_a.*block_b", get_physical_plan(multi_block_df))


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_file_mtimes(checkpoint_dir)
    df = checkpoint(spark.range(3))
    assert get_file_mtimes(checkpoint_dir).keys() - mtimes_before.keys()
    assert df.count() == 3
    assert new_workspace(spark, "trial").startswith(f"{checkpoint_dir}/")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
