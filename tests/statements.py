"""Map each job to the DuckDB query that computes its expected result."""

from ridelake.plans.bronze import duckdb_sql as bronze_sql
from ridelake.plans.gold import duckdb_sql as gold_sql
from ridelake.plans.ingest import duckdb_sql as ingest_sql
from ridelake.plans.models import duckdb_sql as models_sql
from ridelake.plans.quality import duckdb_sql as quality_sql
from ridelake.plans.silver import duckdb_sql as silver_sql
from ridelake.streaming import duckdb_sql as streaming_sql

STATEMENTS = {
    "land_parks_metadata": ingest_sql.LANDED_GROUPS,
    "land_queue_snapshots": ingest_sql.LANDED_SNAPSHOTS,
    "response_classify": ingest_sql.OUTCOMES,
    "fetch_health_hourly": ingest_sql.HOURLY_HEALTH,
    "failing_parks": ingest_sql.FAILURE_STREAKS,
    "park_ids_to_fetch": ingest_sql.PARK_IDS,
    "park_name_lookup": ingest_sql.RESOLVED_NAMES,
    "ingest_run_summary": ingest_sql.RUN_SUMMARY,
    "ingest_run_timing": ingest_sql.RUN_TIMES,
    "ingest_run_end_to_end": ingest_sql.QUEUE_FROM_RESPONSES,
    "ingest_run_incremental": ingest_sql.QUEUE_FROM_RESPONSES,
    "bronze_queue_table": bronze_sql.SNAPSHOT_LINES,
    "bronze_parks_table": bronze_sql.GROUP_LINES,
    "bronze_layer_setup": bronze_sql.ROWS_PER_DAY,
    "bronze_compaction": bronze_sql.COMPACTED_DAYS,
    "latest_snapshot_per_minute": bronze_sql.LATEST_SNAPSHOTS,
    "silver_queue_refresh": silver_sql.QUEUE_TABLE,
    "silver_parks_refresh": silver_sql.PARKS_TABLE,
    "silver_refresh_all": silver_sql.REFRESH_STEPS,
    "silver_queue_incremental": silver_sql.QUEUE_AFTER_INCREMENT,
    "silver_parks_incremental": silver_sql.PARKS_AFTER_INCREMENT,
    "silver_queue_late_merge": silver_sql.QUEUE_AFTER_LATE_MERGE,
    "silver_queue_row_upsert": silver_sql.QUEUE_AFTER_UPSERT,
    "silver_queue_day_backfill": silver_sql.QUEUE_AFTER_BACKFILL,
    "silver_time_range_read": silver_sql.QUEUE_TIME_RANGE,
    "silver_refresh_restart": silver_sql.TOTALS_AROUND_RESTART,
    "incremental_load_restart": silver_sql.QUEUE_TABLE,
    "silver_queue_compaction": silver_sql.QUEUE_TABLE,
    "lake_custom_tables": bronze_sql.EXTERNAL_TABLES,
    "lake_load_ledger": silver_sql.FILE_LEDGER,
    "silver_quarantine_replay": silver_sql.QUEUE_AFTER_REPLAY,
    "lake_replace_and_reload": silver_sql.REPLACED_FILES,
    "watermark_backlog": silver_sql.BACKLOG,
    "bronze_bad_records": quality_sql.BAD_RECORDS,
    "unknown_field_report": quality_sql.UNKNOWN_FIELDS,
    "silver_cast_errors": quality_sql.CAST_ERRORS,
    "parks_quality_summary": quality_sql.PARKS_COMPLETENESS,
    "bronze_silver_reconciliation": quality_sql.RECONCILIATION,
    "merge_key_conflicts": quality_sql.DUPLICATE_KEYS,
    "park_coverage_gaps": quality_sql.UNMATCHED_PARKS,
    "late_upload_report": quality_sql.UPLOAD_DELAYS,
    "lookback_loss_report": quality_sql.LOOKBACK_LOSSES,
    "snapshot_gaps": quality_sql.POLLING_GAPS,
    "stale_feed_report": quality_sql.FEED_FRESHNESS,
    "current_park_directory": gold_sql.CURRENT_PARKS,
    "park_attribute_history": gold_sql.PARK_VERSIONS,
    "park_list_changes": gold_sql.LIST_CHANGES,
    "readings_with_park_asof": gold_sql.READINGS_WITH_PARK,
    "waits_by_park_name": gold_sql.REQUESTED_WAITS,
    "ride_directory": gold_sql.RIDE_CATALOGUE,
    "ride_identity_chains": gold_sql.CANONICAL_RIDE_IDS,
    "park_daily_summary": gold_sql.DAILY_PARK_TOTALS,
    "ride_hourly_waits_upkeep": gold_sql.HOURLY_RIDE_WAITS,
    "wait_rollup_by_geography": gold_sql.GEOGRAPHY_ROLLUP,
    "company_daily_waits": gold_sql.OWNER_TOTALS,
    "top_rides_per_park": gold_sql.LONGEST_WAITS_BY_WEEK,
    "ride_wait_percentiles": gold_sql.EXACT_PERCENTILES,
    "park_crowd_calendar": gold_sql.CROWD_LEVELS,
    "local_hour_wait_profile": gold_sql.HOURLY_PROFILE,
    "park_opening_hours": gold_sql.OPENING_HOURS,
    "ride_downtime_episodes": gold_sql.CLOSURE_EPISODES,
    "ride_uptime_daily": gold_sql.DAILY_UPTIME,
    "park_wide_closures": gold_sql.MASS_CLOSURES,
    "five_minute_wait_grid": gold_sql.FIVE_MINUTE_GRID,
    "wait_spikes": gold_sql.SPIKES,
    "ride_wait_correlation": gold_sql.LAND_CORRELATIONS,
    "nearby_parks": gold_sql.NEAREST_PARKS,
    "resort_clusters": gold_sql.RESORTS,
    "ride_mix_adjusted_waits": models_sql.ADJUSTED_DAILY_WAITS,
    "wait_forecast_next_hour": models_sql.HOURS_TO_FORECAST,
    "ride_closure_risk": models_sql.CLOSURE_CASES,
    "ride_demand_clusters": models_sql.DEMAND_PROFILES,
    "stream_land_responses": streaming_sql.FILLED_SLOTS,
    "stream_lake_to_silver": streaming_sql.QUEUE_FROM_LAKE,
    "stream_snapshot_merge": streaming_sql.QUEUE_OF_LATEST_UPLOADS,
    "stream_current_parks": streaming_sql.LATEST_PARK_ROWS,
    "stream_current_ride_status": streaming_sql.RIDE_BOARD,
    "stream_ride_update_dedup": streaming_sql.DISTINCT_UPDATES,
    "stream_park_wait_windows": streaming_sql.SLIDING_HOURS,
    "stream_long_wait_alerts": streaming_sql.LONG_WAIT_ALERTS,
    "stream_missing_snapshots": streaming_sql.MISSING_SNAPSHOTS,
}

# Columns that the reference queries cannot reproduce; other tests cover them.
COLUMNS_NOT_IN_SQL = (
    "processed_at",
    "files_after",
    "content_at_stop",
    "predicted_wait",
    "risk",
    "cluster",
)
