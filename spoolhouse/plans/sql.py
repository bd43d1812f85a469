"""Reference SQL (DuckDB dialect) per query name, for queries whose result is exactly stated.

Approximate reports (sketch counts, percentiles), learned or forecast outputs and
the regular-expression name cleaning (which needs look-arounds and
back-references) have no entry; their tests use brute-force checks instead.
"""

from __future__ import annotations

from spoolhouse.plans import cdc as C
from spoolhouse.plans import enrichment as E
from spoolhouse.plans import loads as D
from spoolhouse.plans import streams as S
from spoolhouse.plans import tracking as K
from spoolhouse.plans import upkeep as U

ORACLES: dict[str, str] = {
    "parse_size_labels": E.PARSED_SIZE_LABELS_SQL,
    "size_lookup_pairs": E.SIZE_LOOKUP_PAIRS_SQL,
    "od_size_lookup": E.OD_SIZE_MATCHES_SQL,
    "wall_band_lookup": E.WALL_BAND_MATCHES_SQL,
    "material_factor": E.MATERIAL_FACTORS_SQL,
    "factored_diameter": E.FACTORED_DIAMETERS_SQL,
    "fdi_by_material_group": E.FDI_TOTALS_BY_MATERIAL_SQL,
    "fdi_by_job": E.FDI_TOTALS_BY_JOB_SQL,
    "fdi_top_jobs": E.FDI_TOP_JOBS_SQL,
    "fdi_unmatched_reasons": E.FDI_UNMATCHED_REASONS_SQL,
    "parts_with_job": E.PARTS_WITH_JOBS_SQL,
    "lookup_table_checks": E.LOOKUP_FINDINGS_SQL,
    "cdc_discover_instances": C.DISCOVERED_INSTANCES_SQL,
    "cdc_captured_column_lists": C.CAPTURED_COLUMN_LISTS_SQL,
    "cdc_destination_collisions": C.DESTINATION_COLLISIONS_SQL,
    "cdc_log_bounds": C.LOG_BOUNDS_SQL,
    "cdc_current_bookmarks": C.CURRENT_BOOKMARK_POSITIONS_SQL,
    "cdc_window_plan": C.WINDOW_PLAN_SQL,
    "cdc_window_changes": C.WINDOW_CHANGES_SQL,
    "cdc_advance_bookmarks": C.ADVANCED_BOOKMARKS_SQL,
    "cdc_change_counts": C.CHANGE_COUNTS_SQL,
    "cdc_changes_by_job": C.CHANGES_BY_JOB_SQL,
    "cdc_changes_per_hour": C.CHANGES_PER_HOUR_SQL,
    "cdc_hot_keys_top": C.HOT_KEYS_SQL,
    "cdc_heavy_hitters": C.HEAVY_HITTERS_SQL,
    "cdc_export_duplicates": C.EXPORT_DUPLICATES_SQL,
    "cdc_transaction_sizes": C.TRANSACTION_SIZES_SQL,
    "cdc_unmapped_changes": C.UNMAPPED_CHANGES_SQL,
    "cdc_update_diffs": C.UPDATE_DIFFS_SQL,
    "cdc_update_mask_columns": C.UPDATE_MASK_COLUMNS_SQL,
    "cdc_net_changes": C.NET_CHANGES_SQL,
    "cdc_snapshot_as_of": C.SNAPSHOT_AS_OF_SQL,
    "cdc_scd2_history": C.SCD2_HISTORY_SQL,
    "cdc_apply_since_landing": C.APPLIED_SINCE_LANDING_SQL,
    "cdc_registry_build": D.STORED_REGISTRY_SQL,
    "curate_parts": D.CURATED_PARTS_SQL,
    "curate_registry": D.REGISTRY_CURATION_SQL,
    "curate_jobs_overwrite": D.CURATED_JOBS_SQL,
    "curate_replay_batches": D.CURATED_PARTS_SQL,
    "parts_full_sync": D.FULL_SYNC_COUNTS_SQL,
    "merge_upsert": D.UPSERTED_PARTS_SQL,
    "merge_sync": D.SYNCED_PARTS_SQL,
    "merge_metrics": D.MERGE_COUNTS_SQL,
    "raw_ingest_full_snapshot": D.JOBS_SNAPSHOT_BATCH_SQL,
    "high_water_mark": D.LANDING_MARKS_SQL,
    "cdc_capture_latency": K.CAPTURE_DELAYS_SQL,
    "fdi_status_flow": K.STATUS_FLOW_SQL,
    "job_fdi_history": K.JOB_WORKLOAD_WEEKS_SQL,
    "cdc_apply_daily": U.DAILY_LOADS_SQL,
    "fdi_restate_sizes": U.RESTATED_JOBS_SQL,
    "nearest_pipe_size": U.NEAREST_SIZES_SQL,
    "part_status_times": U.STATUS_TIMES_SQL,
    "parts_history_with_job": U.VERSIONS_WITH_JOBS_SQL,
    "cdc_stream_hourly_counts": S.STREAMED_HOURLY_COUNTS_SQL,
    "cdc_stream_job_workload": S.STREAMED_JOB_WORKLOAD_SQL,
    "cdc_stream_snapshot": S.STREAMED_SNAPSHOT_SQL,
    "landing_stream_curate": S.STREAM_CURATED_PARTS_SQL,
    "parts_stream_fdi": S.STREAM_ENRICHED_ROWS_SQL,
}
