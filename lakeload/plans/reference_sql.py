"""Reference SQL of the jobs that have one, gathered by job name.

Each statement is DuckDB SQL over views named like the tables; it states what
its job returns so that tests can compare the two on the same tables.
"""

from lakeload.plans import mart_jobs, outlet_jobs, owner_jobs, page_jobs, quality_jobs, recon_jobs, report_jobs, table_jobs

QUERIES: dict[str, str] = {
    "change_classification": owner_jobs.CHANGE_CLASSIFICATION_SQL,
    "changes_by_hash": owner_jobs.CHANGES_BY_HASH_SQL,
    "changes_by_tracking": owner_jobs.CHANGES_BY_TRACKING_SQL,
    "snapshot_key_quality": owner_jobs.SNAPSHOT_KEY_QUALITY_SQL,
    "audit_strip": owner_jobs.AUDIT_STRIP_SQL,
    "scope_filter": owner_jobs.SCOPE_FILTER_SQL,
    "row_fingerprint_concat": owner_jobs.ROW_FINGERPRINT_CONCAT_SQL,
    "row_fingerprint": owner_jobs.ROW_FINGERPRINT_SQL,
    "snapshot_load_owners": owner_jobs.SNAPSHOT_LOAD_OWNERS_SQL,
    "snapshot_history_owners": owner_jobs.SNAPSHOT_HISTORY_OWNERS_SQL,
    "snapshot_load_tracking": owner_jobs.SNAPSHOT_LOAD_TRACKING_SQL,
    "history_images_tracking": owner_jobs.HISTORY_IMAGES_TRACKING_SQL,
    "snapshot_load_rerun": owner_jobs.SNAPSHOT_LOAD_RERUN_SQL,
    "snapshot_load_retry": owner_jobs.SNAPSHOT_LOAD_RETRY_SQL,
    "snapshot_quarantine": owner_jobs.SNAPSHOT_QUARANTINE_SQL,
    "history_as_of": owner_jobs.HISTORY_AS_OF_SQL,
    "scoped_merge_protected_rows": owner_jobs.SCOPED_MERGE_PROTECTED_ROWS_SQL,
    "snapshot_first_load": owner_jobs.SNAPSHOT_FIRST_LOAD_SQL,
    "declared_schema_load": owner_jobs.DECLARED_SCHEMA_LOAD_SQL,
    "snapshot_load_scoped": owner_jobs.SNAPSHOT_LOAD_SCOPED_SQL,
    "snapshot_sequence_replay": owner_jobs.SNAPSHOT_SEQUENCE_REPLAY_SQL,
    "snapshot_load_bucketed": owner_jobs.SNAPSHOT_LOAD_OWNERS_SQL,
    "owner_version_timeline": owner_jobs.OWNER_VERSION_TIMELINE_SQL,
    "history_append_two_runs": owner_jobs.HISTORY_APPEND_TWO_RUNS_SQL,
    "record_contract": report_jobs.RECORD_CONTRACT_SQL,
    "recon_missing_rows": recon_jobs.RECON_MISSING_ROWS_SQL,
    "dimension_full_replace": recon_jobs.DIMENSION_FULL_REPLACE_SQL,
    "recon_columns": recon_jobs.RECON_COLUMNS_SQL,
    "table_provision": table_jobs.TABLE_PROVISION_SQL,
    "reconcile_reps": recon_jobs.RECONCILE_REPS_SQL,
    "duplicate_line_report": quality_jobs.DUPLICATE_LINE_REPORT_SQL,
    "dimension_ref_check": quality_jobs.DIMENSION_REF_CHECK_SQL,
    "table_scan": quality_jobs.TABLE_SCAN_SQL,
    "audit_stamp": quality_jobs.AUDIT_STAMP_SQL,
    "page_retry_dedup": report_jobs.PAGE_RETRY_DEDUP_SQL,
    "multi_route_scan": report_jobs.MULTI_ROUTE_SCAN_SQL,
    "backfill_window": report_jobs.BACKFILL_WINDOW_SQL,
    "raw_page_landing": report_jobs.RAW_PAGE_LANDING_SQL,
    "report_quarantine": report_jobs.REPORT_QUARANTINE_SQL,
    "report_load_sales": report_jobs.REPORT_LOAD_SALES_SQL,
    "report_load_stocks": report_jobs.REPORT_LOAD_STOCKS_SQL,
    "report_load_docs": report_jobs.REPORT_LOAD_DOCS_SQL,
    "report_load_rerun": report_jobs.REPORT_LOAD_RERUN_SQL,
    "recon_missing_keys": recon_jobs.RECON_MISSING_KEYS_SQL,
    "recon_cell_diff": recon_jobs.RECON_CELL_DIFF_SQL,
    "recon_column_counts": recon_jobs.RECON_COLUMN_COUNTS_SQL,
    "recon_summary": recon_jobs.RECON_SUMMARY_SQL,
    "late_record_report": report_jobs.LATE_RECORD_REPORT_SQL,
    "report_load_reps": report_jobs.REPORT_LOAD_REPS_SQL,
    "stage_overwrite": report_jobs.STAGE_OVERWRITE_SQL,
    "reconcile_sell_out": report_jobs.RECONCILE_SELL_OUT_SQL,
    "reconcile_stocks": report_jobs.RECONCILE_STOCKS_SQL,
    "partition_diff_after_load": report_jobs.PARTITION_DIFF_AFTER_LOAD_SQL,
    "day_count_recon": report_jobs.DAY_COUNT_RECON_SQL,
    "table_evolve": recon_jobs.TABLE_EVOLVE_SQL,
    "csv_export": recon_jobs.CSV_EXPORT_SQL,
    "sales_monthly_mart": mart_jobs.SALES_MONTHLY_MART_SQL,
    "distributor_missing_days": mart_jobs.DISTRIBUTOR_MISSING_DAYS_SQL,
    "report_load_held_days": report_jobs.REPORT_LOAD_HELD_DAYS_SQL,
    "stock_cover": mart_jobs.STOCK_COVER_SQL,
    "outlet_duplicates": outlet_jobs.OUTLET_DUPLICATES_SQL,
    "outlet_churn_monthly": outlet_jobs.OUTLET_CHURN_MONTHLY_SQL,
    "url_labels": page_jobs.URL_LABELS_SQL,
}
