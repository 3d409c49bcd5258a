"""Every job with reference SQL returns exactly what its SQL returns."""

import pytest

from lakeload.plans import mart_jobs, outlet_jobs, owner_jobs, page_jobs, quality_jobs, recon_jobs, report_jobs, table_jobs
from lakeload.plans.reference_sql import QUERIES
from tests.compare import assert_same

JOBS = {
    "change_classification": owner_jobs.change_classification,
    "changes_by_hash": owner_jobs.changes_by_hash,
    "changes_by_tracking": owner_jobs.changes_by_tracking,
    "snapshot_key_quality": owner_jobs.snapshot_key_quality,
    "audit_strip": owner_jobs.audit_strip,
    "scope_filter": owner_jobs.scope_filter,
    "row_fingerprint_concat": owner_jobs.row_fingerprint_concat,
    "row_fingerprint": owner_jobs.row_fingerprint,
    "snapshot_load_owners": owner_jobs.snapshot_load_owners,
    "snapshot_history_owners": owner_jobs.snapshot_history_owners,
    "snapshot_load_tracking": owner_jobs.snapshot_load_tracking,
    "history_images_tracking": owner_jobs.history_images_tracking,
    "snapshot_load_rerun": owner_jobs.snapshot_load_rerun,
    "snapshot_load_retry": owner_jobs.snapshot_load_retry,
    "snapshot_quarantine": owner_jobs.snapshot_quarantine,
    "history_as_of": owner_jobs.history_as_of,
    "scoped_merge_protected_rows": owner_jobs.scoped_merge_protected_rows,
    "snapshot_first_load": owner_jobs.snapshot_first_load,
    "declared_schema_load": owner_jobs.declared_schema_load,
    "snapshot_load_scoped": owner_jobs.snapshot_load_scoped,
    "snapshot_sequence_replay": owner_jobs.snapshot_sequence_replay,
    "snapshot_load_bucketed": owner_jobs.snapshot_load_bucketed,
    "owner_version_timeline": owner_jobs.owner_version_timeline,
    "history_append_two_runs": owner_jobs.history_append_two_runs,
    "record_contract": report_jobs.record_contract,
    "recon_missing_rows": recon_jobs.recon_missing_rows,
    "dimension_full_replace": recon_jobs.dimension_full_replace,
    "recon_columns": recon_jobs.recon_columns,
    "table_provision": table_jobs.table_provision,
    "reconcile_reps": recon_jobs.reconcile_reps,
    "duplicate_line_report": quality_jobs.duplicate_line_report,
    "dimension_ref_check": quality_jobs.dimension_ref_check,
    "table_scan": quality_jobs.table_scan,
    "audit_stamp": quality_jobs.audit_stamp,
    "page_retry_dedup": report_jobs.page_retry_dedup,
    "multi_route_scan": report_jobs.multi_route_scan,
    "backfill_window": report_jobs.backfill_window,
    "raw_page_landing": report_jobs.raw_page_landing,
    "report_quarantine": report_jobs.report_quarantine,
    "report_load_sales": report_jobs.report_load_sales,
    "report_load_stocks": report_jobs.report_load_stocks,
    "report_load_docs": report_jobs.report_load_docs,
    "report_load_rerun": report_jobs.report_load_rerun,
    "recon_missing_keys": recon_jobs.recon_missing_keys,
    "recon_cell_diff": recon_jobs.recon_cell_diff,
    "recon_column_counts": recon_jobs.recon_column_counts,
    "recon_summary": recon_jobs.recon_summary,
    "late_record_report": report_jobs.late_record_report,
    "report_load_reps": report_jobs.report_load_reps,
    "stage_overwrite": report_jobs.stage_overwrite,
    "reconcile_sell_out": report_jobs.reconcile_sell_out,
    "reconcile_stocks": report_jobs.reconcile_stocks,
    "partition_diff_after_load": report_jobs.partition_diff_after_load,
    "day_count_recon": report_jobs.day_count_recon,
    "table_evolve": recon_jobs.table_evolve,
    "csv_export": recon_jobs.csv_export,
    "sales_monthly_mart": mart_jobs.sales_monthly_mart,
    "distributor_missing_days": mart_jobs.distributor_missing_days,
    "report_load_held_days": report_jobs.report_load_held_days,
    "stock_cover": mart_jobs.stock_cover,
    "outlet_duplicates": outlet_jobs.outlet_duplicates,
    "outlet_churn_monthly": outlet_jobs.outlet_churn_monthly,
    "url_labels": page_jobs.url_labels,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = f"{data_root}/{scale}"
    assert_same(JOBS[name](spark, tables_dir), QUERIES[name], tables_dir)
