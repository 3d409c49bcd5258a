"""Run statistics: the fixed columns equal counts taken straight from the pages."""

from lakeload.plans import report_jobs
from tests.compare import assert_same


def test_report_run_counts(spark, sf_dir):
    stats = report_jobs.report_run_stats(spark, sf_dir)
    fixed = stats.select("step", "entity_name", "records_count", "pages_count")
    assert_same(fixed, report_jobs.REPORT_RUN_COUNTS_SQL, sf_dir)
    assert stats.where("end_utc < start_utc").count() == 0


def test_stats_document_nests_by_system_schema_entity(spark, sf_dir):
    import json

    log = report_jobs.stats_sink(spark, sf_dir).collect()
    assert len(log) == 1 and log[0]["created_by"] == "run-0001"
    doc = json.loads(log[0]["stats"])
    entities = doc[0]["bySystem"][0]["bySchema"][0]["byEntity"]
    assert doc[0]["step"] == "bronze" and sorted(e["entityName"] for e in entities) == ["docs", "emp", "sales", "stocks"]


def test_snapshot_run_counts(spark, data_root):
    from lakeload.plans import owner_jobs

    for scale in ("sf0.01", "odd"):
        tables_dir = f"{data_root}/{scale}"
        stats = owner_jobs.snapshot_run_stats(spark, tables_dir)
        fixed = stats.select("step", "entity_name", "records_count", "inserted", "updated", "deleted", "unchanged", "quarantined")
        assert_same(fixed, owner_jobs.SNAPSHOT_RUN_COUNTS_SQL, tables_dir)
        assert stats.where("end_utc < start_utc").count() == 0
