"""Snapshot loads that are repeated, or that follow an interrupted one."""

from lakeload.plans.snapshot_load import SnapshotEntity, load_snapshot, read_history
from lakeload.session import scratch_path
from lakeload.sources import tables
from lakeload.specs import RunContext


def run(number, load="load-2"):
    return RunContext(f"run-{number}", f"act-{number}", "2026-01-02T06:00:00Z", "2026-01-02T00:00:00Z", load_id=load)


def entity(spark, **options):
    root = scratch_path(spark, "repeat")
    return SnapshotEntity("e", current_path=f"{root}/current", history_path=f"{root}/history", stage_path=f"{root}/stage", keys=("id",), **options)


def snapshot(spark, *rows):
    return spark.createDataFrame(rows, "id string, v string")


def test_a_late_retry_keeps_the_first_images(spark):
    e = entity(spark)
    load_snapshot(spark, snapshot(spark, ("a", "1"), ("b", "1"), ("c", "1")), e, run(1, "load-1"))
    load_snapshot(spark, snapshot(spark, ("a", "1"), ("b", "1"), ("c", "1")), e, run(2, "load-0"))
    assert not tables.path_exists(spark, e.history_path)
    load_snapshot(spark, snapshot(spark, ("a", "2"), ("b", "1"), ("c", "1")), e, run(2))
    load_snapshot(spark, snapshot(spark, ("a", "3"), ("b", "3"), ("c", "1")), e, run(2))
    images = read_history(spark, e.history_path).select("load_id", "id", "v").collect()
    assert sorted(map(tuple, images)) == [("load-2", "a", "1"), ("load-2", "b", "1")]


def test_an_interrupted_replacement_is_finished_first(spark):
    e = entity(spark)
    load_snapshot(spark, snapshot(spark, ("a", "1"), ("b", "1")), e, run(1, "load-1"))
    table = spark.read.parquet(e.current_path)
    tables.overwrite(table, f"{e.current_path}.next-x")
    tables.rename_path(spark, e.current_path, f"{e.current_path}.replaced-x")
    outcome = load_snapshot(spark, snapshot(spark, ("a", "1"), ("b", "2")), e, run(2))
    assert not outcome.first_load
    assert [tuple(r) for r in read_history(spark, e.history_path).select("id", "v").collect()] == [("b", "1")]


def test_a_first_load_holds_to_its_scope(spark):
    e = entity(spark, scope_pattern="v = {v}", scope_parameters={"v": "in"})
    load_snapshot(spark, snapshot(spark, ("a", "in"), ("b", "out")), e, run(1))
    assert [r.id for r in spark.read.parquet(e.current_path).collect()] == ["a"]


def test_records_of_rows_out_of_scope_are_quarantined(spark):
    e = entity(spark, scope_pattern="v = {v}", scope_parameters={"v": "in"}, quarantine_path=scratch_path(spark, "refused"))
    tables.overwrite(spark.createDataFrame([("a", "other", "r", "p", None, None)], "id string, v string, tech_executor_run_id string, tech_processor_run_id string, tech_processing_datetime timestamp, tech_business_datetime timestamp"), e.current_path)
    load_snapshot(spark, snapshot(spark, ("a", "in"), ("b", "in"), ("c", "out")), e, run(2))
    refused = spark.read.parquet(e.quarantine_path).select("id", "reason").collect()
    assert sorted(map(tuple, refused)) == [("a", "row_out_of_scope"), ("c", "out_of_scope")]
    assert sorted(map(tuple, spark.read.parquet(e.current_path).select("id", "v").collect())) == [("a", "other"), ("b", "in")]
