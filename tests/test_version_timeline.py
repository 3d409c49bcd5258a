"""The versions of rows over several loads, and when each was valid."""

from lakeload.plans.snapshot_load import SnapshotEntity, load_snapshot, read_history, version_timeline
from lakeload.session import scratch_path
from lakeload.specs import RunContext


def test_changed_deleted_and_returning_rows(spark):
    root = scratch_path(spark, "timeline")
    entity = SnapshotEntity("e", f"{root}/current", f"{root}/history", f"{root}/stage", keys=("id",))
    loads = [
        [("same", "1"), ("changed", "1"), ("back", "1"), ("gone", "1")],
        [("same", "1"), ("changed", "2"), ("new", None)],
        [("same", "1"), ("changed", "2"), ("new", "x"), ("back", "1")],
    ]
    for day, rows in enumerate(loads, 1):
        run = RunContext(f"run-{day}", f"act-{day}", f"2026-01-0{day}T06:00:00Z", None)
        load_snapshot(spark, spark.createDataFrame(rows, "id string, v string"), entity, run)
    current, history = spark.read.parquet(entity.current_path), read_history(spark, entity.history_path)
    versions = version_timeline(current, history).selectExpr("id", "v", "day(valid_from)", "day(valid_to)", "ended_by").collect()
    assert sorted(map(tuple, versions), key=str) == sorted(
        [
            ("same", "1", 1, None, None),
            ("changed", "1", 1, 2, "Update"),
            ("changed", "2", 2, None, None),
            ("back", "1", 1, 2, "Delete"),
            ("back", "1", 3, None, None),
            ("gone", "1", 1, 2, "Delete"),
            ("new", None, 2, 3, "Update"),
            ("new", "x", 3, None, None),
        ],
        key=str,
    )
    # Versions without an end are the current table, and every history row ends one version.
    assert sum(v["day(valid_to)"] is None for v in versions) == current.count()
    assert sum(v["day(valid_to)"] is not None for v in versions) == history.count()
