"""Properties of the merge over generated tables (small, with NULLs and repeats)."""

from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeload.operators.changes import plan_changes
from lakeload.specs import RunContext

RUN = RunContext("r9", "p9", "2026-01-09T06:00:00Z", "2026-01-09T00:00:00Z")
T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
VALUES = st.sampled_from([None, "", "a", "ab", "b", " a"])
ROWS = st.dictionaries(st.integers(0, 12), st.tuples(VALUES, VALUES), max_size=10)
SCHEMA = (
    "id int, a string, b string, tech_executor_run_id string, tech_processor_run_id string, "
    "tech_processing_datetime timestamp, tech_business_datetime timestamp"
)


def _current(spark, rows):
    return spark.createDataFrame([(k, a, b, "r0", "p0", T0, T0) for k, (a, b) in rows.items()], SCHEMA)


def _snapshot(spark, rows):
    return spark.createDataFrame([(k, a, b) for k, (a, b) in rows.items()], "id int, a string, b string")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=ROWS, new=ROWS)
def test_merge_makes_current_equal_snapshot_and_is_idempotent(spark, old, new):
    plan = plan_changes(_current(spark, old), _snapshot(spark, new), ["id"], RUN)
    after = plan.new_current()
    assert sorted((r["id"], r["a"], r["b"]) for r in after.collect()) == sorted((k, a, b) for k, (a, b) in new.items())
    hist = {r["id"]: r["tech_operation_type"] for r in plan.history().collect()}
    expected = {k: "Delete" for k in old if k not in new}
    expected.update({k: "Update" for k in old if k in new and old[k] != new[k]})
    assert hist == expected
    again = plan_changes(after, _snapshot(spark, new), ["id"], RUN)
    assert again.history().count() == 0
    kept = {r["id"]: r["tech_executor_run_id"] for r in after.collect()}
    assert all(kept[k] == "r0" for k in new if k in old and old[k] == new[k])
