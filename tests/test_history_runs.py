"""History over successive loads of the owner entity."""

from pyspark.sql import functions as F

from lakeload.plans import owner_jobs


def test_two_runs_history(spark, sf_dir):
    both = owner_jobs.history_append_two_runs(spark, sf_dir)
    first = owner_jobs.snapshot_history_owners(spark, sf_dir)
    run2 = both.where(F.col("tech_executor_run_id") == "run-0002")
    assert sorted(map(tuple, run2.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)
    run3 = both.where(F.col("tech_executor_run_id") == "run-0003")
    after_first = owner_jobs.snapshot_load_owners(spark, sf_dir)
    original_ids = {r["id"] for r in owner_jobs.read_current(spark, sf_dir).select("id").collect()}
    # the second load deletes exactly the ids the first one inserted
    inserted = {r["id"] for r in after_first.collect() if r["id"] not in original_ids}
    deleted = {r["id"] for r in run3.where(F.col("tech_operation_type") == "Delete").collect()}
    assert deleted == inserted
    # its old images carry the first load's stamps when the first load wrote the row
    assert run3.where(F.col("tech_operation_type") == "Update").where(
        F.col("tech_executor_run_id_original") != "run-0002"
    ).count() == 0


def test_rebuilt_state_equals_the_original_table(spark, sf_dir):
    rebuilt = owner_jobs.history_as_of(spark, sf_dir)
    original = owner_jobs.read_current(spark, sf_dir)
    assert sorted(map(tuple, rebuilt.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)


def test_load_writes_its_quarantine(spark, sf_dir):
    from collections import Counter

    entity, _ = owner_jobs._load_owners(spark, sf_dir)
    written = Counter(r["reason"] for r in spark.read.parquet(entity.quarantine_path).collect())
    expected = Counter(r["reason"] for r in owner_jobs.snapshot_quarantine(spark, sf_dir).collect())
    assert written == expected and written
