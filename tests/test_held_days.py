"""Days that arrive only in part keep their loaded rows."""

from pyspark.sql import functions as F

from lakeload.operators.held_days import check_days
from lakeload.plans import report_jobs
from lakeload.sources.tables import read_table

ROWS = "day string, buyerid long"


def test_a_day_is_held_for_each_missing_distributor(spark):
    batch = [("mon", 1), ("mon", 1), ("tue", 1), ("tue", None), ("wed", 3), ("thu", None)]
    loaded = [("mon", 1), ("mon", None), ("tue", 1), ("tue", 2), ("tue", 2), ("tue", 4), ("thu", None), ("fri", 1)]
    found = check_days(spark.createDataFrame(batch, ROWS), spark.createDataFrame(loaded, ROWS))
    assert {tuple(r) for r in found.collect()} == {
        ("mon", 2, 2, 0, False),
        ("tue", 2, 4, 2, True),
        ("wed", 1, 0, 0, False),
        ("thu", 1, 1, 0, False),
    }


def test_no_distributor_loses_a_day_and_no_record_is_lost(spark, sf_dir):
    route = report_jobs.load_complete_days(spark, sf_dir)
    days = spark.read.parquet(route.day_check_path)
    held = days.filter("held").select("day")
    before = report_jobs.read_loaded(spark, sf_dir, "sell_out")
    after = read_table(spark, route.target_path, route.spec)
    pairs = [df.filter("buyerid is not null").select("day", "buyerid") for df in (before, after)]
    assert pairs[0].subtract(pairs[1]).isEmpty()
    assert held.count() > 0
    kept = [df.join(held, "day", "left_semi") for df in (before, after)]
    assert kept[0].exceptAll(kept[1]).isEmpty() and kept[1].exceptAll(kept[0]).isEmpty()
    loaded = after.filter(F.col("tech_executor_run_id") == report_jobs.RUN.executor_run_id).count()
    waiting = spark.read.parquet(route.waiting_path).count()
    assert waiting > 0 and loaded + waiting == days.agg(F.sum("batch_rows")).first()[0]
