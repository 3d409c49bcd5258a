"""A dimension table keeps its rows until the new ones are complete."""

import pytest
from pyspark.sql import functions as F

from lakeload.plans.report_load import ReportLoad, ReportRoute
from lakeload.specs import SALES_REPS, RunContext


def test_failed_replacement_leaves_the_table(spark, tmp_path):
    target = str(tmp_path / "reps")
    run = RunContext("r1", "p1", "2026-01-01T06:00:00Z", "2026-01-01T00:00:00Z")
    load = ReportLoad(spark, ReportRoute("reps", SALES_REPS, target, str(tmp_path / "stage")), run)

    def rows(count):
        return spark.range(count).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in SALES_REPS.schema])

    load.publish(rows(2))
    name = SALES_REPS.schema[0].name
    broken = rows(3).withColumn(name, F.raise_error(F.lit("unreadable")).cast(SALES_REPS.schema[0].dataType))
    with pytest.raises(Exception, match="unreadable"):
        load.publish(broken)
    assert spark.read.parquet(target).count() == 2
    load.publish(rows(3))
    assert spark.read.parquet(target).count() == 3
