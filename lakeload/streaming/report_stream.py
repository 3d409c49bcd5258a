"""Structured Streaming versions of the report load and of page landing.

``stream_report_load`` loads report responses arriving as files into a
day-partitioned target. Each micro-batch (``foreachBatch``):

1. keeps successful responses of the route whose ``page_id`` was not seen in an
   earlier micro-batch (seen ids are a table partitioned by batch id);
2. checks the records; refused ones go to the quarantine, valid ones to the
   stream's stage, partitioned by ``day`` and batch id;
3. rebuilds every day the batch touched from all staged rows of that day and
   replaces those day partitions of the target.

Every write replaces the batch's own partitions, so a micro-batch replayed after
a failure rewrites the same data instead of adding to it, and a day split
across micro-batches ends up holding all of its records exactly once. Progress
is checkpointed by Spark; seen ids and the stage are ordinary tables, so the
state grows as storage, not as executor memory.

``land_page_stream`` lands raw responses as JSON lines with Spark's file sink,
which commits each micro-batch's files exactly once through its metadata log;
repeated page ids are dropped with streaming deduplication state kept in the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeload.operators import audit
from lakeload.operators.schema import align
from lakeload.plans.report_load import ReportRoute, quarantine_frame
from lakeload.sources import pages as P
from lakeload.sources import tables
from lakeload.sources.landing import TIMESTAMP_FORMAT
from lakeload.specs import RunContext


def page_stream(spark: SparkSession, source_folder: str, files_per_batch: int = 1) -> DataFrame:
    """Responses arriving as Parquet files in ``source_folder``."""
    return (
        spark.readStream.schema(P.PAGES_DDL)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_folder)
    )


class ReportStreamLoader:
    """The per-micro-batch work of a streaming report load."""

    def __init__(self, spark: SparkSession, route: ReportRoute, run: RunContext, state_folder: str):
        self.spark = spark
        self.route = route
        self.run_ctx = run
        self.seen_path = f"{state_folder}/seen_pages"
        self.stage_path = f"{state_folder}/stage"

    def _seen_before(self, batch_id: int) -> DataFrame | None:
        if not tables.path_exists(self.spark, self.seen_path):
            return None
        seen = self.spark.read.schema("page_id bigint, batch_id bigint").parquet(self.seen_path)
        return seen.where(F.col("batch_id") < batch_id).select("page_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pages = P.successful_pages(batch, [self.route.route])
        seen = self._seen_before(batch_id)
        if seen is not None:
            pages = pages.join(seen, on="page_id", how="left_anti")
        pages = pages.persist()
        pages.select("page_id").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(self.seen_path)

        checked = P.validate_records(P.explode_records(P.readable(P.parse_bodies(pages))), self.route.spec).persist()
        if self.route.quarantine_path:
            q = quarantine_frame(checked, self.run_ctx).withColumn("batch_id", F.lit(batch_id))
            tables.overwrite_partitions(q, self.route.quarantine_path, ["route", "run_id", "batch_id"])
        valid = checked.where(F.col("reason").isNull()).select(*self.route.spec.business_columns)
        stamped = audit.stamp(valid, self.run_ctx, first=False).withColumn("batch_id", F.lit(batch_id))
        days = [r["day"] for r in stamped.select("day").distinct().collect()]
        if days:
            tables.overwrite_partitions(stamped, self.stage_path, ["day", "batch_id"])
            stage_schema = StructType(self.route.spec.schema.fields + [StructField("batch_id", LongType())])
            staged = (
                tables.read_table(self.spark, self.stage_path, stage_schema)
                .where(F.col("day").isin(days))
                .drop("batch_id")
            )
            aligned = align(staged, self.route.spec.schema, where=self.route.route)
            tables.overwrite_partitions(aligned, self.route.target_path, list(self.route.spec.partition_by))
        checked.unpersist()
        pages.unpersist()


def stream_report_load(
    spark: SparkSession,
    source_folder: str,
    route: ReportRoute,
    run: RunContext,
    checkpoint: str,
    state_folder: str,
    files_per_batch: int = 1,
):
    """Run the streaming load over everything available now, in micro-batches of
    ``files_per_batch`` files, and wait for it to finish."""
    loader = ReportStreamLoader(spark, route, run, state_folder)
    q = (
        page_stream(spark, source_folder, files_per_batch)
        .writeStream.foreachBatch(loader.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def land_page_stream(
    spark: SparkSession, source_folder: str, landing_folder: str, checkpoint: str | None = None, files_per_batch: int = 1
):
    """Land arriving responses as JSON lines, each page_id once; the checkpoint
    sits beside the landing folder unless given. Processes what is available now."""
    checkpoint = checkpoint or landing_folder.rstrip("/") + ".checkpoint"
    q = (
        page_stream(spark, source_folder, files_per_batch)
        .dropDuplicates(["page_id"])
        .writeStream.format("json")
        .option("path", landing_folder)
        .option("checkpointLocation", checkpoint)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "false")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
