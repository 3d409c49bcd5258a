"""Run statistics: per-entity rows, the nested statistics document, the run log.

A run's statistics are one JSON document nested by step, source system and
schema, listing each entity's counts and timings. The document is built with
DataFrame aggregations and ``to_json`` (so quotes inside values are escaped) and
appended as one row to a run log table. A failed append only warns: statistics
must not fail a load that has already been published.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakeload.plans.report_load import ReportOutcome
from lakeload.plans.snapshot_load import FailedEntity, SnapshotOutcome
from lakeload.specs import RunContext

#: Characters of an error's text that the statistics keep.
MOST_ERROR_TEXT = 500

REPORT_STATS_SCHEMA = StructType(
    [
        StructField("step", StringType()),
        StructField("system_name", StringType()),
        StructField("schema_name", StringType()),
        StructField("entity_name", StringType()),
        StructField("records_count", LongType()),
        StructField("pages_count", LongType()),
        StructField("target_rows", LongType()),
        StructField("start_utc", TimestampType()),
        StructField("end_utc", TimestampType()),
        StructField("duration_seconds", DoubleType()),
        StructField("target_volume_mb", DoubleType()),
    ]
)

SNAPSHOT_STATS_SCHEMA = StructType(
    [
        StructField("step", StringType()),
        StructField("system_name", StringType()),
        StructField("schema_name", StringType()),
        StructField("entity_name", StringType()),
        StructField("records_count", LongType()),
        StructField("inserted", LongType()),
        StructField("updated", LongType()),
        StructField("deleted", LongType()),
        StructField("unchanged", LongType()),
        StructField("quarantined", LongType()),
        StructField("start_utc", TimestampType()),
        StructField("end_utc", TimestampType()),
        StructField("stage_volume_mb", DoubleType()),
        StructField("error", StringType()),
    ]
)

RUN_LOG_SCHEMA = StructType(
    [
        StructField("created_by", StringType()),
        StructField("updated_by", StringType()),
        StructField("business_datetime", TimestampType()),
        StructField("stats", StringType()),
    ]
)


def report_stats(
    spark: SparkSession, outcomes: list[ReportOutcome], system: str = "Reports", schema: str = "retail"
) -> DataFrame:
    rows = [
        (
            "bronze",
            system,
            schema,
            o.route,
            o.records,
            o.pages,
            o.target_rows,
            o.start_utc,
            o.end_utc,
            (o.end_utc - o.start_utc).total_seconds(),
            round(o.target_bytes / (1024 * 1024), 2),
        )
        for o in outcomes
    ]
    return spark.createDataFrame(rows, REPORT_STATS_SCHEMA)


def snapshot_stats(
    spark: SparkSession, outcomes: list[SnapshotOutcome | FailedEntity], system: str = "CRM", schema: str = "crm"
) -> DataFrame:
    """One row per entity of a run. A failed one has its error instead of counts."""
    rows = []
    for o in outcomes:
        if isinstance(o, FailedEntity):
            figures, size, error = [None] * 6, None, f"{type(o.error).__name__}: {str(o.error)[:MOST_ERROR_TEXT]}"
        else:
            figures = [o.records, *(o.counts[k] for k in ("Insert", "Update", "Delete", "Unchanged", "Quarantined"))]
            size, error = round(o.stage_bytes / (1024 * 1024), 6), None
        rows.append(("bronzeStg", system, schema, o.entity, *figures, o.start_utc, o.end_utc, size, error))
    return spark.createDataFrame(rows, SNAPSHOT_STATS_SCHEMA)


def stats_document(stats: DataFrame) -> DataFrame:
    """One row, ``stats``: the JSON list of steps nested by system, schema, entity."""
    def ts(c):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")

    entity_fields = [F.col("entity_name").alias("entityName"), F.col("records_count").alias("recordsCount")]
    if "pages_count" in stats.columns:
        entity_fields += [
            F.col("pages_count").alias("pagesCount"),
            F.col("duration_seconds").alias("durationSeconds"),
            F.col("target_volume_mb").alias("targetDataVolumeMB"),
        ]
    else:
        entity_fields += [
            F.col(c) for c in ("inserted", "updated", "deleted", "unchanged", "quarantined")
        ] + [F.col("stage_volume_mb").alias("stageDataVolumeMB"), F.col("error")]
    entity_fields += [ts("start_utc").alias("startDateTimeUTC"), ts("end_utc").alias("endDateTimeUTC")]
    by_schema = stats.groupBy("step", "system_name", "schema_name").agg(
        F.sort_array(F.collect_list(F.struct(*entity_fields))).alias("byEntity")
    )
    by_system = by_schema.groupBy("step", "system_name").agg(
        F.sort_array(F.collect_list(F.struct(F.col("schema_name").alias("schemaName"), "byEntity"))).alias("bySchema")
    )
    by_step = by_system.groupBy("step").agg(
        F.sort_array(F.collect_list(F.struct(F.col("system_name").alias("systemName"), "bySchema"))).alias("bySystem")
    )
    return by_step.agg(F.to_json(F.sort_array(F.collect_list(F.struct("step", "bySystem")))).alias("stats"))


def run_log_rows(document: DataFrame, run: RunContext) -> DataFrame:
    stamps = run.stamp_columns()
    return document.select(
        F.lit(run.executor_run_id).alias("created_by"),
        F.lit(run.executor_run_id).alias("updated_by"),
        stamps[3].alias("business_datetime"),
        F.col("stats"),
    )


def append_run_log(spark: SparkSession, document: DataFrame, run: RunContext, path: str, jdbc: dict | None = None) -> bool:
    """Append the run's statistics document to the run log (Parquet at ``path``,
    or a JDBC table when ``jdbc`` gives url, table and properties). Returns
    False and warns when the append fails."""
    rows = run_log_rows(document, run)
    try:
        if jdbc:
            rows.write.jdbc(jdbc["url"], jdbc["table"], mode="append", properties=jdbc.get("properties", {}))
        else:
            rows.write.mode("append").parquet(path)
        return True
    except Exception as err:  # statistics never fail a published load
        warnings.warn(f"could not append run statistics: {type(err).__name__}", stacklevel=2)
        return False
