"""Provisioning the declared tables, each job taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.session import scratch_path
from lakeload.sources import tables
from lakeload.specs import LOADED_TABLES


def table_provision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create every declared table (schema, not-null columns, partitioning) in a
    fresh folder, load the given rows into it held to the declared schema, and
    report each table's partitioning, column count and rows."""
    root = scratch_path(spark, "provisioned")
    rows = []
    for name, spec in LOADED_TABLES.items():
        path = f"{root}/{name}"
        tables.provision(spark, spec, path)
        tables.append_aligned(spark, tables.read_table(spark, f"{tables_dir}/{name}.parquet", spec), spec, path)
        back = tables.read_table(spark, path, spec)
        rows.append((name, ",".join(spec.partition_by) or None, len(back.columns), back.count()))
    return spark.createDataFrame(rows, "table string, partitioned_by string, columns int, row_count bigint")


def _provision_sql() -> str:
    from lakeload.specs import AUDIT_COLUMNS, ddl_fields

    parts = []
    for name, spec in LOADED_TABLES.items():
        part = f"'{','.join(spec.partition_by)}'" if spec.partition_by else "CAST(NULL AS VARCHAR)"
        n = len(ddl_fields(spec.ddl)) + len(AUDIT_COLUMNS)
        parts.append(
            f"SELECT '{name}' AS \"table\", {part} AS partitioned_by, CAST({n} AS INTEGER) AS columns, "
            f"count(*) AS row_count FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


TABLE_PROVISION_SQL = _provision_sql()
