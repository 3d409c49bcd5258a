"""Parquet tables addressed by path: declared reads, existence, writes and swaps.

Tables are plain Parquet folders. Fact tables are partitioned by ``day``; a load
replaces only the partitions its batch holds (dynamic partition overwrite).
Dimension and current tables are replaced whole. A replacement that depends on
the table's own old contents is written to a sibling folder first and swapped in
by rename, so no job ever reads files it is overwriting. The replaced folder is
kept beside the table, named ``<table>.replaced-<id>``, for the operator to
remove once no reader needs it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.specs import TableSpec


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def read_table(spark: SparkSession, path: str, schema: StructType | TableSpec | None = None) -> DataFrame:
    """Read a Parquet table; with a schema, columns come back in declared order and
    partition values keep their declared type (a ``day`` stays text)."""
    if isinstance(schema, TableSpec):
        schema = schema.schema
    if schema is None:
        return spark.read.option("mergeSchema", "true").parquet(path)
    reader = spark.read.schema(schema)
    if is_directory(spark, path):
        reader = reader.option("basePath", path)
    df = reader.parquet(path)
    return df.select(*[F.col(f"`{f.name}`") for f in schema.fields])


def table_status(spark: SparkSession, path: str, schema: StructType | TableSpec | None = None) -> tuple[bool, int | None]:
    """(exists, row_count); a missing table gives (False, None)."""
    if not path_exists(spark, path):
        return False, None
    return True, read_table(spark, path, schema).count()


def is_empty(spark: SparkSession, path: str, schema: StructType | TableSpec | None = None) -> bool:
    """True when the table is missing or holds no rows; reads at most one row."""
    if not path_exists(spark, path):
        return True
    return read_table(spark, path, schema).isEmpty()


def cluster_for_write(df: DataFrame, partition_by: tuple[str, ...] | list[str]) -> DataFrame:
    """Cluster rows by partition value before a partitioned write.

    The ``rebalance`` hint hashes rows by the partition columns, so each small
    partition value is written by one task as few files; adaptive execution then
    splits a partition value holding a large share of the rows (a busy day, one
    load's history) over several tasks and merges tiny ones.
    """
    return df.hint("rebalance", *partition_by)


def overwrite(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = ()) -> None:
    """Replace the whole table at ``path`` with ``df`` (data and schema)."""
    if partition_by:
        cluster_for_write(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (
        cluster_for_write(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_by_swap(spark: SparkSession, df: DataFrame, path: str, partition_by=()) -> str | None:
    """Replace a table with a frame that may read the table itself.

    The new contents are written to a sibling folder, then the old folder is moved
    aside and the new one moved into place. Returns the folder the old contents
    were moved to (None when the table did not exist).
    """
    token = uuid.uuid4().hex[:12]
    staging = f"{path}.next-{token}"
    overwrite(df, staging, partition_by)
    moved = None
    if path_exists(spark, path):
        moved = f"{path}.replaced-{token}"
        rename_path(spark, path, moved)
    rename_path(spark, staging, path)
    return moved


def finish_swap(spark: SparkSession, path: str) -> bool:
    """Finish a replacement that stopped between its two renames.

    The old contents are moved aside only once the new ones are complete, so when the
    table is missing and both folders of one replacement exist, the new one is moved in.
    """
    if path_exists(spark, path):
        return False
    fs, pattern = _fs(spark, f"{path}.replaced-*")
    for moved in sorted((str(found.getPath()) for found in fs.globStatus(pattern) or []), reverse=True):
        staging = f"{path}.next-{moved.rpartition('.replaced-')[2]}"
        if path_exists(spark, staging):
            rename_path(spark, staging, path)
            return True
    return False


def copy_table(spark: SparkSession, src: DataFrame, dst: str, partition_by=()) -> None:
    """Write a frame as a new table, partitioned as asked."""
    overwrite(src, dst, partition_by)


def rows_and_bytes(spark: SparkSession, path: str, schema: StructType | TableSpec | None = None) -> tuple[int, int]:
    """Row count and total data-file size of a table in one distributed scan.

    Each file's size comes from the scan's ``_metadata``; no column is read and
    the driver lists nothing itself, so this holds for tables of many files.
    """
    if not path_exists(spark, path):
        return 0, 0
    if isinstance(schema, TableSpec):
        schema = schema.schema
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if is_directory(spark, path):
        reader = reader.option("basePath", path)
    files = (
        reader.parquet(path)
        .select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
        .groupBy("f")
        .agg(F.count("*").alias("n"), F.first("s").alias("s"))
    )
    r = files.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    return int(r["n"] or 0), int(r["s"] or 0)


def stored_size_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files of a table, from file metadata only."""
    if not path_exists(spark, path):
        return 0
    fs, jpath = _fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def evolve_table(spark: SparkSession, path: str, newer: StructType) -> DataFrame:
    """Read a table under a newer spec that only adds columns.

    The stored columns must keep their types (a changed type or a dropped column
    raises); added columns read as NULL from the existing files, which Parquet
    resolves by name, so no data is rewritten.
    """
    from lakeload.operators.schema import evolve

    stored = spark.read.parquet(path)
    evolve(stored, newer)
    return read_table(spark, path, newer)


def create_table_sql(spec: TableSpec, name: str, location: str | None = None) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for a declared table, Parquet, partitioned as
    declared; not-null columns are declared NOT NULL."""
    from lakeload.specs import AUDIT_DDL, ddl_fields

    cols = []
    for n, t in ddl_fields(spec.ddl + (", " + AUDIT_DDL if spec.audit else "")):
        cols.append(f"`{n}` {t}{' NOT NULL' if n in spec.not_null else ''}")
    sql = f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet"
    if spec.partition_by:
        sql += f" PARTITIONED BY ({', '.join(spec.partition_by)})"
    if location:
        sql += f" LOCATION '{location}'"
    return sql


def provision(spark: SparkSession, spec: TableSpec, path: str) -> bool:
    """Create an empty table at ``path`` with the declared schema and partitioning
    unless one exists; returns True when it was created."""
    if path_exists(spark, path):
        return False
    empty = spark.createDataFrame([], spec.schema)
    w = empty.write.mode("errorifexists")
    if spec.partition_by:
        w = w.partitionBy(*spec.partition_by)
    w.parquet(path)
    return True


def append_aligned(spark: SparkSession, df: DataFrame, spec: TableSpec, path: str) -> None:
    """Append rows held to the declared schema (types, order, not-null)."""
    from lakeload.operators.schema import align

    aligned = align(df, spec.schema, where=spec.name)
    w = (cluster_for_write(aligned, spec.partition_by) if spec.partition_by else aligned).write.mode("append")
    if spec.partition_by:
        w = w.partitionBy(*spec.partition_by)
    w.parquet(path)
