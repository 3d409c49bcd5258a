"""Intermediate tables in the session's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeload.session import scratch_path

#: Has Spark delete a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> str:
    """Write a frame to a new scratch folder. Its shuffle files go once the table stands,
    as nothing reads them any more."""
    conf, path = df.sparkSession.conf, scratch_path(df.sparkSession, name)
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared scratch folder and read it back.

    Later jobs read the files instead of recomputing the frame, also after an
    executor is lost.
    """
    return df.sparkSession.read.schema(df.schema).parquet(written(df, name))
