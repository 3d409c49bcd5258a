"""Landing raw responses and records as files, and reading them back.

Raw pages are landed as UTF-8 JSON lines; timestamps are written with
microseconds so that a round trip is exact. Records can be landed as JSON text
and read back with inferred types, the way a schema-on-read stage is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.sources.pages import PAGES_DDL, record_json

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class EmptyInput(RuntimeError):
    """Nothing to infer a schema from."""


def land_pages_json(pages: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write page rows as UTF-8 JSON lines (NULL fields kept as JSON null)."""
    (
        pages.write.mode(mode)
        .option("encoding", "UTF-8")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "false")
        .json(folder)
    )


def read_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(PAGES_DDL)
        .option("encoding", "UTF-8")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json(folder)
    )


def infer_records(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """Land records (a ``rec`` VARIANT column) as JSON text and read them back with
    inferred column types; decimals are inferred as decimals, not doubles. An
    empty input fails: there is nothing to infer a schema from."""
    records.select(record_json(F.col("rec")).alias("value")).write.mode("overwrite").text(folder)
    if spark.read.text(folder).isEmpty():
        raise EmptyInput("no records to infer a schema from")
    return spark.read.option("prefersDecimal", "true").option("primitivesAsString", "false").json(folder)
