"""Headed CSV extracts: written and read as text with every value intact.

Spark's CSV writer trims leading and trailing blanks by default; that is
switched off here, so text (commas, quotes, apostrophes and Cyrillic included)
survives a round trip exactly. NULL is written as an empty field and empty text
as ``""``; Spark's reader gives NULL for both, so a reader that must tell them
apart needs a distinct ``nullValue``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import value_text


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text; numbers in plain decimal form."""
    return df.select(*[value_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, folder: str, sep: str = ",", quote_all: bool = False) -> None:
    (
        as_text(df)
        .write.mode("overwrite")
        .option("header", "true")
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "true" if quote_all else "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(folder)
    )


def read_csv_text(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """Read a headed CSV as text columns, blanks and empty text kept."""
    return (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("inferSchema", "false")
        .option("mode", "FAILFAST")
        .csv(folder)
    )
