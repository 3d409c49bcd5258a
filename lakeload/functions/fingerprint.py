"""Row fingerprints: one SHA-256 value standing for a row's business values.

Two encodings are offered. ``framed`` (the default) sorts columns by name and
writes each value as ``N`` for NULL or ``<length>:<text>``, so that no two
different rows share an encoding. ``concat`` joins the non-NULL values in column
order with no separator; it is kept for compatibility with digests computed that
way, and cannot tell ('ab', 'c') from ('a', 'bc') nor (NULL, 'x') from ('x', NULL).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, TimestampType

from lakeload.functions.text import timestamp_text, utc_text


def column_text(df: DataFrame, name: str, fraction: bool = True) -> Column:
    """Text form of a column for hashing: strings as stored, booleans true/false,
    timestamps 'yyyy-MM-dd HH:mm:ss' in UTC, followed by
    '.ffffff' when ``fraction`` is set and the value has a fraction."""
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, TimestampType):
        return timestamp_text(c) if fraction else utc_text(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def framed(df: DataFrame, columns: Sequence[str]) -> Column:
    """Exact text encoding of several columns in the given order: each value is
    ``N`` for NULL or ``<length>:<text>``. Equal encodings mean equal values, NULL
    equal to NULL, so it serves as a single NULL-safe composite join key."""
    parts = []
    for name in columns:
        t = column_text(df, name)
        parts.append(F.when(t.isNull(), F.lit("N")).otherwise(F.concat(F.char_length(t).cast("string"), F.lit(":"), t)))
    return F.concat(*parts) if parts else F.lit("")


def fingerprint(df: DataFrame, columns: Sequence[str], mode: str = "framed") -> Column:
    """SHA-256 (lower-case hex) of the given columns of each row."""
    if mode == "framed":
        payload = framed(df, sorted(columns))
    elif mode == "concat":
        payload = F.concat_ws("", *[column_text(df, n, fraction=False) for n in columns])
    else:
        raise ValueError(f"unknown fingerprint mode {mode!r}; use 'framed' or 'concat'")
    return F.sha2(payload, 256)

