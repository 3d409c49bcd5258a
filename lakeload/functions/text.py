"""Text normalisation and exact conversions as Column expressions.

All functions here return ``Column`` objects, so they stay inside whole-stage
code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)

# Unicode white space at either end: Java's \s under UNICODE_CHARACTER_CLASS also
# covers tabs, no-break and other Unicode spaces; U+FEFF is added explicitly.
_EDGE_SPACE = r"(?U)^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"

INTEGRAL_TYPES = (IntegerType, LongType, ShortType)


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """Stripped text, with empty text turned into NULL."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def plain_decimal_text(c: Column) -> Column:
    """Canonical text of a number given as text: '3.0' -> '3', '-0.50' -> '-0.5'.

    Text that is not a plain decimal number is returned unchanged, so that it still
    compares unequal to every number.
    """
    sign = F.regexp_extract(c, r"^([+-]?)", 1)
    int_part = F.regexp_extract(c, r"^[+-]?0*([0-9]*)", 1)
    frac_part = F.regexp_extract(c, r"^[+-]?[0-9]*\.([0-9]*?)0*$", 1)
    is_number = c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    int_txt = F.when(int_part == "", F.lit("0")).otherwise(int_part)
    body = F.when(frac_part == "", int_txt).otherwise(F.concat(int_txt, F.lit("."), frac_part))
    negative = (sign == "-") & (body != "0")
    canon = F.when(negative, F.concat(F.lit("-"), body)).otherwise(body)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(is_number, canon).otherwise(c)


def value_text(c: Column, dtype: DataType) -> Column:
    """Text of a typed value as a person reads it: numbers in plain decimal form."""
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, DecimalType):
        return plain_decimal_text(c.cast("string"))
    if isinstance(dtype, TimestampType):
        return timestamp_text(c)
    return c.cast("string")


def _session_zone() -> str:
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    return active.conf.get("spark.sql.session.timeZone") if active is not None else "UTC"


def utc_text(c: Column, pattern: str) -> Column:
    """Format a timestamp as UTC wall time, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp(c, _session_zone()), pattern)


def timestamp_text(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC, with '.ffffff' only when fractional."""
    base = utc_text(c, "yyyy-MM-dd HH:mm:ss")
    micros = F.unix_micros(c) % 1_000_000
    frac = utc_text(c, "SSSSSS")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        micros == 0, base
    ).otherwise(F.concat(base, F.lit("."), frac))


def exact_number(text: Column, dtype: DataType) -> tuple[Column, Column]:
    """Convert number text exactly to ``dtype``; returns (value, converts).

    Integers accept only digits with an optional sign; decimals accept a plain
    decimal whose significant fraction fits the scale. Text such as '-' or '1e3'
    never converts. NULL input converts to NULL.
    """
    if isinstance(dtype, INTEGRAL_TYPES):
        ok_shape = text.rlike(r"^[+-]?[0-9]+$")
        casted = text.try_cast(dtype)
        ok = text.isNull() | (ok_shape & casted.isNotNull())
        return F.when(ok_shape, casted), ok
    if isinstance(dtype, DecimalType):
        canon = plain_decimal_text(text)
        ok_shape = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
        frac = F.regexp_extract(canon, r"\.([0-9]+)$", 1)
        int_digits = F.length(F.regexp_extract(canon, r"^-?([0-9]+)", 1))
        fits = (F.length(frac) <= dtype.scale) & (int_digits <= dtype.precision - dtype.scale)
        casted = text.try_cast(dtype)
        ok = text.isNull() | (ok_shape & fits & casted.isNotNull())
        return F.when(ok_shape & fits, casted), ok
    if isinstance(dtype, BooleanType):
        ok = text.isNull() | text.isin("true", "false")
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False)), ok
    if isinstance(dtype, StringType):
        return text, F.lit(True)
    casted = text.try_cast(dtype)
    return casted, text.isNull() | casted.isNotNull()


def iso_offset_timestamp(text: Column) -> Column:
    """Parse '2025-11-03T00:19:56.000+0000' (or without millis, or with 'Z') to a timestamp."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssZ")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def whole_number(text: Column, dtype: DataType) -> tuple[Column, Column]:
    """Integer text, optionally with a zero fraction ('3.0'), to ``dtype``.

    White space at both ends is ignored and empty text gives NULL. Returns
    (value, converts); other text does not convert.
    """
    s = strip_ws(text)
    ok_shape = s.rlike(r"^[+-]?[0-9]+(\.0*)?$")
    digits = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    value = F.when(ok_shape, digits.try_cast(dtype))
    empty = text.isNull() | (s == "")
    return F.when(empty, F.lit(None).cast(dtype)).otherwise(value), empty | value.isNotNull()
