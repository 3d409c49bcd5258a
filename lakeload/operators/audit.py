"""Audit stamps: which run wrote a row, and for which business date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.specs import AUDIT_COLUMNS, MARKER_COLUMN, RunContext


def business_columns(df: DataFrame) -> list[str]:
    """Columns of ``df`` that are not audit columns, in order."""
    return [c for c in df.columns if c not in AUDIT_COLUMNS]


def stamp(df: DataFrame, run: RunContext, first: bool = True) -> DataFrame:
    """Set the four run stamps on every row; existing stamps are replaced.

    With ``first`` the stamps lead the row, as in staged extracts; otherwise they
    follow the business columns, as in the loaded tables.
    """
    biz = [F.col(f"`{c}`") for c in business_columns(df)]
    stamps = run.stamp_columns()
    return df.select(*(stamps + biz if first else biz + stamps))


def strip(df: DataFrame, extra: tuple[str, ...] = (MARKER_COLUMN,)) -> DataFrame:
    """Drop the audit columns and marker columns that are present; absent ones are no error."""
    present = [c for c in (*AUDIT_COLUMNS, *extra) if c in df.columns]
    return df.drop(*present)
