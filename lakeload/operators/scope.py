"""Scope predicates: the part of a target table a load owns.

A scope is a SQL predicate pattern with named parameters, such as
``"country = {c} AND is_deleted = {d}"`` with ``{"c": "Україна", "d": False}``.
Parameters are rendered as SQL literals (text quoted and escaped), so values
cannot change the predicate's structure. A row is in scope only when the
predicate is true; NULL counts as out of scope.
"""

from __future__ import annotations

import datetime as _dt
import decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float, decimal.Decimal)):
        return repr(value) if not isinstance(value, decimal.Decimal) else f"{value}BD"
    if isinstance(value, _dt.datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, _dt.date):
        return f"DATE '{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def scope_predicate(pattern: str | None, parameters: dict | None) -> Column | None:
    """The scope as a Column, or None when pattern or parameters are missing."""
    if not pattern or parameters is None:
        return None
    rendered = pattern.format(**{k: sql_literal(v) for k, v in parameters.items()})
    return F.expr(rendered)


def in_scope(predicate: Column | None) -> Column:
    """True where the row is in scope (NULL counts as outside)."""
    if predicate is None:
        return F.lit(True)
    return F.coalesce(predicate, F.lit(False))


def scope_filter(df: DataFrame, pattern: str | None, parameters: dict | None) -> DataFrame:
    """Rows of ``df`` in scope; every row when no scope is given.

    The bare predicate goes to ``where`` (which drops NULL like false), so that
    it can be pushed down to the scan.
    """
    pred = scope_predicate(pattern, parameters)
    return df if pred is None else df.where(pred)
