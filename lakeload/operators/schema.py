"""Holding data to a declared schema: alignment, conversion and evolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from lakeload.functions.text import exact_number, iso_offset_timestamp


class SchemaMismatch(ValueError):
    """The batch's column set differs from the target's."""

    def __init__(self, extra: list[str], missing: list[str], where: str = ""):
        self.extra = sorted(extra)
        self.missing = sorted(missing)
        super().__init__(
            f"column sets differ{(' for ' + where) if where else ''}: "
            f"extra columns {self.extra}, missing columns {self.missing}"
        )


def checked(value: Column, ok: Column, message: Column, dtype=None) -> Column:
    """``value`` where ``ok`` holds; otherwise the job fails with ``message``.

    The check travels inside the value's expression, so it runs wherever the
    column is computed and cannot be pruned away separately.
    """
    failure = F.raise_error(message)
    if dtype is not None:
        failure = failure.cast(dtype)
    return F.when(ok, value).otherwise(failure)


def align(df: DataFrame, target: StructType, where: str = "", lenient: bool = False) -> DataFrame:
    """Cast ``df`` to the target's types and column order.

    Column names compare exactly (case matters). Differing sets raise
    :class:`SchemaMismatch` listing sorted extra and missing columns. A value that
    does not cast fails the job, whatever the session's ANSI setting; with
    ``lenient`` it becomes NULL instead. Not-null target columns are enforced.
    """
    names = set(df.columns)
    wanted = [f.name for f in target.fields]
    extra = [c for c in df.columns if c not in set(wanted)]
    missing = [c for c in wanted if c not in names]
    if extra or missing:
        raise SchemaMismatch(extra, missing, where)
    src_types = {f.name: f.dataType for f in df.schema.fields}
    casts = []
    for f in target.fields:
        c = F.col(f"`{f.name}`")
        if src_types[f.name] == f.dataType:
            v = c
        else:
            v = c.try_cast(f.dataType)
            if not lenient:
                v = checked(
                    v,
                    c.isNull() | v.isNotNull(),
                    F.concat(
                        F.lit(f"value does not cast to {f.dataType.simpleString()} in column {f.name}: "),
                        c.cast("string"),
                    ),
                    f.dataType,
                )
        if not f.nullable:
            v = checked(v, v.isNotNull(), F.lit(f"NULL in not-null column {f.name}"), f.dataType)
        casts.append(v.alias(f.name))
    return df.select(*casts)


def convert_text(df: DataFrame, target: StructType) -> DataFrame:
    """Convert text columns to the target types exactly; unconvertible values fail.

    Booleans take 'true'/'false'; timestamps take ISO text with an offset such as
    '2025-11-03T00:19:56.000+0000'; numbers must convert exactly. Text columns are
    kept as received (blanks and case kept; empty text stays empty). Columns of
    ``df`` missing from ``target`` are kept as they are, after the target's.
    """
    by_name = {f.name: f for f in target.fields}
    out = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        f = by_name.get(name)
        src = df.schema[name].dataType
        if f is None or src == f.dataType:
            out.append(c.alias(name))
            continue
        if not isinstance(src, StringType):
            out.append(c.cast(f.dataType).alias(name))
            continue
        if isinstance(f.dataType, TimestampType):
            v = iso_offset_timestamp(c)
            ok = c.isNull() | v.isNotNull()
        else:
            v, ok = exact_number(c, f.dataType)
        msg = F.concat(F.lit(f"value does not convert to {f.dataType.simpleString()} in column {name}: "), c)
        out.append(checked(v, ok, msg, f.dataType).alias(name))
    ordered = [f.name for f in target.fields if f.name in df.columns] + [c for c in df.columns if c not in by_name]
    return df.select(*out).select(*[F.col(f"`{c}`") for c in ordered])


def not_null_violations(df: DataFrame, columns: list[str]) -> Column:
    """True for rows with a NULL in any of ``columns``."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(f"`{c}`").isNull()
    return cond


def evolve(df: DataFrame, newer: StructType) -> DataFrame:
    """Bring rows up to a newer spec that may only add columns.

    Existing columns must keep their type (a changed type raises); added columns
    read as NULL; columns come in the newer spec's order.
    """
    current = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name for f in newer.fields}
    dropped = [c for c in current if c not in wanted]
    if dropped:
        raise ValueError(f"a newer spec may only add columns; it lacks {sorted(dropped)}")
    changed = [f.name for f in newer.fields if f.name in current and current[f.name] != f.dataType]
    if changed:
        raise ValueError(f"a newer spec may not change column types: {sorted(changed)}")
    return df.select(
        *[
            (F.col(f"`{f.name}`") if f.name in current else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in newer.fields
        ]
    )
