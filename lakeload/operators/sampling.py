"""Sampled reconciliation: check a hash sample of keys cell by cell and estimate
the share of differing keys, for tables too large to compare whole.

Keys are chosen by a seeded 64-bit hash of the normalised key, so both sides
keep exactly the same keys without coordination, the choice is repeatable, and
every row of a chosen key is kept (no key is half-sampled).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.text import blank_to_null, plain_decimal_text, value_text
from lakeload.operators.combine import side_by_side
from lakeload.operators.reconcile import CellReconciliation

_BUCKETS = 1_000_000


def key_sampled(key_text: list[Column], fraction: float, seed: int) -> Column:
    """True for keys in the sample: hash bucket below ``fraction`` of the range."""
    h = F.pmod(F.xxhash64(F.lit(seed), *key_text), F.lit(_BUCKETS))
    return h < F.lit(int(fraction * _BUCKETS))


def _restrict(rec: CellReconciliation, df: DataFrame, fraction: float, seed: int) -> DataFrame:
    shown = {k: blank_to_null(value_text(F.col(f"`{k}`"), df.schema[k].dataType)) for k in rec.keys}
    return df.where(key_sampled([plain_decimal_text(c) if k in rec.numeric else c for k, c in shown.items()], fraction, seed))


def sampled_key_share(rec: CellReconciliation, fraction: float = 0.1, seed: int = 42, z: float = 1.96) -> DataFrame:
    """One row: fraction, sampled_keys, sampled_shared_keys, differing_sampled_keys,
    differing_share_est and a Wilson interval (share_low, share_high)."""
    sample = CellReconciliation(
        _restrict(rec, rec.source, fraction, seed), _restrict(rec, rec.target, fraction, seed), rec.keys, rec.numeric
    )
    presence = sample.key_presence().agg(
        F.count("*").alias("sampled_keys"),
        F.count(F.when((F.col("source_rows") > 0) & (F.col("target_rows") > 0), 1)).alias("sampled_shared_keys"),
    )
    diff = sample.cell_diff().agg(F.count_distinct(*[F.col(f"`{k}`") for k in rec.keys]).alias("differing_sampled_keys"))
    n = F.col("sampled_shared_keys").cast("double")
    p = F.when(n > 0, F.col("differing_sampled_keys") / n)
    centre = (p + z * z / (2 * n)) / (1 + z * z / n)
    half = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)
    return side_by_side(presence, diff).select(
        F.lit(fraction).alias("fraction"),
        F.col("sampled_keys").cast("bigint"),
        F.col("sampled_shared_keys").cast("bigint"),
        F.col("differing_sampled_keys").cast("bigint"),
        p.alias("differing_share_est"),
        F.greatest(F.lit(0.0), centre - half).alias("share_low"),
        F.least(F.lit(1.0), centre + half).alias("share_high"),
    )
