"""Records found under a key path in API responses.

A snapshot API answers with a document such as ``{"result": {"items": [...]}}``;
the records sit under a configured path written with ``|`` between keys
(``result|items``). A response lacking a key on the path is an error, not an
empty result. Bodies are parsed with ``parse_json`` so numbers keep their value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _json_path(keys: list[str]) -> str:
    return "$" + "".join(f"['{k}']" for k in keys)


def records_at_path(responses: DataFrame, path: str, body: str = "body") -> DataFrame:
    """One row per item of the array at ``path`` in each response: the response's
    other columns, ``ordinal`` and ``rec`` (VARIANT). Fails on a missing key."""
    keys = [k for k in path.split("|") if k]
    v = F.parse_json(F.col(body))
    checks: Column = F.lit(True)
    for i in range(len(keys), 0, -1):
        prefix = _json_path(keys[:i])
        present = F.try_variant_get(F.col("_v"), prefix, "variant").isNotNull()
        checks = F.when(present, checks).otherwise(
            F.raise_error(F.lit(f"response lacks key '{keys[i - 1]}' of path '{path}'")).cast("boolean")
        )
    items = F.try_variant_get(F.col("_v"), _json_path(keys), "array<variant>")
    items = F.when(items.isNotNull(), items).otherwise(
        F.raise_error(F.lit(f"value at path '{path}' is not an array")).cast("array<variant>")
    )
    others = [c for c in responses.columns if c != body]
    return (
        responses.withColumn("_v", v)
        .where(checks)
        .select(*others, F.posexplode(items).alias("ordinal", "rec"))
    )


def fields_as_text(records: DataFrame, names: list[str]) -> DataFrame:
    """Named fields of each ``rec`` as text; JSON null and absent keys give NULL."""
    return records.select(*[F.try_variant_get(F.col("rec"), f"$['{n}']", "string").alias(n) for n in names])
