"""Snapshot entities from a configuration document.

A configuration maps systems to entities::

    {"crm": {"Account": {
        "api_response_path": "result|items", "primary_key": ["Id"],
        "spark_schema": {
            "Id": {"data_type": "StringType", "nullable": false},
            "Amount": {"data_type": "DecimalType", "data_type_config": {"precision": 18, "scale": 2}}}}}}

Types are named by their ``pyspark.sql.types`` class and limited to atomic
types; keyword arguments go in ``data_type_config``. Column order is the order
of ``spark_schema``. Anything else in the document is refused, so a typo fails
before a load starts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.schema import convert_text, not_null_violations
from lakeload.plans.snapshot_load import SnapshotEntity, changed_keys, load_entities
from lakeload.sources.json_path import fields_as_text, records_at_path
from lakeload.specs import RunContext

# Atomic types an entity may declare, by class name.
ALLOWED_TYPES = {
    "StringType": T.StringType,
    "BooleanType": T.BooleanType,
    "ShortType": T.ShortType,
    "IntegerType": T.IntegerType,
    "LongType": T.LongType,
    "FloatType": T.FloatType,
    "DoubleType": T.DoubleType,
    "DecimalType": T.DecimalType,
    "DateType": T.DateType,
    "TimestampType": T.TimestampType,
}
#: Columns that an error about undeclared or missing record keys names.
NAMED_VIOLATIONS = 5
ENTITY_KEYS = {"api_response_path", "primary_key", "spark_schema", "load_type", "api_endpoint_route",
               "api_http_request_method", "change_tracking_attribute", "filter_pattern", "filter_pattern_parameters"}


def schema_from_config(spark_schema: dict) -> T.StructType:
    fields = []
    for name, spec in spark_schema.items():
        unknown = set(spec) - {"data_type", "data_type_config", "nullable"}
        if unknown:
            raise ValueError(f"column {name}: unknown settings {sorted(unknown)}")
        cls = ALLOWED_TYPES.get(spec.get("data_type"))
        if cls is None:
            raise ValueError(f"column {name}: type {spec.get('data_type')!r} is not one of {sorted(ALLOWED_TYPES)}")
        fields.append(T.StructField(name, cls(**spec.get("data_type_config", {})), bool(spec.get("nullable", True))))
    return T.StructType(fields)


@dataclass(frozen=True)
class ConfiguredEntity:
    system: str
    name: str
    response_path: str
    keys: tuple[str, ...]
    schema: T.StructType
    tracking_column: str | None = None
    scope_pattern: str | None = None
    scope_parameters: dict | None = None

    def snapshot_entity(self, root: str) -> SnapshotEntity:
        base = f"{root}/{self.system}/{self.name}"
        return SnapshotEntity(
            name=f"{self.system}.{self.name}",
            current_path=f"{base}/current",
            history_path=f"{base}/history",
            stage_path=f"{base}/stage",
            quarantine_path=f"{base}/quarantine",
            keys=self.keys,
            compare="tracking" if self.tracking_column else "all",
            tracking_column=self.tracking_column,
            scope_pattern=self.scope_pattern,
            scope_parameters=self.scope_parameters,
            target_schema=self.schema,
        )


def entities_from_config(config: dict) -> list[ConfiguredEntity]:
    out = []
    for system, entities in config.items():
        for name, spec in entities.items():
            unknown = set(spec) - ENTITY_KEYS
            if unknown:
                raise ValueError(f"entity {system}.{name}: unknown settings {sorted(unknown)}")
            out.append(
                ConfiguredEntity(
                    system,
                    name,
                    spec["api_response_path"],
                    tuple(spec["primary_key"]),
                    schema_from_config(spec["spark_schema"]),
                    spec.get("change_tracking_attribute"),
                    spec.get("filter_pattern"),
                    spec.get("filter_pattern_parameters"),
                )
            )
    return out


class RecordKeysMismatch(ValueError):
    """Some records do not carry exactly the declared keys."""


def key_violations(records: DataFrame, declared: list[str]) -> DataFrame:
    """Per key and kind ('missing' or 'extra'), the records violating the declared
    key set; every record is checked."""
    keys = F.json_object_keys(F.to_json(F.col("rec")))
    want = F.array(*[F.lit(c) for c in declared])
    issues = F.array_union(
        F.transform(F.array_except(want, keys), lambda c: F.struct(c.alias("column"), F.lit("missing").alias("kind"))),
        F.transform(F.array_except(keys, want), lambda c: F.struct(c.alias("column"), F.lit("extra").alias("kind"))),
    )
    return records.select(F.inline(issues)).groupBy("column", "kind").agg(F.count("*").alias("records"))


def extract_snapshot(responses: DataFrame, entity: ConfiguredEntity, body: str = "body") -> DataFrame:
    """Records under the entity's path, checked against its declared columns and
    converted to its declared types. NULL in a not-null column fails the load, except in the
    key: the load quarantines such records."""
    recs = records_at_path(responses, entity.response_path, body)
    declared = [f.name for f in entity.schema.fields]
    bad = key_violations(recs, declared).orderBy("kind", "column").limit(NAMED_VIOLATIONS + 1).collect()
    if bad:
        named = [f"{r['kind']} {r['column']} in {r['records']} records" for r in bad[:NAMED_VIOLATIONS]]
        more = ["and more"] if len(bad) > NAMED_VIOLATIONS else []
        raise RecordKeysMismatch(f"entity {entity.system}.{entity.name}: record keys differ from the declared columns: {', '.join(named + more)}")
    typed = convert_text(fields_as_text(recs, declared), entity.schema)
    required = [f.name for f in entity.schema.fields if not f.nullable and f.name not in entity.keys]
    if required and typed.where(not_null_violations(typed, required)).take(1):
        raise ValueError(f"entity {entity.system}.{entity.name}: NULL in a not-null column {required}")
    return typed


def load_configured(
    spark: SparkSession, entities: list[ConfiguredEntity], responses: dict[str, DataFrame], root: str, run: RunContext, run_log_path: str | None = None
) -> None:
    """Load every configured entity from its raw API responses (a ``body`` column).

    ``responses`` has them by entity name. An entity whose responses are missing, lack the
    configured path or differ from the declared columns fails on its own; the
    others load, and all failures are raised together at the end.
    """
    work = [(e.snapshot_entity(root), lambda e=e: extract_snapshot(responses[e.name], e)) for e in entities]
    load_entities(spark, work, run, run_log_path=run_log_path)


def configured_changes(spark: SparkSession, entities: list[ConfiguredEntity], root: str, run: RunContext) -> DataFrame:
    """``entity``, ``key`` (as text, parts separated by ``|``) and ``operation`` for every row
    that a run inserted, replaced or deleted."""
    found = []
    for e in entities:
        key = F.concat_ws("|", *[F.col(f"`{k}`").cast("string") for k in e.keys])
        found.append(changed_keys(spark, e.snapshot_entity(root), run).select(F.lit(e.name).alias("entity"), key.alias("key"), "operation"))
    return reduce(DataFrame.unionByName, found)
