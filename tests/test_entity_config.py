"""Entities from configuration, and snapshot records taken from API responses."""

import json

import pytest

from lakeload.plans.entity_config import RecordKeysMismatch, configured_changes, entities_from_config, extract_snapshot, load_configured
from lakeload.plans.snapshot_load import EntityLoadErrors
from lakeload.specs import RunContext

# A made-up configuration and made-up responses for the test.
CONFIG = {
    "crm": {
        "Account": {
            "api_response_path": "result|items",
            "primary_key": ["Id"],
            "spark_schema": {
                "Id": {"data_type": "StringType", "nullable": False},
                "Amount": {"data_type": "DecimalType", "data_type_config": {"precision": 18, "scale": 2}},
                "Active": {"data_type": "BooleanType"},
            },
        }
    }
}


def _responses(spark, items):
    return spark.createDataFrame([(json.dumps({"result": {"items": items}}),)], "body string")


def test_configured_schema_and_extraction(spark):
    (entity,) = entities_from_config(CONFIG)
    assert [f.dataType.simpleString() for f in entity.schema.fields] == ["string", "decimal(18,2)", "boolean"]
    df = extract_snapshot(_responses(spark, [{"Id": "a", "Amount": 12.5, "Active": True}, {"Id": "b", "Amount": None, "Active": False}]), entity)
    rows = sorted((r["Id"], str(r["Amount"]), r["Active"]) for r in df.collect())
    assert rows == [("a", "12.50", True), ("b", "None", False)]
    assert entity.snapshot_entity("/tables").keys == ("Id",)


def test_every_record_is_checked_and_bad_config_refused(spark):
    (entity,) = entities_from_config(CONFIG)
    items = [{"Id": "a", "Amount": 1, "Active": True}, {"Id": "b", "Amount": 1, "Active": True, "Extra": 1}]
    with pytest.raises(RecordKeysMismatch, match="extra Extra"):
        extract_snapshot(_responses(spark, items), entity)
    bad = {"crm": {"X": {**CONFIG["crm"]["Account"], "spark_schema": {"Id": {"data_type": "MapType"}}}}}
    with pytest.raises(ValueError, match="MapType"):
        entities_from_config(bad)


def test_entities_load_on_their_own_and_all_have_statistics(spark, tmp_path):
    shape = CONFIG["crm"]["Account"]
    entities = entities_from_config({"crm": {name: shape for name in ("Good", "NoPath", "ExtraField", "Missing")}})
    good = [{"Id": "a", "Amount": 1.5, "Active": True}, {"Id": None, "Amount": 2, "Active": True}, {"Active": False, "Id": "b", "Amount": "7"}]
    responses = {
        "Good": _responses(spark, good),
        "NoPath": spark.createDataFrame([('{"items": []}',)], "body string"),
        "ExtraField": _responses(spark, [good[0] | {"Extra": 1}]),
    }
    run = RunContext("run-1", "act-1", "2026-01-01T06:00:00Z", None)
    with pytest.raises(EntityLoadErrors) as failed:
        load_configured(spark, entities, responses, str(tmp_path), run, f"{tmp_path}/log")
    assert sorted(failed.value.errors) == ["crm.ExtraField", "crm.Missing", "crm.NoPath"]
    loaded = [e for e in entities if e.name == "Good"]
    changes = configured_changes(spark, loaded, str(tmp_path), run).collect()
    assert sorted(map(tuple, changes)) == [("Good", "a", "Insert"), ("Good", "b", "Insert")]
    assert spark.read.parquet(loaded[0].snapshot_entity(str(tmp_path)).quarantine_path).count() == 1
    (row,) = spark.read.parquet(f"{tmp_path}/log").collect()
    recorded = {e["entityName"]: e for e in json.loads(row["stats"])[0]["bySystem"][0]["bySchema"][0]["byEntity"]}
    assert sorted(recorded) == ["crm.ExtraField", "crm.Good", "crm.Missing", "crm.NoPath"]
    assert recorded["crm.Good"]["inserted"] == 2 and "error" not in recorded["crm.Good"]
    assert "lacks key 'result'" in recorded["crm.NoPath"]["error"] and "extra Extra" in recorded["crm.ExtraField"]["error"]
