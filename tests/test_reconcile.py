"""Cell-level and multiset reconciliation on small built tables."""


def test_provisioned_table_keeps_declared_schema(spark, tmp_path):
    from lakeload.sources import tables
    from lakeload.specs import TableSpec

    spec = TableSpec("t", "day string, n int", partition_by=("day",), not_null=("day",))
    path = str(tmp_path / "t")
    assert tables.provision(spark, spec, path) and not tables.provision(spark, spec, path)
    rows = spark.createDataFrame([("2025-12-22T00:00:00.000Z", "1")], "day string, n string")
    tables.append_aligned(spark, rows.select("n", "day"), TableSpec("t", "day string, n int", partition_by=("day",), audit=False), path + "_b")
    assert tables.read_table(spark, path, spec).columns == spec.columns
    assert "PARTITIONED BY (day)" in tables.create_table_sql(spec, "t") and "`day` string NOT NULL" in tables.create_table_sql(spec, "t")
