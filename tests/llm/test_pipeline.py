"""Stages of the corpus pipeline on rows built here."""

import pandas as pd

import corpus_pipeline
from lakeload.llm import host_rules


def test_one_row_of_each_group_stays(spark):
    first, second, third, fourth = (" ".join(f"{name}{k}" for k in range(30)) for name in "abcd")
    rows = [(-2, first), (5, first), (5, second), (7, third), (7, third), (None, third), (None, fourth), (None, fourth), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(-2, first), (5, second), (7, third), (None, fourth), (9, None)], key=str)


CLASHES = ["keep", "kept", "measures", "n_lines", "n_dropped", "base_failed"]


def test_rule_and_line_stages_keep_columns_with_clashing_names(spark):
    good = " ".join(f"word{k}" for k in range(40))
    rows = [(1, f"{good}\na line that both hold", "http://a", 1), (2, f"other {good}\nA line that both hold ", "http://b", 1), (3, "too short", "http://a", 1)]
    docs = spark.createDataFrame([(*row, *CLASHES) for row in rows], ["doc_id", "text", "source", "n_chars", *CLASHES])
    kept = corpus_pipeline.keep_by_rules(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2]
    lines = corpus_pipeline.keep_first_lines(spark, kept, "")
    found = {r["doc_id"]: r for r in lines.collect()}
    assert lines.columns == docs.columns and all([r[c] for c in CLASHES] == CLASHES for r in found.values())
    assert found[2]["text"] == f"other {good}" and found[2]["n_chars"] == len(f"other {good}")


def test_quality_stage_and_packing(spark, tmp_path):
    good = [(k, " ".join(f"plain{j % 7} sentence{(j * k) % 11}" for j in range(30)), k % 3) for k in range(60)]
    bad = [(100 + k, " ".join(f"$$$ zzz{(j * k) % 13}" for j in range(30)), 1) for k in range(60)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, measures long")
    spark.createDataFrame([(r[0], int(r[0] < 100)) for r in good + bad], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {r[0] for r in good}
    packed = corpus_pipeline.pack(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in packed) == sorted(r[0] for r in good + bad)
    assert all(r["offset"] + r["n_tokens"] <= r["sequence_length"] for r in packed)


def test_python_gets_whole_texts_in_small_batches(spark, monkeypatch):
    measure, most = host_rules._measure, corpus_pipeline.BATCH_ROWS

    def measure_few(texts: pd.Series) -> pd.DataFrame:
        assert len(texts) <= most
        return measure(texts)

    monkeypatch.setattr(host_rules, "_measure", measure_few)
    before = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    text = " ".join(f"word{k}" for k in range(40))
    docs = spark.range(3 * most, numPartitions=1).selectExpr("id as doc_id", f"'{text}' as text", "'http://a' as source")
    assert corpus_pipeline.keep_by_rules(spark, docs, "").count() == 3 * most
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == before
