"""Operators on tables: odd rows, and learned or counted results on rows built here."""

import random
import time

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeload.llm import bpe, host_rules, jobs, packing, url_templates
from lakeload.llm.quality_classifier import fit_quality_model
from lakeload.llm.tables import summed_table


def test_quality_of_unseen_documents(spark):
    # Made-up sentences, and symbol noise as the bad kind.
    rng = random.Random(6)
    words = [a + b for a in "bdklmnprst" for b in ("an", "el", "is", "or", "um")]
    rows = []
    for k in range(400):
        own = rng.choices(words, k=60)
        rows.append((k, " ".join(own) if k % 3 else "### ".join(own), int(k % 3 > 0)))
    docs = spark.createDataFrame(rows + [(1000, None, None), (1001, "", None)], "doc_id long, text string, label int")
    model = fit_quality_model(docs, docs.filter("doc_id < 300").select("doc_id", "label"))
    scored = docs.withColumn("score", model.score(F.col("text"))).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if 300 <= r.doc_id < 1000]
    assert sum((r.score >= 0.5) == (r.label == 1) for r in held) >= 0.95 * len(held)
    unlabelled = fit_quality_model(docs, docs.filter("false").select("doc_id", "label"))
    assert {r.s for r in docs.select(unlabelled.score(F.col("text")).alias("s")).collect()} == {0.5}


def test_a_host_is_rejected_for_its_rate_not_for_few_documents(spark):
    good = " ".join(f"w{k}" for k in range(40))
    rows = [("bad", "few words")] * 60 + [("bad", good)] * 2 + [("small", "few words"), ("small", good), (None, good), (None, None)]
    rows += [(f"h{k % 8}", good) for k in range(400)]
    docs = spark.createDataFrame(rows, "source string, text string").withColumn("measures", host_rules.measures(F.col("text")))
    judged = host_rules.judge(docs, host_rules.host_rates(docs)).filter(~F.col("base_failed"))
    assert {(r.source, r.kept) for r in judged.collect()} == {("bad", False), ("small", True), (None, True)} | {(f"h{k}", True) for k in range(8)}


def test_packing_of_odd_lengths(spark):
    rows = spark.createDataFrame([(1, 0), (2, None), (None, 5), (3, 20_000), (3, 20_000)], "doc_id long, n_tokens int")
    found = packing.pack_documents(rows).collect()
    assert sum(r.n_tokens for r in found) == 40_005
    assert {r.doc_id for r in found if r.sequence is None} == {1, 2}


def test_documents_are_packed_by_their_tokens(spark):
    texts = ["Unbelievably long-winded words", "人工智能正在改变世界", "x1y2" * 50, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(bpe.vocabulary_file(jobs.VOCABULARY))
    expected = {k: len(tokenizer.encode(text or "", add_special_tokens=False).ids) for k, text in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in jobs.with_token_counts(docs).collect()} == expected


def test_rules_win_over_templates(spark):
    rules = {"com/de/": "block", "com/": "allow"}
    urls = [f"http://a.com/de/{k}" for k in range(30)] + ["http://A.COM/fr/1?x", "http://net/x", "no address", None, "http://xcom/de/1", "http://com"]
    found = url_templates.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules)
    rows = {r.url: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert rows["http://a.com/de/7"] == ("a.com", "/de/7", "com/de/", "block")
    assert rows["http://A.COM/fr/1?x"] == ("a.com", "/fr/1", "com/", "allow")
    assert rows["http://com"] == ("com", "", None, "allow")
    assert rows[None] == rows["no address"] == ("", "", None, "allow")
    assert rows["http://xcom/de/1"][2:] == (None, "allow")


def test_a_template_is_rejected_for_what_people_judged(spark):
    judged = [(f"http://a.com/{part}/{k}", allowed) for part, allowed in (("cart", 0), ("item", 1)) for k in range(30)]
    others = [(f"http://a.com/{part}/{k}", None) for part in ("cart", "item") for k in range(100, 110)]
    odd = [("http://a.com/item/200", 0), ("http://a.com/cart/200", 1), ("http://a.com/cart/keep/1", 0), (None, 0)]
    urls = spark.createDataFrame(judged + others + odd, "url string, allowed int")
    found = {r.url: r.verdict for r in url_templates.judge_urls(urls, {"a.com/cart/keep/": "allow"}, allowed="allowed").collect()}
    for url, allowed in judged + others:
        assert found[url] == ("block" if "/cart/" in url else "allow")
    assert [found[url] for url, _ in odd] == ["block", "allow", "allow", "block"]


def test_urls_are_not_blocked_for_what_their_siblings_are(spark):
    urls = [f"http://a.com/{part}/{k}" for part in ("de", "en") for k in range(5)]
    urls += [f"http://b.com/de/{k}" for k in range(50)] + ["http://b.com/fr/1", "http://b.com/en/1", "http://b.com/about", "http://b.com"]
    found = url_templates.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), {"com/de/": "block", "com/fr/": "allow"})
    assert {r.url for r in found.filter("verdict = 'block'").collect()} == {u for u in urls if "/de/" in u}


def test_a_template_is_blocked_by_its_own_labels(spark):
    urls = [f"http://a.com/shop/{k}" for k in range(100, 300)]
    found = url_templates.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), {"com/shop/1": "block"})
    assert found.filter("verdict = 'block'").count() == len(urls)


def test_a_summed_table_leaves_no_shuffle_files(spark):
    def shuffle_files():
        manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in manager.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffle_files()
    table = summed_table(spark.range(100, numPartitions=4), lambda frames: np.full(64, sum(map(len, frames))), 64, most=255)
    assert table.tolist() == [100] * 64
    for _ in range(50):
        if shuffle_files() <= before:
            break
        time.sleep(0.1)
    assert shuffle_files() <= before
