import random

import numpy as np

from lakeload.llm import similarity_join
from lakeload.llm.similarity_join import set_sketch, similar_groups
from lakeload.llm.tables import BATCH_ROWS, BATCH_SETTING


def shingles(text):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))}


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and 100 * shared >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    out = []
    for k, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[k] and rows[j][0] is not None]
        out.append((doc_id, len(sets[k]), min(ids, default=None)))
    return sorted(out, key=str)


def check(spark, rows):
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_near_copies_and_shared_passages_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    passage = rng.choices(words, k=40)
    rows = []
    for _ in range(25):
        base = rng.choices(words, k=rng.randrange(6, 120)) + (passage if rng.random() < 0.5 else [])
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    check(spark, rows)


def test_odd_rows(spark):
    check(spark, [])
    check(spark, [(1, None), (2, ""), (3, " \n"), (4, "two words"), (3000, "Two\tWORDS"), (6, "two word"), (7, "two words"), (None, "alone here"), (7, "two words")])


def test_a_large_group_of_near_copies_among_small_ones(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(5000)]
    base = rng.choices(words, k=120)
    rows = []
    for _ in range(500):
        copy = list(base)
        for _ in range(rng.randrange(0, 5)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append((len(rows), " ".join(copy)))
    for _ in range(150):
        other = rng.choices(words, k=60)
        rows += [(len(rows), " ".join(other)), (len(rows) + 1, " ".join(other[:-2]))]
    check(spark, rows)


def test_copies_about_as_similar_as_asked_are_not_all_compared(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(100000)]
    base = rng.choices(words, k=120)
    rows = []
    for _ in range(600):
        copy = list(base)
        for _ in range(rng.choice((1, 2, 2, 3, 4, 5))):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append((len(rows), " ".join(copy)))
    verified, compared = similarity_join._verified, []

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(similarity_join, "_verified", counted)
    check(spark, rows)
    assert sum(compared) < 10 * len(rows)


def test_differences_from_a_center_leave_no_link_out(spark, monkeypatch):
    # After one leader, every n-gram with a large component is compared by its center.
    monkeypatch.setattr(similarity_join, "FEW", -1)
    monkeypatch.setattr(similarity_join, "ROUNDS", 1)
    rng = random.Random(6)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randrange(8, 90))
        for _ in range(15):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                place = rng.randrange(len(copy))
                copy[place : place + rng.randrange(0, 3)] = rng.choices(words[:20], k=rng.randrange(1, 3))
            base = copy if rng.random() < 0.3 else base
            rows.append((len(rows), " ".join(copy)))
    check(spark, rows)


def test_sketches_differ_in_nearly_as_many_bits_as_sets_in_ngrams():
    rng = np.random.default_rng(3)
    for size in (0, 10, 150, 5000):
        shared, a, b = (rng.integers(0, 1 << 64, n, np.uint64) for n in (size, 25, 25))
        one, other = (set_sketch(np.concatenate([shared, own])).view(np.uint64) for own in (a, b))
        assert 40 <= np.bitwise_count(one ^ other).sum() <= 50


def test_python_gets_whole_texts_in_small_batches(spark, monkeypatch):
    gram_sets, most = similarity_join.gram_sets, BATCH_ROWS

    def few_sets(texts, n):
        assert len(texts) <= most
        return gram_sets(texts, n)

    monkeypatch.setattr(similarity_join, "gram_sets", few_sets)
    before = spark.conf.get(BATCH_SETTING)
    docs = spark.range(3 * most, numPartitions=1).selectExpr("id as doc_id", "concat('text number ', id) as text")
    assert similar_groups(docs).count() == 3 * most
    assert spark.conf.get(BATCH_SETTING) == before
