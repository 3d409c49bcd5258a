import random

import numpy as np
import pytest

from lakeload.llm.fm_index import FMIndex
from lakeload.llm.substring_dedup import drop_repeated_passages


def kept_words(docs, length):
    """Removes covered words by looking every window up among all earlier ones."""
    seen, found = set(), {}
    for doc_id, text in sorted(docs.items()):
        words = [w.decode() for w in (text or "").encode().split()]
        gone = set()
        for start in range(len(words) - length + 1):
            window = tuple(words[start : start + length])
            if window in seen:
                gone.update(range(start, start + length))
            seen.add(window)
        found[doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return found


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(11)
    words = [f"w{k}" for k in range(60)]

    def sentence(n):
        return [rng.choice(words) for _ in range(n)]

    shared = [sentence(n) for n in (19, 20, 21, 35, 60, 200)]
    found = {0: None, 1: "", 2: "few words", 3: "a " * 100, 4: " ".join(shared[4] * 3)}
    for k in range(5, 300):
        text = sentence(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            part = rng.choice(shared)
            cut = rng.randint(0, 5)
            text += part[cut:] + sentence(rng.randint(0, 30))
        found[k] = rng.choice([" ", "\n", "\t "]).join(text)
    for k in range(300, 330):
        found[k] = found[k - 200]
    return found


@pytest.mark.parametrize("crowded", [1000, 3])
def test_equals_looking_up_every_window(spark, docs, crowded):
    rows = [(k, text, 7) for k, text in docs.items()]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string, copy int").repartition(6)
    found = drop_repeated_passages(frame, crowded=crowded).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found} == kept_words(docs, 20)
    assert {r["copy"] for r in found} == {7}


def test_repeated_rows_null_ids_and_empty_table(spark):
    passage = " ".join(f"word{k}" for k in range(30))
    frame = spark.createDataFrame([(5, passage), (5, passage), (None, passage), (7, "other " + passage)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 99, r["n_removed"]) for r in drop_repeated_passages(frame).collect())
    assert found == [(5, 0), (5, 0), (7, 30), (99, 30)]
    assert drop_repeated_passages(frame.limit(0)).collect() == []


def test_index_counts_like_a_scan():
    rng = np.random.default_rng(2)
    text = np.append(rng.integers(1, 5, 400), 0)
    index = FMIndex(text, 8)
    ends = np.arange(7, 400)
    lengths, _ = index.matches(text, ends, 8)
    joined = "".join(map(str, text))
    for end, length in zip(ends, lengths):
        longest = max(n for n in range(9) if n == 0 or sum(joined.startswith(joined[end - n + 1 : end + 1], k) for k in range(401)) > 1)
        assert length == longest
