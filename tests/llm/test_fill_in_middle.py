import hashlib
import re

import numpy as np
import pytest

from lakeload.llm.fill_in_middle import RankIndex, rearrange, restored

TEXTS = ["", None, "x", "two words", "Ünïcode 🙂 text\nwith lines. " * 40, "a" * 5000 + " " + "b c " * 3000, "holds <S> itself", "<", "<P", ">>", "123 45"]


def expected(doc_id, text, seed=1):
    """The same rules applied to one text, token by token."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(tokens)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    form = "spm" if h[3] % 100 < 20 else "psm"
    first = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return n, form, len(prefix), len(middle), f"{first}<M>{middle}"


def test_equals_token_by_token_rearrangement_and_restores(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "kept") for k in range(300)] + [(None, "no id here", "kept"), ((1 << 62) + 1, "a b c d", "kept")] + [(4, TEXTS[4], "kept")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = rearrange(docs).withColumn("restored", restored("output", "form")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(r["doc_id"], r["text"])
        assert r["restored"] == (r["text"] or "")
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert rearrange(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("steps", [[1] * 5000, [1, 100_000] * 300, [1] * 3000 + [9] * 3000 + [70_000], [5], []])
def test_index_gives_every_offset_exactly(steps):
    offsets = np.cumsum([0, *steps])
    index = RankIndex(offsets)
    assert (index.offsets(np.arange(len(offsets))) == offsets).all()


def test_even_offsets_need_few_segments():
    rng = np.random.default_rng(3)
    offsets = np.cumsum(rng.integers(1, 9, 100_000))
    assert len(RankIndex(offsets).firsts) < 500
