import random

import pytest

from lakeload.llm.line_dedup import drop_repeated_lines

SPACE = " \t\n\v\f\r"


def ascii_lower(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line)


def expected(rows):
    order = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            key = ascii_lower(line.strip(SPACE))
            place = float("inf") if doc_id is None else doc_id
            order[key] = min(order.get(key, place), place)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        place = float("inf") if doc_id is None else doc_id
        kept = [x for x in lines if len(k := ascii_lower(x.strip(SPACE))) < 10 or order[k] == place]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def actual(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text").collect()
    return sorted(map(tuple, found), key=str)


def test_random_documents_match_a_plain_loop(spark):
    rng = random.Random(3)
    pool = ["a line of text", " A Line of TEXT\t", "Één langere regel", "één langere regel", "short", "", "0123456789", "012345678"]
    pool += [f"line number {k}" for k in range(30)]
    rows = [(k, "\n".join(rng.choices(pool, k=rng.randrange(0, 150)))) for k in rng.sample(range(1000), 80)]
    assert actual(spark, rows) == expected(rows)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None), (2, ""), (3, "\n")],
        [(5, "the same line\nthe same line"), (4, "the same line\nthe same line"), (None, "the same line")],
        [(None, "only without an id"), (None, "only without an id")],
        [(7, "a repeated row"), (7, "a repeated row"), (8, "a repeated row\nmore")],
        [(7, "one id, two texts"), (7, "first\none id, two texts"), (8, "x\none id, two texts")],
    ],
)
def test_odd_rows(spark, rows):
    assert actual(spark, rows) == expected(rows)


def test_very_long_document_and_extra_columns(spark):
    text = "\n".join(f"this is line {k}" for k in range(200_000))
    docs = spark.createDataFrame([(1, text[: len(text) // 2], "x"), (2, text, "y")], "doc_id long, text string, line string")
    rows = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert rows[1].n_dropped == 0 and rows[1].line == "x"
    assert rows[2].text.count("\n") + 1 == rows[2].n_lines - rows[2].n_dropped
    assert rows[2].text.endswith("this is line 199999")


def test_columns_named_like_internal_ones_stay(spark):
    names = ["keep", "word", "bits", "lines", "first", "stripe"]
    docs = spark.createDataFrame([(1, "a shared line", *names), (2, "a shared line\nnew", *names)], ["doc_id", "text", *names])
    rows = drop_repeated_lines(docs).collect()
    assert sorted(r["text"] for r in rows) == ["a shared line", "new"]
    assert all([r[name] for name in names] == names for r in rows)
