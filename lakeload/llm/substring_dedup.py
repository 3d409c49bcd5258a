"""Removal of passages that an earlier document, or the same one earlier on, already holds.

A window is ``length`` successive words. Where a window's words also begin earlier (in a
document with a smaller id, or in the same one), all its words go. The earliest copy of
every passage stays.

Windows that could be equal are brought together first. Of the short word sequences in a
window, the one with the smallest hash is its anchor, so equal windows have equal anchors.
Successive windows with one anchor make up a passage. Passages with the same words are one,
whose first holder keeps it; that settles whole copies without comparing them. The
different passages around one anchor then meet in a shard. Each shard builds a compressed
full-text index, streams its passages through backward search, and reports the stretches
that match over the whole length and have an earlier copy.

An anchor that very many different passages share, such as a sentence placed in a third of
all documents, would fill one shard. Its passages are cut into single windows, which are
spread by their own words.

Words are runs of anything but ASCII white space, compared by 64-bit hashes. Null texts
have no words. Rows without an id come after all others and count as one document, as do
rows that share an id; those are not held against one another, only each against itself
and against other documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.fm_index import FMIndex
from lakeload.llm.tables import temporary
from lakeload.llm.words import blocks, ngram_hashes, slices, utf8, word_hashes
from lakeload.sources.scratch import materialize

LENGTH, ANCHOR_WORDS = 20, 6
#: Different passages around one anchor that a shard takes; with more, single windows are spread.
CROWDED = 1000
#: Words in one index; it ends with the anchor that reaches them.
INDEX_WORDS = 500_000
_LAST = (1 << 63) - 1
#: Bits that hold a word's position beside the first bits of a hash.
_PLACE = np.uint64(28)


def _anchors(grams: np.ndarray, span: int) -> np.ndarray:
    """Position of the smallest of each ``span`` successive hashes, the leftmost among equals."""
    least = (grams >> _PLACE << _PLACE) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & ((np.uint64(1) << _PLACE) - np.uint64(1))).astype(np.int64)


def _windows(begin: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window that lies within one text, and the text's number."""
    counts = np.maximum(np.diff(begin) - length + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts) + begin[texts], texts


def cut_passages(docs: DataFrame, length: int) -> DataFrame:
    """Passages of all documents: first window, number of windows, anchor, and a hash of the
    words; ``again`` marks those that the same text holds earlier on."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = 0
            for block in blocks(frame["text"]):
                hashes, begin = word_hashes(block)
                starts, texts = _windows(begin, length)
                if len(starts):
                    grams = ngram_hashes(hashes, ANCHOR_WORDS)
                    places = _anchors(grams, length - ANCHOR_WORDS + 1)[starts]
                    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
                    made = {
                        "text": texts[first],
                        "anchor": grams[places[first]].view(np.int64),
                        "words": np.add.reduceat(ngram_hashes(hashes, length)[starts], first).view(np.int64),
                        "start": starts[first] - begin[texts[first]],
                        "n": np.diff(np.append(first, len(starts))),
                    }
                    found = pd.DataFrame(made)
                    found["again"] = found.duplicated(["text", "anchor", "words"])
                    rows = at + found.pop("text").to_numpy()
                    yield found.assign(doc=frame["doc"].to_numpy()[rows], copy=frame["copy"].to_numpy()[rows])
                at += len(block)

    return docs.mapInPandas(cut, "anchor long, words long, start int, n int, again boolean, doc long, copy long")


def passage_words(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The words of wanted passages as hashes, by anchor. Passages of a crowded anchor give
    single windows, each with the hash of its words in ``window``."""
    lists = wanted.groupBy("doc", "copy").agg(F.collect_set(F.struct("start", "n", "anchor", "crowded")).alias("passages"))
    held = docs.join(lists, ["doc", "copy"])

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, 200):
            rows = []
            for doc, copy, text, passages in frame[["doc", "copy", "text", "passages"]].itertuples(index=False):
                hashes = word_hashes([text])[0]
                windows = ngram_hashes(hashes, length).view(np.int64) if any(p["crowded"] for p in passages) else None
                for passage in passages:
                    start, n = passage["start"], passage["n"]
                    if passage["crowded"]:
                        rows.extend((doc, copy, k, passage["anchor"], windows[k], None) for k in range(start, start + n))
                    else:
                        rows.append((doc, copy, start, passage["anchor"], 0, hashes[start : start + n + length - 1].view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc", "copy", "start", "anchor", "window", "words"])

    return held.mapInPandas(read, "doc long, copy long, start int, anchor long, window long, words array<long>")


def repeated_windows(passages: list[tuple], length: int) -> pd.DataFrame:
    """Windows of the passages (document, copy, start, words) that begin earlier in another one."""
    docs, copies, starts, words = zip(*passages)
    sizes = np.array([len(x) for x in words])
    numbers = np.unique(np.concatenate(words), return_inverse=True)[1] + 1
    ends = np.cumsum(sizes + 1) - 1
    text = np.zeros(ends[-1] + 1, np.int64)
    inside = np.ones(len(text), bool)
    inside[ends] = False
    text[inside] = numbers
    windows, rows = _windows(np.concatenate([[0], ends + 1]), length + 1)
    index = FMIndex(text, length)
    lengths, intervals = index.matches(text, windows + length - 1, length)
    whole = lengths == length
    rows, windows = rows[whole], windows[whole]
    begins = np.concatenate([[0], ends[:-1] + 1])
    found = pd.DataFrame({"interval": intervals[whole], "doc": np.array(docs)[rows], "copy": np.array(copies)[rows]})
    found["start"] = np.array(starts)[rows] + windows - begins[rows]
    earlier = found["doc"] > found.groupby("interval")["doc"].transform("min")
    earlier |= found["start"] > found.groupby(["interval", "doc", "copy"])["start"].transform("min")
    return found.loc[earlier, ["doc", "copy", "start"]].assign(n=1)


def search_shards(passages: DataFrame, length: int) -> DataFrame:
    """Repeated windows among the passages of each anchor."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, current = [], 0, None
        for frame in frames:
            for anchor, *passage in frame[["anchor", "doc", "copy", "start", "words"]].itertuples(index=False):
                if size >= INDEX_WORDS and anchor != current:
                    yield repeated_windows(held, length)
                    held, size = [], 0
                current = anchor
                held.append(passage)
                size += len(passage[-1])
        if held:
            yield repeated_windows(held, length)

    return passages.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(search, "doc long, copy long, start int, n int")


def repeated_stretches(docs: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """For each text (``doc``, ``copy``) the ``stretches`` of successive windows that begin
    earlier, as ``start`` and ``n``. Large tables on the way are removed as soon as they are used."""
    found = ["doc", "copy", "start", "n"]
    with temporary(cut_passages(docs, length), "passages") as passages:
        firsts = passages.filter("not again").groupBy("anchor", "words").agg(F.min("doc").alias("first"), F.count("*").alias("holders"))
        parts = firsts.groupBy("anchor").agg(F.count("*").alias("parts"), F.max("holders").alias("most")).filter("parts > 1 or most > 1")
        shared = firsts.join(parts.select("anchor", "parts"), "anchor").filter("parts > 1 or holders > 1").drop("holders")
        # Written on its own, so that its shuffle files are gone before the passages are shuffled.
        shared = materialize(shared, "shared-words")
        placed = passages.filter("not again").join(shared, ["anchor", "words"]).drop("words")
        again = passages.filter("again").drop("words").withColumns({"first": F.lit(None).cast("long"), "parts": F.lit(0).cast("long")})
        shared = materialize(placed.unionByName(again), "shared-passages")
    leading = shared.filter("not again and doc = first and parts > 1").withColumn("crowded", F.col("parts") > crowded)
    with temporary(passage_words(docs, leading, length), "passage-words") as words:
        single = words.filter("words is null").select("doc", "copy", "start", "window")
        own = single.groupBy("window", "doc", "copy").agg(F.min("start").alias("own_first"))
        origins = own.groupBy("window").agg(F.min("doc").alias("first"))
        spread = single.join(own, ["window", "doc", "copy"]).join(origins, "window").filter("doc > first or start > own_first")
        repeated = (
            shared.filter("again or doc > first")
            .select(found)
            .union(search_shards(words.filter("words is not null"), length))
            .union(spread.select("doc", "copy", "start", F.lit(1).alias("n")))
        )
        stretches = repeated.groupBy("doc", "copy").agg(F.collect_list(F.struct("start", "n")).alias("stretches"))
        return materialize(stretches, "repeated-stretches")


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """``docs`` with ``text`` reduced to the kept words, joined by single spaces, and with
    ``n_words`` (before) and ``n_removed``; columns of these names are replaced."""
    identity = {"doc": F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)), "copy": F.xxhash64(text)}
    texts = docs.select(*[value.alias(name) for name, value in identity.items()], F.col(text).alias("text"))
    stretches = repeated_stretches(texts, length, crowded).withColumnsRenamed({"doc": "_doc", "copy": "_copy", "stretches": "_lost"})

    @F.pandas_udf("text string, n_words long, n_removed long")
    def kept(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for values, lost in batches:
            rows = []
            for value, stretches in zip(values, lost):
                words = utf8(value).split()
                gone = np.zeros(len(words) + 1, np.int64)
                if stretches is not None:
                    for stretch in stretches:
                        gone[stretch["start"]] += 1
                        gone[stretch["start"] + stretch["n"] + length - 1] -= 1
                    stay = np.cumsum(gone)[:-1] == 0
                    rest = [word for word, stays in zip(words, stay) if stays]
                else:
                    rest = words
                rows.append((b" ".join(rest).decode("utf-8", "surrogatepass"), len(words), len(words) - len(rest)))
            yield pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    joined = docs.withColumns({f"_{name}": value for name, value in identity.items()}).join(stretches, ["_doc", "_copy"], "left")
    made = joined.withColumn("_kept", kept(F.col(text), F.col("_lost")))
    new = {text: "_kept.text", "n_words": "_kept.n_words", "n_removed": "_kept.n_removed"}
    return made.withColumns({name: F.col(value) for name, value in new.items()}).drop("_doc", "_copy", "_lost", "_kept")
