"""Fingerprints of documents from closed syncmers, and their likeness.

A k-mer is a run of k characters. It is a closed syncmer when the least of its inner
s-mers, by hash, is its first or its last. That depends on the k-mer alone, not on what
surrounds it, so an unchanged passage always gives the same anchors. A fingerprint keeps
those whose hash lies below a fixed share of all hashes, and the least of every run of
``WINDOW`` anchors, each with its position. So it grows with the text, and any passage of
180 characters has an anchor that depends on nothing outside it. Of a short text, which
would have few, the ``ANCHORS`` smallest are kept as well. An anchor that occurs again in
a text counts once.

The likeness of two fingerprints is the share of anchors that match in the same order.
Anchors that only the shorter text keeps for being short do not count against it. Equal
texts have equal fingerprints. A text of fewer than k characters is one anchor; a null or
empty text has none and an empty fingerprint, which is like another empty one only.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeload.llm.words import blocks

K, S = 12, 5
#: Anchors kept of any text that has so many.
ANCHORS = 64
#: Hashes below this, of 32 bits, are always kept.
ALWAYS = (1 << 32) // 32
#: Consecutive anchors of which the least is kept.
WINDOW = 24
_BASE = 0xD1342543DE82EF97
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(length, base, np.uint64)
        powers[0] = 1
        found.append(np.multiply.accumulate(powers))
    return found[0], found[1]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def _run_hashes(codes: np.ndarray, *lengths: int) -> Iterator[np.ndarray]:
    """For each length, a hash of the run of so many characters at every position."""
    powers, inverse = _powers(max(1 << 21, 1 << len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_mixed(codes.astype(np.uint64) + np.uint64(1)) * powers[: len(codes)], out=sums[1:])
    for length in lengths:
        count = max(len(codes) - length + 1, 0)
        yield _mixed((sums[length : length + count] - sums[:count]) * inverse[:count])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def anchors(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and positions of the closed syncmers of each text."""
    for block in blocks(texts):
        lengths = np.array([len(text or "") for text in block])
        ends = np.cumsum(lengths)
        codes = np.frombuffer("".join(text or "" for text in block).encode("utf-32-le", "surrogatepass"), "<u4")
        inner, outer = _run_hashes(codes, S, K)
        span = K - S
        least = _least(inner, span + 1)
        places = np.flatnonzero((inner[: len(least)] == least) | (inner[span : span + len(least)] == least))
        owner = np.searchsorted(ends, places, "right")
        inside = places + K <= ends[np.minimum(owner, len(ends) - 1)]
        places = places[inside]
        begin = np.searchsorted(places, ends - lengths)
        stop = np.searchsorted(places, ends)
        for k, length in enumerate(lengths):
            start = ends[k] - length
            if 0 < length < K:
                (whole,) = _run_hashes(codes[start : ends[k]], int(length))
                yield whole, np.zeros(1, np.int64)
            else:
                own = places[begin[k] : stop[k]]
                yield outer[own], own - start


def _least_of_a_window(hashes: np.ndarray) -> np.ndarray:
    """Whether each value is the least of some ``WINDOW`` consecutive ones."""
    width = min(WINDOW, len(hashes))
    edge = np.zeros(width - 1, hashes.dtype)
    least = np.concatenate([edge, _least(hashes, width), edge])
    return hashes == ~_least(~least, width)


def sketch(hashes: np.ndarray, positions: np.ndarray) -> str:
    """The kept anchors in the order of their hashes, as text: hash and position, with
    eight hexadecimal digits each.

    Of equal anchors the first counts.
    """
    if not len(hashes):
        return ""
    hashes = (hashes >> _HALF).astype(np.uint32)
    found, first, group = np.unique(hashes, return_index=True, return_inverse=True)
    kept = found < ALWAYS
    kept[:ANCHORS] = True
    kept[group[_least_of_a_window(hashes)]] = True
    return np.column_stack([found[kept], positions[first[kept]]]).astype(">u4").tobytes().hex()


def _parsed(fingerprint: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes, positions, and the hash up to which every anchor of the text is kept."""
    hashes, positions = np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.int64).reshape(-1, 2).T
    return hashes, positions, max(int(hashes[ANCHORS - 1]), ALWAYS - 1) if len(hashes) >= ANCHORS else 1 << 32


def likeness_of(a: str, b: str) -> float:
    """Share of anchors that two fingerprints have in common, in the same order."""
    if a == b:
        return 1.0
    (left, left_places, left_whole), (right, right_places, right_whole) = _parsed(a), _parsed(b)
    shared, in_left, in_right = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    # Up to ``known`` both keep every anchor; from there to ``whole`` only this one does.
    known = min(left_whole, right_whole)
    counts = [
        np.count_nonzero((own <= known) | (own > whole)) + np.count_nonzero((shared > known) & (shared <= whole))
        for own, whole in ((left, left_whole), (right, right_whole))
    ]
    chain: list[int] = []
    for place in right_places[in_right[np.argsort(left_places[in_left])]].tolist():
        at = bisect_left(chain, place)
        chain[at : at + 1] = [place]
    return len(chain) / max(*counts, 1)


def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([sketch(*found) for found in anchors(texts)], dtype=object)


def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness_of(x or "", y or "") for x, y in zip(a, b)], dtype=float)


def fingerprint(text: Column) -> Column:
    return F.pandas_udf(_fingerprints, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    return F.pandas_udf(_likeness, "double")(a, b)
