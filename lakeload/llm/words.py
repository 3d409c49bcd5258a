"""Words and word n-grams of a text as 64-bit hashes.

Words are runs of anything but ASCII white space. Hashes do not depend on the
process, so every executor gives a word the same one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pandas.util import hash_array

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
_BASE = 0xD1342543DE82EF97
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
_WHITE = bytes(byte in b" \t\n\v\f\r" for byte in range(256))
#: Bytes hashed in one go; a longer text is cut between words.
_SEGMENT = 1 << 20


def utf8(text: str | None) -> bytes:
    """The text's UTF-8 bytes; null counts as empty."""
    return text.encode("utf-8", "surrogatepass") if text else b""


def hash_tokens(tokens: list) -> np.ndarray:
    """A 64-bit hash for every token (text or bytes), in order."""
    if not tokens:
        return np.empty(0, np.uint64)
    values = np.empty(len(tokens), object)
    values[:] = tokens
    return hash_array(values, categorize=False)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    found = []
    for base in (_BASE, _INVERSE):
        powers = np.full(length, base, np.uint64)
        powers[0] = 1
        found.append(np.multiply.accumulate(powers))
    return found[0], found[1]


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of a UTF-8 text, in order.

    A word's hash is a polynomial in its letters' random values, taken from one
    running sum over the text.
    """
    letters = np.frombuffer(data, np.uint8)
    white = np.ones(len(data) + 2, bool)
    white[1:-1] = np.frombuffer(data.translate(_WHITE), bool)
    edges = np.flatnonzero(white[1:] != white[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        offset = starts[first]
        last = max(int(np.searchsorted(ends, offset + _SEGMENT, "right")), first + 1)
        length = ends[last - 1] - offset
        powers, inverse = _powers(max(_SEGMENT, int(length)))
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(_LETTERS.take(letters[offset : offset + length]) * powers[:length], out=sums[1:])
        begin = starts[first:last] - offset
        hashes[first:last] = (sums[ends[first:last] - offset] - sums[begin]) * inverse[begin]
        first = last
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MULTIPLIER
    return hashes ^ (hashes >> _SHIFT), starts


def word_hashes(texts: Sequence[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of several texts, and where each text's words begin.

    The second array has one entry more than there are texts: words of text k lie from
    its entry k to k + 1. With ``lower``, A-Z count as a-z.
    """
    encoded = [utf8(text) for text in texts]
    joined = b"\n".join(encoded)
    hashes, starts = _hash_words(joined.lower() if lower else joined)
    begin = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return hashes, np.searchsorted(starts, begin)


def blocks(texts: Iterable[str | None], chars: int = 1 << 20) -> Iterator[list[str | None]]:
    """The texts in lists of about ``chars`` characters, or of one longer text."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of n consecutive hashes; none when there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    grams = np.zeros(count, np.uint64)
    for k in range(n):
        grams = grams * _MULTIPLIER + hashes[k : k + count]
        grams ^= grams >> _SHIFT
    return grams


def slices(frames: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The frames in parts of at most ``rows`` rows, which bounds what a worker holds."""
    for frame in frames:
        for start in range(0, len(frame), rows):
            yield frame.iloc[start : start + rows]
