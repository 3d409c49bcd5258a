"""Rearrangement of documents so that a model learns to fill in a missing middle.

A text is cut twice between tokens, and its middle is moved to the end: prefix, suffix,
middle (``psm``) or suffix, prefix, middle (``spm``), each behind a mark. A token is a run
of ASCII letters or any other single character.

The offsets of all tokens in a batch of texts are held as a rank index. Straight segments
map the rank of a token to its offset within a fixed error, and one byte for every token
holds what the segment is off by. A cut's offset is predicted from its segment and then
corrected, which makes it exact.

Which texts are rearranged, how, and where they are cut follows from a hash of the seed and
the document's id: a run that is repeated gives the same result, and repeated rows are
treated alike. A null id counts as empty text. Null and empty texts, and texts that hold
one of the marks, stay as they are (``plain``). Every text can be restored from its
rearranged form. Columns of the input are kept, unless they have the name of a new one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.words import blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Most characters that a segment may be off by; with rounding, the rest still fits a signed byte.
MOST_OFF = 120
_WINDOW = 1024


class RankIndex:
    """Ascending offsets by rank, as straight segments and a byte for each offset."""

    def __init__(self, offsets: np.ndarray):
        firsts, slopes, start, window = [], [], 0, _WINDOW
        while start < len(offsets):
            # All slopes that keep the points so far within the error; none is left where the segment ends.
            steps = np.arange(1, min(window, len(offsets) - start))
            rises = offsets[start + 1 : start + window] - offsets[start]
            low = np.maximum.accumulate((rises - MOST_OFF) / steps)
            high = np.minimum.accumulate((rises + MOST_OFF) / steps)
            fitting = int(np.searchsorted(low > high, True))
            if fitting == len(steps) and start + window < len(offsets):
                window *= 2
                continue
            firsts.append(start)
            slopes.append((low[fitting - 1] + high[fitting - 1]) / 2 if fitting else 0.0)
            start, window = start + fitting + 1, _WINDOW
        self.firsts, self.slopes = np.array(firsts, np.int64), np.array(slopes)
        self.origins = offsets[self.firsts]
        self.residuals = (offsets - self._predicted(np.arange(len(offsets)))).astype(np.int8)

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, ranks, "right") - 1
        return self.origins[segment] + np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        return self._predicted(ranks) + self.residuals[ranks]


def token_index(texts: list[str]) -> tuple[RankIndex, np.ndarray, np.ndarray]:
    """An index of where tokens begin in the texts laid end to end; each text's first
    character and its first token's rank, with the end of all as a last entry."""
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = ((letters | 32) >= ord("a")) & ((letters | 32) <= ord("z"))
    begins = np.cumsum([0, *map(len, texts)])
    edges = np.ones(len(letters) + 1, bool)
    edges[1:-1] = ~(is_letter[1:] & is_letter[:-1])
    edges[begins] = True
    offsets = np.flatnonzero(edges)
    return RankIndex(offsets), begins, np.searchsorted(offsets, begins)


def _rearranged(texts: list[str], draws: list[np.ndarray], moved_percent: int, suffix_first_percent: int) -> Iterator[tuple]:
    """Tokens, form, characters of prefix and middle, and the new text."""
    index, begins, ranks = token_index(texts)
    tokens = np.diff(ranks)
    cuts = np.sort([draw % (tokens + 1) for draw in draws[:2]], axis=0)
    ends = index.offsets(ranks[:-1] + cuts) - begins[:-1]
    moved, suffix_first = draws[2] % 100 < moved_percent, draws[3] % 100 < suffix_first_percent
    for k, text in enumerate(texts):
        if not text or not moved[k] or PREFIX in text or SUFFIX in text or MIDDLE in text:
            yield int(tokens[k]), "plain", None, None, text
            continue
        first, second = int(ends[0][k]), int(ends[1][k])
        prefix, suffix = PREFIX + text[:first], SUFFIX + text[second:]
        order = suffix + prefix if suffix_first[k] else prefix + suffix
        yield int(tokens[k]), "spm" if suffix_first[k] else "psm", first, second - first, order + MIDDLE + text[first:second]


def rearrange(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20
) -> DataFrame:
    """``docs`` with ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``moved_percent`` of the texts are rearranged, and ``suffix_first_percent`` of those have
    their suffix first.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def parts(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, draws in batches:
            rows, start = [], 0
            for block in blocks(texts):
                drawn = draws.iloc[start : start + len(block)]
                rows.extend(_rearranged(block, [drawn[c].to_numpy(np.int64) for c in drawn], moved_percent, suffix_first_percent))
                start += len(block)
            frame = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draws = F.struct(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)])
    found = parts(F.coalesce(F.col(text), F.lit("")), draws)
    made = ("n", "form", "prefix_chars", "middle_chars", "output")
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in made], found.alias("_parts"))
    return kept.select("*", "_parts.*").drop("_parts")


def restored(output: Column | str, form: Column | str) -> Column:
    """The text from which ``rearrange`` made ``output``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    inner = F.when(form == "psm", F.lit(SUFFIX)).otherwise(PREFIX)
    second, last = F.position(inner, output), F.position(F.lit(MIDDLE), output)
    size = len(PREFIX)
    first_part = F.substring(output, F.lit(size + 1), second - size - 1)
    second_part = F.substring(output, second + size, last - second - size)
    middle = F.substring(output, last + size, F.char_length(output))
    whole = F.when(form == "psm", F.concat(first_part, middle, second_part)).otherwise(F.concat(second_part, middle, first_part))
    return F.when(form == "plain", output).otherwise(whole)
