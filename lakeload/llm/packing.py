"""Packing of documents into training sequences of several permitted lengths.

Documents are packed whole, longest first, each into the open sequence with the least
room that still holds it. When none does, a new sequence opens with the length that
costs least per token, given what shorter documents are left to fill it. In the end
each sequence shrinks to the shortest permitted length that holds its contents.

A sequence's cost is its length plus a part that grows with the square, as attention
does. A document longer than the longest sequence is cut into pieces of that length
and a rest. Every task packs the rows that it holds, in blocks, so nothing is shuffled
and memory is bounded; each block may leave a few sequences part empty.

A document without tokens takes no room: it has a row without a sequence. Null lengths
count as none. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Length at which attention costs as much as everything else.
ATTENTION = 16_384
#: Documents packed together.
BLOCK = 200_000


def cost(length: int) -> float:
    return length * (1 + length / ATTENTION)


def opening_length(piece: int, waiting: Sequence[int], sums: np.ndarray, lengths: Sequence[int]) -> int:
    """The length with the least cost per token for a sequence that opens with ``piece``.

    ``waiting`` holds the lengths of the pieces still to come, ascending, and ``sums``
    their running totals: what fits into the rest can at most fill it.
    """

    def per_token(length: int) -> float:
        room = length - piece
        return cost(length) / (piece + min(room, int(sums[bisect_right(waiting, room)])))

    return min((x for x in lengths if x >= piece), key=per_token)


def pack(pieces: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sequence number and offset of every piece, and the length of every sequence."""
    order = np.argsort(-np.asarray(pieces, np.int64), kind="stable")
    ascending = [pieces[k] for k in order[::-1]]
    sums = np.concatenate([[0], np.cumsum(ascending, dtype=np.int64)])
    sequence, offset = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
    filled: list[int] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while a sequence with room r is open
    size_of: list[int] = []
    for k in order:
        piece = pieces[k]
        ascending.pop()
        fitting = rooms >> piece
        if fitting:
            room = piece + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            chosen, room = len(filled), opening_length(piece, ascending, sums, lengths)
            filled.append(0)
            size_of.append(room)
        sequence[k], offset[k] = chosen, filled[chosen]
        filled[chosen] += piece
        if room > piece:
            by_room[room - piece].append(chosen)
            rooms |= 1 << (room - piece)
    return sequence, offset, [min(x for x in lengths if x >= used) for used in filled]


def _pieces(documents: Iterable[tuple[object, int]], longest: int) -> Iterator[tuple[object, int, int]]:
    """Document, start and length of every piece."""
    for doc_id, tokens in documents:
        for start in range(0, max(tokens, 1), longest):
            yield doc_id, start, min(longest, tokens - start)


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", n_tokens: str = "n_tokens", lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` and ``n_tokens`` of the piece, the name and
    length of its ``sequence``, and its ``offset`` there."""
    lengths = sorted(lengths)

    def packed(block: list[tuple[object, int, int]], name: str) -> pd.DataFrame:
        frame = pd.DataFrame(block, columns=["doc_id", "start", "n_tokens"])
        filled = frame["n_tokens"].to_numpy() > 0
        sequence, offset, sizes = pack(frame["n_tokens"][filled].tolist(), lengths)
        frame[["sequence", "sequence_length", "offset"]] = None
        frame.loc[filled, "sequence"] = [f"{name}-{k}" for k in sequence]
        frame.loc[filled, "sequence_length"] = [sizes[k] for k in sequence]
        frame.loc[filled, "offset"] = offset
        return frame

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, block = TaskContext.get().partitionId(), 0, []
        for frame in frames:
            for piece in _pieces(zip(frame["doc_id"], frame["n_tokens"].tolist()), lengths[-1]):
                block.append(piece)
                if len(block) >= BLOCK:
                    yield packed(block, f"{task}-{number}")
                    number, block = number + 1, []
        if block:
            yield packed(block, f"{task}-{number}")

    tokens = F.greatest(F.coalesce(F.col(n_tokens).cast("long"), F.lit(0)), F.lit(0))
    schema = f"doc_id {dict(docs.dtypes)[doc_id]}, start long, n_tokens long, sequence string, sequence_length int, offset long"
    return docs.select(F.col(doc_id).alias("doc_id"), tokens.alias("n_tokens")).mapInPandas(run, schema)
