"""Byte-pair encoding of texts, and decoding.

The encoder does not replay merges. An Aho-Corasick automaton finds the longest token
at every position of a word; the encoder takes it when it may follow the token before,
and otherwise a shorter one, stepping back when none fits. Two tokens may stand side
by side exactly when no merge would have joined their touching parts first, which the
history of merges tells. There is only one sequence of tokens whose neighbours all fit,
the one that the merges give, and every position is visited a bounded number of times.

The vocabulary is a ``tokenizers`` file with byte-level tokens and word ends. Texts are
normalised as it says: composed characters, lower case, white space only separating.
A null text has no tokens. Special tokens written in a text count as such.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.words import blocks, slices, utf8, word_hashes

WORD_END = "</w>"
#: Stands for the word end while matching; the byte alphabet doesn't use it.
_END = "\n"
#: Words kept with their tokens by each worker, and words of which only the number of tokens is kept.
CACHED_WORDS, COUNTED_WORDS = 250_000, 2_000_000
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself where it is one, else
    the next unused character from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(byte) if byte in printable else chr(next(spare)) for byte in range(256)]


class Vocabulary:
    """Tokens and merges; what encoding needs besides is built once in every worker."""

    def __init__(self, tokens: list[str], merges: list[tuple[int, int, int]], special: dict[str, int]):
        self.tokens, self.merges, self.special = tokens, merges, special

    def __reduce__(self):
        return Vocabulary, (self.tokens, self.merges, self.special)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a vocabulary file; merged tokens must be numbered in the order of merges."""
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        ids = found["model"]["vocab"]
        special = {token["content"]: token["id"] for token in found["added_tokens"]}
        tokens = [""] * (max(*ids.values(), *special.values()) + 1)
        for token, number in (ids | special).items():
            tokens[number] = token
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in found["model"]["merges"]]
        return cls(tokens, merges, special)

    @cached_property
    def _joined(self) -> dict[tuple[int, int], int]:
        return {(a, b): whole for a, b, whole in self.merges}

    @cached_property
    def _parts(self) -> dict[int, tuple[int, int]]:
        return {whole: (a, b) for a, b, whole in self.merges}

    def _apart(self, left: int, right: int, limit: int) -> bool:
        """True unless a merge before ``limit`` joins parts of the two tokens.

        Walks back through time: whichever token was formed last is undone, and the parts
        that then touched must not have had an earlier merge.
        """
        while True:
            if self._joined.get((left, right), limit) < limit:
                return False
            if left > right and left in self._parts:
                left, limit = self._parts[left][1], left
            elif right in self._parts:
                right, limit = self._parts[right][0], right + 1
            else:
                return True

    @property
    def _none(self) -> int:
        """Stands before the first token of a piece; anything may follow it."""
        return len(self.tokens)

    @cached_property
    def may_touch(self):
        """Whether two tokens can follow one another."""
        return lru_cache(1 << 17)(lambda left, right: self._apart(left, right, len(self.tokens)))

    @cached_property
    def _matcher(self) -> tuple[ahocorasick.Automaton, dict[int, int], dict[int, int]]:
        """The automaton, each token's length, and the next shorter token that begins it."""
        special, reachable = set(self.special.values()), {}
        for number, token in enumerate(self.tokens):
            parts = self._parts.get(number)
            if number in special or not token or parts and not (parts[0] in reachable and parts[1] in reachable and self._apart(*parts, number)):
                continue
            reachable[number] = token.removesuffix(WORD_END) + _END if token.endswith(WORD_END) else token
        numbers = {text: number for number, text in reachable.items()}
        automaton = ahocorasick.Automaton()
        shorter = {}
        for text, number in numbers.items():
            automaton.add_word(text, number)
            shorter[number] = next((numbers[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in numbers), -1)
        automaton.make_automaton()
        return automaton, {number: len(text) for number, text in reachable.items()}, shorter

    def encode_piece(self, text: str) -> tuple[int, ...]:
        """Tokens of one piece in the byte alphabet, its end marked."""
        automaton, lengths, shorter = self._matcher
        may_touch, end = self.may_touch, len(text)
        longest = [-1] * (end + 1)
        for last, token in automaton.iter(text):
            longest[last + 1 - lengths[token]] = token
        found = [self._none]
        position, token, dead = 0, longest[0], set()
        while position < end:
            while token >= 0 and (position + lengths[token] in dead or not may_touch(found[-1], token)):
                token = shorter[token]
            if token >= 0:
                found.append(token)
                position += lengths[token]
            else:
                dead.add(position)
                token = found.pop()
                position -= lengths[token]
                token = shorter[token]
                continue
            token = longest[position]
        return tuple(found[1:])

    @cached_property
    def _special_pattern(self) -> regex.Pattern:
        return regex.compile("(" + "|".join(regex.escape(x) for x in sorted(self.special, key=len, reverse=True)) + ")")

    @cached_property
    def _letters(self) -> dict[int, str]:
        return dict(enumerate(byte_alphabet()))

    @cached_property
    def _pieces(self):
        def encode(piece: str) -> tuple[int, ...]:
            if not (piece.isascii() and piece.isprintable()):
                piece = utf8(piece).decode("latin-1").translate(self._letters)
            return self.encode_piece(piece + _END)

        return lru_cache(CACHED_WORDS)(encode)

    def encode_word(self, word: bytes) -> bytes:
        """Tokens of a run without ASCII white space, as 32-bit numbers."""
        found = array("i")
        text = word.decode("utf-8", "surrogatepass")
        for part in self._special_pattern.split(text) if self.special and self._special_pattern.search(text) else (text,):
            if part in self.special:
                found.append(self.special[part])
                continue
            # Letter by letter, a capital sigma never becomes a final one.
            plain = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in PIECE.findall(plain):
                found.extend(self._pieces(piece))
        return found.tobytes()

    @cached_property
    def _words(self) -> _WordTokens:
        return _WordTokens(self)

    def encode(self, text: str | None) -> np.ndarray:
        """The tokens of a text."""
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        return np.frombuffer(b"".join(map(self._words.__getitem__, utf8(text).split())), np.int32)

    @cached_property
    def _counts(self) -> dict[int, int]:
        """Number of tokens by a word's hash."""
        return {}

    def count(self, texts: list[str | None]) -> np.ndarray:
        """How many tokens each text has; each different word is encoded once.

        Words are told apart by 64-bit hashes, so that many more fit into memory.
        """
        hashes, begin = word_hashes(texts)
        if not len(hashes):
            return np.zeros(len(texts), np.int64)
        different, first, places = np.unique(hashes, return_index=True, return_inverse=True)
        known = self._counts
        if len(known) > COUNTED_WORDS:
            known.clear()
        keys, words = different.tolist(), None
        for key, place in zip(keys, first.tolist()):
            if key not in known:
                words = words or b"\n".join(map(utf8, texts)).split()
                known[key] = self._length(words[place])
        sums = np.concatenate([[0], np.cumsum(np.array([known[key] for key in keys])[places])])
        return sums[begin[1:]] - sums[begin[:-1]]

    def _length(self, word: bytes) -> int:
        """Tokens of one word."""
        if word.isalpha():
            return len(self.encode_piece(word.decode().lower() + _END))
        return len(self.encode_word(word)) // 4

    @cached_property
    def _offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens end to end, each with a space behind, and where each begins."""
        spelled = [utf8(token) + b" " for token in self.tokens]
        return np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts, separated by spaces."""
        letters, offsets = self._offsets
        starts = offsets[ids]
        lengths = offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        if not len(ids):
            return ""
        places = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
        return letters[places[:-1]].tobytes().decode("utf-8")


class _WordTokens(dict):
    """Tokens by word, encoded when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: bytes) -> bytes:
        tokens = self[word] = self.vocabulary.encode_word(word)
        return tokens


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _mapped(df: DataFrame, source: str, added: dict[str, str], convert) -> DataFrame:
    """``df`` with the columns ``added``, name to type, made from ``source`` row by row."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames):
            found = [convert(value) for value in part[source]]
            yield part.assign(**{name: [values[k] for values in found] for k, name in enumerate(added)})

    kept = df.drop(*[name for name in added if name != source])
    schema = kept.drop(*added).withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema
    return kept.mapInPandas(run, schema)


def encode_texts(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the tokens of every text as ``array<int>``, and on request what they decode to."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def convert(value: str | None) -> tuple:
        found = shared.value.encode(value)
        return (found, shared.value.decode(found)) if decoded else (found,)

    return _mapped(df, text, {ids: "array<int>"} | ({decoded: "string"} if decoded else {}), convert)


def count_tokens(df: DataFrame, vocabulary: Vocabulary, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """Put the number of its tokens in the place of every text."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([shared.value.count(block) for block in blocks(texts)] or [[]]), dtype=np.int64)

    counted = F.pandas_udf(run, "long")(F.coalesce(F.col(text), F.lit("")))
    return df.withColumn("_counted", counted).drop(n_tokens, text).withColumnRenamed("_counted", n_tokens)


def decode_ids(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that the tokens stand for; null ids give an empty one."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    empty = np.empty(0, np.int32)
    return _mapped(df, ids, {text: "string"}, lambda value: (shared.value.decode(empty if value is None else np.asarray(value)),))
