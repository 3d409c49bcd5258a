"""Repair of conversations whose turns are missing, empty, cut off, repeated or mislabelled.

A sound conversation is empty, or it has an optional system turn and then user and
assistant turns by pairs. The repair keeps, relabels, deletes and inserts turns at the
least total cost; among equally cheap repairs it takes the one whose letters (``D``, ``I``,
``K``, ``R``) come first in the alphabet. Blank turns and repeats of an earlier turn have
to go, and a turn that ends in mid-sentence costs extra if it stays.

Each turn becomes one letter for its role and fault, and equal letters in a row become a
run. What a letter does to the cost of each possible state is a small min-plus matrix;
its powers for 1, 2, 4, 8, ... turns are computed once and take a whole run in a few steps.
The choices within a run are then unrolled by halves, which are remembered as well.

Turns are sorted over the whole table and held as segments: rows with a bounded number of
successive turns. Nearly every conversation is one segment and is repaired where it lies.
Of longer ones, only the letters (a byte a turn) meet in one task, to settle the state and
the choices of each segment.

Turns are taken by number, null numbers first, then by role and text. Null roles and texts
count as one space. Rows with a null conversation id make up one conversation. Equal texts
are found by 64-bit hashes. Other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakeload.sources.scratch import materialize

INSERT, DELETE, RELABEL, CUT_OFF = 5, 2, 1, 5
#: Most turns and characters that one segment holds.
SEGMENT_TURNS, SEGMENT_CHARS = 4096, 1 << 22
WHITE_SPACE = " \t\n\v\f\r"
#: Letters of turns: the role's initial, in upper case if the turn is cut off.
BLANK, REPEATED, OTHER = "_", "=", "."
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_NEXT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
_STATES = range(4)
_NEVER = float("inf")
#: Role that the next turn must have where the role is free to choose, by state.
_WANTED = "uuau"
ROLES = {"u": "user", "a": "assistant"}
#: Where a segment lies, how many turns it has, and its turn numbers: first, last, and how many different ones.
PLACE = [(name, pa.int64()) for name in ("place", "n_rows", "first_turn", "last_turn", "n_turns")]
PLACE_DDL = ", ".join(f"{name} long" for name, _ in PLACE)


def _moves(letter: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn: edit, cost and next state, in the order of edits."""
    yield "D", DELETE, state
    if letter in (BLANK, REPEATED):
        return
    extra = CUT_OFF if letter.isupper() or letter == "!" else 0
    kept = _NEXT.get(letter.lower(), (None,) * 4)[state]
    if kept is not None:
        yield "K", extra, kept
    yield "R", RELABEL + extra, _NEXT[_WANTED[state]][state]


def _times(a: tuple, b: tuple) -> tuple:
    """Min-plus product of two matrices."""
    return tuple(tuple(min(a[i][k] + b[k][j] for k in _STATES) for j in _STATES) for i in _STATES)


def _costs(matrix: tuple, after: tuple) -> tuple:
    """Least cost from each state, given the costs from each state behind the turns."""
    return tuple(min(matrix[i][k] + after[k] for k in _STATES) for i in _STATES)


def _inserted(state: int) -> int:
    return _NEXT[_WANTED[state]][state]


def _insertions() -> tuple:
    """Cost of getting from one state to another by insertions alone."""
    rows = []
    for start in _STATES:
        row, state, cost = [_NEVER] * 4, start, 0
        while cost < row[state]:
            row[state], state, cost = cost, _inserted(state), cost + INSERT
        rows.append(tuple(row))
    return tuple(rows)


INSERTIONS = _insertions()
#: Costs behind the last turn: a conversation may end empty or with an assistant turn.
AT_END = _costs(INSERTIONS, (0, _NEVER, _NEVER, 0))


@lru_cache(None)
def power(letter: str, k: int) -> tuple:
    """The transition of 2 ** k turns with this letter."""
    if k:
        return _times(power(letter, k - 1), power(letter, k - 1))
    single = [[_NEVER] * 4 for _ in _STATES]
    for state in _STATES:
        for _, cost, after in _moves(letter, state):
            single[state][after] = min(single[state][after], cost)
    return _times(INSERTIONS, tuple(map(tuple, single)))


@lru_cache(1 << 16)
def choices(letter: str, k: int, state: int, after: tuple) -> tuple[str, int]:
    """Edits of 2 ** k equal turns from a state, and the state behind them."""
    if k:
        first, middle = choices(letter, k - 1, state, _relative(_costs(power(letter, k - 1), after)))
        second, end = choices(letter, k - 1, middle, after)
        return first + second, end
    before, found = _costs(power(letter, 0), after), ""
    while True:
        options = [(edit, following, True) for edit, cost, following in _moves(letter, state) if cost + after[following] == before[state]]
        if INSERT + before[_inserted(state)] == before[state]:
            options.append(("I", _inserted(state), False))
        edit, state, taken = min(options)
        found += edit
        if taken:
            return found, state


def _relative(costs: tuple) -> tuple:
    """Costs less their minimum, which leaves the choices as they are."""
    return tuple(cost - min(costs) for cost in costs)


def repairs(segments: list[str]) -> list[tuple[int, str]]:
    """State before each segment of a conversation's letters, and the segment's edits."""
    parts = []
    for number, letters in enumerate(segments):
        for letter, run in groupby(letters):
            length = sum(1 for _ in run)
            parts.extend((number, letter, k) for k in range(length.bit_length()) if length >> k & 1)
    behind, after = [], AT_END
    for _, letter, k in reversed(parts):
        behind.append(after)
        after = _relative(_costs(power(letter, k), after))
    edits: list[list[str]] = [[] for _ in segments]
    starts, state = [None] * len(segments), 0
    for (number, letter, k), after in zip(parts, reversed(behind)):
        if starts[number] is None:
            starts[number] = state
        found, state = choices(letter, k, state, after)
        edits[number].append(found)
    while state in (1, 2):
        edits[-1].append("I")
        state = _inserted(state)
    return [(start or 0, "".join(found)) for start, found in zip(starts, edits)]


def turn_letter(role: str, text: str, repeated: bool) -> str:
    said = text.strip(WHITE_SPACE)
    if not said:
        return BLANK
    if repeated:
        return REPEATED
    initial = role[:1] if role[:1] in ("s", "u", "a") else OTHER
    if said[-1] in ".!?":
        return initial
    return "!" if initial == OTHER else initial.upper()


def _batches(rows: Iterable[dict], schema: pa.Schema, cells: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size; ``n_rows`` tells how many turns a row holds."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 1 + row.get("n_rows", 0)
        if size >= cells:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _schema(df: DataFrame, *fields: tuple[str, pa.DataType]) -> pa.Schema:
    return pa.schema([("conv_id", to_arrow_type(df.schema["conv_id"].dataType)), *fields])


def _ddl(df: DataFrame, fields: str) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {fields}"


def segments(conversations: DataFrame, most_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Successive turns of one conversation in each row, in the order of ``place``."""
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).withColumns({"start": F.substring("text", 1, 32), "key": F.xxhash64("role", "text"), "drawn": F.rand(7)})
    # Equal rows can be told apart by nothing but a drawn number, which spreads them, too.
    order = ["conv_id", "turn", "role", "start", "key", "drawn"]
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order).drop("start", "drawn")
    words = pa.list_(pa.string())
    schema = _schema(turns, *PLACE, ("letters", pa.string()), ("keys", pa.list_(pa.int64())), ("roles", words), ("texts", words))

    def closed(conv_id: object, place: int, held: list[tuple]) -> dict:
        numbers, roles, texts, keys = map(list, zip(*held))
        seen, letters = set(), []
        for role, text, key in zip(roles, texts, keys):
            letters.append(turn_letter(role, text, key in seen))
            seen.add(key)
        known = [number for number in numbers if number is not None]
        ends = (known[0], known[-1]) if known else (None, None)
        values = (conv_id, place, len(held), *ends, len(set(known)), "".join(letters), keys, roles, texts)
        return dict(zip(schema.names, values))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        place, held, chars, current = TaskContext.get().partitionId() << 32, [], 0, None
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text", "key")]
            for conv_id, *turn in zip(*columns):
                if held and (conv_id != current or len(held) >= most_turns or chars >= SEGMENT_CHARS):
                    yield closed(current, place, held)
                    place, held, chars = place + 1, [], 0
                current = conv_id
                held.append(tuple(turn))
                chars += len(turn[2])
        if held:
            yield closed(current, place, held)

    fields = f"{PLACE_DDL}, letters string, keys array<long>, roles array<string>, texts array<string>"
    return placed.mapInArrow(lambda batches: _batches(gather(batches), schema), _ddl(turns, fields))


def _joined(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """A join in which null keys are equal."""
    other = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    return left.join(other, same, how).drop(*[f"_{key}" for key in keys])


def settled_segments(found: DataFrame) -> DataFrame:
    """Letters, state and edits of every segment whose conversation has several.

    There are at most two for each partition, and one for every full segment besides.
    """
    several = found.groupBy("conv_id").count().filter("count > 1").select("conv_id")
    parts = _joined(found.select("conv_id", "place", "letters", "keys"), several, ["conv_id"], "left_semi")
    keys = parts.select("conv_id", "place", F.explode(F.array_distinct("keys")).alias("key"))
    firsts = keys.groupBy("conv_id", "key").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    seen = _joined(keys, firsts, ["conv_id", "key"], "inner").filter("place > first").groupBy("place").agg(F.collect_list("key").alias("seen"))

    @F.pandas_udf("string")
    def marked(letters, keys, seen):
        out = []
        for word, own, before in zip(letters, keys, seen):
            before = set() if before is None else set(before)
            out.append("".join(REPEATED if key in before and letter != BLANK else letter for letter, key in zip(word, own)))
        return type(letters)(out, dtype=object)

    @F.pandas_udf("array<struct<state: int, edits: string>>")
    def repaired(words):
        return words.map(lambda found: [{"state": state, "edits": edits} for state, edits in repairs(list(found))])

    lettered = parts.join(seen, "place", "left").select("conv_id", "place", marked("letters", "keys", "seen").alias("letters"))
    whole = lettered.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "letters"))).alias("parts"))
    whole = whole.select("parts", repaired(F.col("parts.letters")).alias("repairs"))
    return whole.select(F.explode(F.arrays_zip("parts", "repairs")).alias("x")).select("x.parts.place", F.col("x.parts.letters").alias("settled"), "x.repairs.state", "x.repairs.edits")


def _applied(state: int, edits: str, letters: str, roles: list[str], texts: list[str]) -> tuple[int, list[str], list[str]]:
    """Cost, roles and texts of a segment after its edits."""
    cost, at, new_roles, new_texts = 0, 0, [], []
    for edit in edits:
        wanted = _WANTED[state]
        if edit == "I":
            cost, state = cost + INSERT, _inserted(state)
            new_roles.append(ROLES[wanted])
            new_texts.append("")
            continue
        letter, role, text = letters[at], roles[at], texts[at]
        at += 1
        cost, state = next((cost + price, following) for name, price, following in _moves(letter, state) if name == edit)
        if edit != "D":
            new_roles.append(role if edit == "K" else ROLES[wanted])
            new_texts.append(text)
    return cost, new_roles, new_texts


def repair(conversations: DataFrame, most_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Repaired segments of every conversation (``conv_id``, ``turn``, ``role``, ``text``).

    ``edits`` has a letter for every turn and insertion, ``letters`` the fault and role of
    every turn, and ``roles`` and ``texts`` are those of the repaired turns. Segments of a
    conversation follow one another by ``place``. ``conversation_reports`` sums them up.
    """
    found = materialize(segments(conversations, most_turns), "conversation-segments")
    settled = materialize(settled_segments(found), "settled-segments")
    joined = found.drop("keys").join(settled, "place", "left")
    letters, words = [(name, pa.string()) for name in ("letters", "initials", "edits")], pa.list_(pa.string())
    schema = _schema(found, *PLACE, *letters, ("cost", pa.int64()), ("roles", words), ("texts", words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                for row in batch.slice(start, 100).to_pylist():
                    letters, roles = row["settled"] or row["letters"], row["roles"]
                    state, edits = (row["state"], row["edits"]) if row["settled"] else repairs([letters])[0]
                    cost, new_roles, new_texts = _applied(state, edits, letters, roles, row["texts"])
                    initials = "".join(role[0] if role[:1] in ("s", "u", "a") else OTHER for role in roles)
                    made = {"letters": letters, "initials": initials, "edits": edits, "cost": cost, "roles": new_roles, "texts": new_texts}
                    yield {name: row.get(name) for name in schema.names} | made

    fields = f"{PLACE_DDL}, letters string, initials string, edits string, cost long, roles array<string>, texts array<string>"
    return joined.mapInArrow(lambda batches: _batches(run(batches), schema), _ddl(found, fields))


class _Report:
    """Figures of one conversation, added up over its segments in order."""

    def __init__(self, conv_id: object):
        self.conv_id, self.edits, self.digest = conv_id, [], hashlib.sha256()
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.first = self.last = None
        self.distinct, self.role, self.empty = 0, "", True

    def add(self, row: dict) -> None:
        letters, initials = row["letters"], self.role + row["initials"]
        self.counts["blank"] += letters.count(BLANK)
        self.counts["duplicate"] += letters.count(REPEATED)
        self.counts["truncated"] += sum(map(letters.count, "SUA!"))
        self.counts["illegal"] += sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
        self.counts["cost"] += row["cost"]
        self.role = initials[-1]
        if row["first_turn"] is not None:
            self.distinct += row["n_turns"] - (row["first_turn"] == self.last)
            self.first = row["first_turn"] if self.first is None else self.first
            self.last = row["last_turn"]
        self.edits.append(row["edits"])
        for role, text in zip(row["roles"], row["texts"]):
            self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            self.empty = False

    def row(self) -> dict:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "audit": "".join(self.edits), "repaired_sha256": self.digest.hexdigest()}


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, cost, the letters of all edits
    and a digest of the repaired conversation.

    A conversation's segments stream through one task, as a digest is made in order; only
    the edits' letters are held.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = _schema(repaired, *[(name, pa.int64()) for name in counts], ("audit", pa.string()), ("repaired_sha256", pa.string()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        report = None
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                for row in batch.slice(start, 100).to_pylist():
                    if report is None or report.conv_id != row["conv_id"]:
                        if report:
                            yield report.row()
                        report = _Report(row["conv_id"])
                    report.add(row)
        if report:
            yield report.row()

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    fields = ", ".join(f"{name} long" for name in counts) + ", audit string, repaired_sha256 string"
    return ordered.mapInArrow(lambda batches: _batches(run(batches), schema), _ddl(repaired, fields))
