"""All chat turns here are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from lakeload.llm.conversation_repair import conversation_reports, repair, repairs

WHITE = " \t\n\v\f\r"
SOUND = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """Faults and the cheapest edits of one conversation, by trying every edit of every turn."""
    seen, faults = set(), []
    for role, text in turns:
        said = text.strip(WHITE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)

    @lru_cache(None)
    def best(at, last, inserted=0):
        options = []
        if at == len(turns) and last in ("", "a"):
            options.append((0, "", ()))
        if inserted < 3:
            for role in ("user", "assistant"):
                if role[0] in SOUND[last]:
                    cost, edits, rest = best(at, role[0], inserted + 1)
                    options.append((cost + 5, "I" + edits, (f"{role}:", *rest)))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            cost, edits, rest = best(at + 1, last)
            options.append((cost + 2, "D" + edits, rest))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                for edit, new, price in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                    if new[:1] and new[0] in SOUND[last]:
                        cost, edits, rest = best(at + 1, new[0])
                        options.append((cost + price + extra, edit + edits, (f"{new}:{text}", *rest)))
        return min(options) if options else (10**9, "", ())

    cost, audit, kept = best(0, "")
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (*(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def random_turns(rng, length):
    roles = ["system", "user", "user", "assistant", "assistant", "tool", ""]
    texts = ["", " \t", "Yes.", "No!", "Why", "Is it?", "It is so.", "and then", "Ok.\n"]
    return [(rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Number {rng.random()}" + rng.choice([".", "?", ""])) for _ in range(length)]


@pytest.fixture(scope="module")
def made():
    rng = random.Random(5)
    found = {k: random_turns(rng, rng.randint(1, 12)) for k in range(400)}
    found[1000] = random_turns(rng, 150)
    found[1001] = [("user", f"Again {k}.") for k in range(90)]
    return found


@pytest.mark.parametrize("most_turns", [4096, 7])
def test_equals_trying_every_edit(spark, made, most_turns):
    rows = [(conv, turn, role, text, "x") for conv, turns in made.items() for turn, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(5)
    found = conversation_reports(repair(frame, most_turns)).collect()
    assert {r["conv_id"] for r in found} == set(made)
    for r in found:
        assert tuple(r)[2:] == plain_repair(tuple(made[r["conv_id"]])), r["conv_id"]
        assert r["gaps"] == 0


def test_nulls_gaps_and_repeated_rows(spark):
    rows = [(1, None, "user", "First."), (1, 4, "assistant", "Second."), (1, 9, None, None), (1, 9, "user", "Third."), (1, 9, "user", "Third.")]
    rows += [(None, 1, "user", "Lost."), (None, 2, "assistant", "Found."), (2, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in conversation_reports(repair(frame)).collect()}
    assert found[None]["audit"] == "KK" and found[None]["gaps"] == 0
    assert (found[1]["gaps"], found[1]["blank"], found[1]["duplicate"]) == (4, 1, 1)
    assert found[1]["audit"] == "KKDDD"
    assert (found[2]["audit"], found[2]["cost"], found[2]["gaps"]) == ("D", 2, 0)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_reports(repair(frame)).collect() == []


def test_a_very_long_run_takes_few_steps():
    (state, edits), = repairs(["u" * 3_000_000])
    assert state == 0 and len(edits) == 3_000_000 and edits == "KR" * 1_500_000
