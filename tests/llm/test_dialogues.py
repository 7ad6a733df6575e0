"""Repair of conversations against a search of all edits."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from clickmart.llm import dialogues

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, place STRING, kind STRING"
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
NAMES = {"u": "user", "a": "assistant"}


def expected(turns):
    """The report of one conversation, trying every edit of every turn."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda r: (r[0] is not None, *((r[0] or 0), *r[1:])))
    faults, seen = [], set()
    for _, role, text in turns:
        words = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @functools.cache
    def best(at, last, put_in=0):
        found = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def add(price, edit, line, rest):
            found.extend((price + r[0], edit + r[1], line + r[2]) for r in (rest,) if r)

        following = [r for r in "ua" if (last, r) in FOLLOWS]
        if put_in < 3:
            for r in following:
                add(3, "I", (NAMES[r] + ":",), best(at, r, put_in + 1))
        if at < len(turns):
            _, role, text = turns[at]
            add(4, "D", (), best(at + 1, last))
            if faults[at] not in ("blank", "duplicate"):
                price = 3 * (faults[at] == "truncated")
                if (last, role[:1]) in FOLLOWS:
                    add(price, "K", (f"{role}:{text}",), best(at + 1, role[0]))
                for r in following:
                    add(price + 3, "R", (f"{NAMES[r]}:{text}",), best(at + 1, r))
        return min(found) if found else None

    # From the back, so that long conversations need no deep recursion.
    for at in reversed(range(len(turns))):
        for last in ("", "s", "u", "a"):
            best(at, last)
    cost, audit, lines = best(0, "")
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


# Turns made up for the test, many of them damaged on purpose.
TEXTS = ["Yes.", "No!", "Why?", "Well", "", " \n", None, "Long " * 3000 + "end.", "Yes. ", "One. ", "a\nb."]
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "", None, "unknown"]


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(5)
    made = {i: [(pick.choice([t, t + 2, None]), pick.choice(ROLES), pick.choice(TEXTS)) for t in range(pick.randrange(1, 14))] for i in range(250)}
    made[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    made[999] = [(t, "system", "Same.") for t in range(40)]
    made[1000] = [(t, pick.choice(ROLES[:8]), f"{t}.") for t in range(300)]
    return made


@pytest.mark.parametrize("block_bits", [1, 3, 12])
def test_repair_equals_a_search_of_all_edits(spark, conversations, block_bits):
    rows = [(i, *turn, "x", "y") for i, turns in conversations.items() for turn in turns]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.conv_id: tuple(r)[1:] for r in dialogues.repaired(table, block_bits).collect()}
    assert found == {i: expected(turns) for i, turns in conversations.items()}


def test_no_turns(spark):
    assert dialogues.repaired(spark.createDataFrame([], SCHEMA)).count() == 0


NOTHING = dialogues.Edit("", None)


def audit(letters):
    edit = NOTHING
    for letter in letters:
        edit = dialogues.Edit(letter, edit)
    return edit


def test_audits_compare_like_their_texts(monkeypatch):
    pick = random.Random(1)
    spelled = ["".join(pick.choice("DK") for _ in range(pick.randrange(1, 40))) for _ in range(60)]
    pairs = [(a, b) for a in spelled for b in (*spelled[:20], a[:-1] + "R", a + "I", a[:5])]
    assert all(dialogues.precedes(audit(a), audit(b)) == (a < b) for a, b in pairs)
    # Hashes that often collide must not change the order.
    monkeypatch.setattr(dialogues, "HASH_PRIME", 3)
    assert all(dialogues.precedes(audit(a), audit(b)) == (a < b) for a, b in pairs)
