"""Repair of damaged conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant in
turn.  Blank and repeated turns have to go; the others can be kept, given
another role or deleted, and missing turns can be put in.  ``PRICES`` says what
each edit costs.  The audit names them in order: K(eep), R(erole), D(elete) and
I(nsert).  Of equally cheap audits the first in ASCII order counts.

A dynamic program over the turns keeps the best audit for each role that the
conversation may stand at.  Audits share their beginnings as linked edits.  Each
edit knows the ones 1, 2, 4, ... steps before it and a rolling hash of all up to
it, so two audits are compared by searching the end of their common beginning.

Long conversations are cut into blocks.  A block gives the best edits from each
role before it to each role after it, and only these are put together for the
whole, so the search itself never holds more than a block.  The texts pass in
order through one task for each conversation, which keeps just their hash.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.config import stored
from clickmart.llm.texts import slices

PRICES = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_PRICE = 3
# Turns in a block, as a power of two.
BLOCK_BITS = 12

# What the conversation stands at: its start, or the initial of the last role.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (ASSISTANT, "u"): USER,
    (USER, "a"): ASSISTANT,
}
# Turns to put in at the end.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
# Marks of a turn's fault; all but the last two can stay as they are.
SOUND, TRUNCATED, BLANK, DUPLICATE = ".tbd"
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1

RESULT = (
    "conv_id BIGINT, gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, "
    "cost BIGINT, audit STRING, repaired_sha256 STRING"
)


def missing_role(at: int) -> str:
    """Initial of the role that can follow, user or assistant."""
    return "a" if at == USER else "u"


class Edit:
    """The last edit of an audit; ``before[k]`` is the one 2**k edits earlier."""

    __slots__ = ("letter", "depth", "hash", "before")

    def __init__(self, letter: str, parent: Edit | None):
        self.letter = letter
        self.depth = parent.depth + 1 if parent else 0
        self.hash = (parent.hash * HASH_BASE + ord(letter)) % HASH_PRIME if parent else 0
        self.before = [parent] if parent else []
        level = 0
        while level < len(self.before) and level < len(self.before[level].before):
            self.before.append(self.before[level].before[level])
            level += 1

    def at_depth(self, depth: int) -> Edit:
        edit = self
        while edit.depth > depth:
            edit = edit.before[(edit.depth - depth).bit_length() - 1]
        return edit

    def spelled(self) -> str:
        letters, edit = [], self
        while edit.before:
            letters.append(edit.letter)
            edit = edit.before[0]
        return "".join(reversed(letters))


def same_edits(a: Edit, b: Edit) -> bool:
    """Whether equal hashes stand for equal edits: walk back to a shared one."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.before[0], b.before[0]
    return True


def precedes(a: Edit, b: Edit) -> bool:
    """Whether the audit that ends in ``a`` sorts before the one that ends in ``b``."""
    depth = min(a.depth, b.depth)
    x, y = a.at_depth(depth), b.at_depth(depth)
    if x.hash == y.hash:
        return a.depth < b.depth if same_edits(x, y) else a.spelled() < b.spelled()
    for level in reversed(range(len(x.before))):
        if level < len(x.before) and x.before[level].hash != y.before[level].hash:
            x, y = x.before[level], y.before[level]
    if not same_edits(x.before[0], y.before[0]):
        return a.spelled() < b.spelled()
    return x.letter < y.letter


@functools.cache
def choices(at: int, role: str, fault: str) -> list[tuple[int, str, int]]:
    """What can be done with a turn: where the conversation then stands, the
    edits and their price.  A turn is put in right before one that stays, as a
    deletion sorts before it."""
    found = [(at, "D", PRICES["D"])]
    if fault in (BLANK, DUPLICATE):
        return found
    for put_in in ("", "I"):
        here = NEXT[at, missing_role(at)] if put_in else at
        price = len(put_in) * PRICES["I"] + (TRUNCATED_PRICE if fault == TRUNCATED else 0)
        if (here, role) in NEXT:
            found.append((NEXT[here, role], put_in + "K", price + PRICES["K"]))
        found.append((NEXT[here, missing_role(here)], put_in + "R", price + PRICES["R"]))
    return found


def cheapest(marks: str, at: int) -> dict[int, tuple[int, str]]:
    """Price and audit of the best edits of a block that starts at ``at``, for
    everything that it can end at.  ``marks`` has two letters for each turn: the
    initial of its role and its fault."""
    best = {at: (0, Edit("", None))}
    for role, fault in zip(marks[::2], marks[1::2]):
        found: dict[int, tuple[int, Edit]] = {}
        for here, (cost, audit) in best.items():
            for end, letters, price in choices(here, role, fault):
                known = found.get(end)
                if known and known[0] < cost + price:
                    continue
                edit = audit
                for letter in letters:
                    edit = Edit(letter, edit)
                if not known or cost + price < known[0] or precedes(edit, known[1]):
                    found[end] = cost + price, edit
        best = found
    return {end: (cost, audit.spelled()) for end, (cost, audit) in best.items()}


def put_together(blocks: list[dict[int, dict[int, tuple[int, str]]]]) -> list[tuple[int, int, str]]:
    """Start, price and audit of each block in the best audit of the whole.
    ``blocks`` has the best edits of each from every start to every end."""
    left = {end: len(letters) * PRICES["I"] for end, letters in CLOSING.items()}
    after = [left]
    for block in reversed(blocks[1:]):
        left = {at: min(cost + left[end] for end, (cost, _) in ends.items()) for at, ends in block.items()}
        after.append(left)
    at, chosen = START, []
    for block, left in zip(blocks, reversed(after)):
        # No audit of a block is the beginning of another one, so the first in
        # order stays the first whatever follows.
        _, audit, end, cost = min((cost + left[end], audit, end, cost) for end, (cost, audit) in block[at].items())
        chosen.append((at, cost, audit))
        at = end
    start, cost, audit = chosen[-1]
    chosen[-1] = start, cost + len(CLOSING[at]) * PRICES["I"], audit + CLOSING[at]
    return chosen


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns with their ``place`` in the order of conversations and turns.
    Range partitions also split a single long conversation."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(placed.withColumn("place", F.monotonically_increasing_id()), "turns")


def _marked(rows: DataFrame) -> DataFrame:
    """``place`` and ``mark`` of every turn."""
    initial = F.substring("role", 1, 1)
    light = rows.select(
        "conv_id",
        "place",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended"),
        F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))).alias("content"),
    )
    # Only repeated contents matter: few rows, which count within tasks first.
    repeated = (
        light.filter(~F.col("blank"))
        .groupBy(F.col("conv_id").alias("in_conversation"), F.col("content").alias("repeated"))
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
    )
    same = F.col("conv_id").eqNullSafe(F.col("in_conversation")) & (F.col("content") == F.col("repeated"))
    fault = (
        F.when(F.col("blank"), BLANK)
        .when(F.col("place") > F.col("first"), DUPLICATE)
        .when(F.col("ended"), SOUND)
        .otherwise(TRUNCATED)
    )
    return light.join(repeated, same, "left").select("conv_id", "place", F.concat("initial", fault).alias("mark"))


def _block_edits(blocks: DataFrame, block_bits: int) -> DataFrame:
    """Add ``edits``: start, end, price and audit of the best edits of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("at", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
        for part in (p for batch in batches for p in slices(batch)):
            found = []
            for place, marks in zip(part.column("place").to_pylist(), part.column("marks").to_pylist()):
                # Only a block that begins at a boundary can continue another.
                starts = range(4) if place % (1 << block_bits) == 0 else [START]
                edits = [(at, end, *e) for at in starts for end, e in cheapest(marks, at).items()]
                found.append([dict(zip(("at", "end", "cost", "audit"), e)) for e in edits])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, kind)], [*part.schema.names, "edits"])

    edits = "edits ARRAY<STRUCT<at: INT, end: INT, cost: BIGINT, audit: STRING>>"
    return blocks.mapInArrow(run, f"conv_id BIGINT, place BIGINT, marks STRING, {edits}")


def _chosen_edits(blocks: DataFrame) -> DataFrame:
    """The edits of each block in the best audit of its conversation, and its
    counts of blank, repeated, truncated and illegally following turns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in slices(batch) for row in part.to_pylist())
        for conversation, group in groupby(rows, key=itemgetter("conv_id")):
            places, marks, edits = [], [], []
            for row in group:
                places.append(row["place"])
                marks.append(row["marks"])
                block: dict[int, dict[int, tuple[int, str]]] = {}
                for e in row["edits"]:
                    block.setdefault(e["at"], {})[e["end"]] = e["cost"], e["audit"]
                edits.append(block)
            chosen, last, found = put_together(edits), "", []
            for place, mark, (at, cost, audit) in zip(places, marks, chosen):
                roles = last + mark[::2]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
                faults = mark[1::2]
                counts = [faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, cost]
                found.append((conversation, place, at, audit, counts))
                last = roles[-1]
            names = ["conv_id", "place", "at", "audit", "counts"]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    by_conversation = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return by_conversation.mapInArrow(run, "conv_id BIGINT, place BIGINT, at INT, audit STRING, counts ARRAY<BIGINT>")


class Repaired:
    """Takes a conversation's edits and turns in order and sums them up."""

    def __init__(self, conversation: int | None):
        self.conversation = conversation
        self.counts = [0] * 5
        self.audits: list[str] = []
        self.turns = self.gaps = 0
        self.last_turn = None
        self.hash = hashlib.sha256()
        self.separator = b""

    def edits(self, at: int, audit: str, counts: list[int]) -> None:
        self.at, self.audit, self.done = at, audit, 0
        self.audits.append(audit)
        self.counts = [a + b for a, b in zip(self.counts, counts)]

    def _line(self, role: str, text: str) -> None:
        self.hash.update(self.separator + f"{role}:{text}".encode())
        self.separator = b"\n"

    def _put_in(self) -> None:
        while self.audit.startswith("I", self.done):
            initial = missing_role(self.at)
            self._line({"u": "user", "a": "assistant"}[initial], "")
            self.at = NEXT[self.at, initial]
            self.done += 1

    def turn(self, number: int | None, role: str, text: str) -> None:
        if number is not None:
            if self.last_turn is not None and number > self.last_turn:
                self.gaps += number - self.last_turn - 1
            self.last_turn = number
        self._put_in()
        edit = self.audit[self.done]
        self.done += 1
        if edit != "D":
            initial = missing_role(self.at) if edit == "R" else role[0]
            self._line({"u": "user", "a": "assistant"}[initial] if edit == "R" else role, text)
            self.at = NEXT[self.at, initial]

    def result(self) -> tuple:
        self._put_in()
        return self.conversation, self.gaps, *self.counts, "".join(self.audits), self.hash.hexdigest()


def repaired(turns: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``; other columns are ignored).

    ``gaps`` counts the turn numbers missing between the first and the last.
    Each turn counts for its first fault: ``blank``, ``duplicate`` (role and text
    as in an earlier turn) or ``truncated`` (no sentence end).  ``illegal`` counts
    neighbours whose roles cannot follow each other.  ``cost`` and ``audit`` tell
    of the edits, and ``repaired_sha256`` is the hash of the repaired
    conversation, one line ``role:text`` for each turn.

    Turns without a number come first; turns of the same number are taken in the
    order of role and text.  NULL roles and texts count as empty, and a turn
    whose role is none of the three cannot be kept as it is.  Texts of any length
    count whole.  A block has at most ``2 ** block_bits`` turns; the result does
    not depend on it.
    """
    rows = _ordered(turns)
    block = F.shiftright("place", block_bits)
    in_order = F.array_sort(F.collect_list(F.struct("place", "mark")))
    blocks = (
        _marked(rows)
        .groupBy("conv_id", block.alias("block"))
        .agg(F.min("place").alias("place"), F.array_join(F.transform(in_order, lambda t: t["mark"]), "").alias("marks"))
        .drop("block")
    )
    edits = _chosen_edits(_block_edits(blocks, block_bits))
    texts = rows.withColumn("kind", F.lit(1))
    both = texts.unionByName(edits.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    # A block's edits come right before its first turn.
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "place", "kind")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        current, found = None, []

        def batch_of(results):
            types = [pa.int64()] * 7 + [pa.string()] * 2
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*results), types)], names)

        for part in (p for batch in batches for p in slices(batch)):
            for row in part.to_pylist():
                if row["kind"] == 0:
                    if current is None or current.conversation != row["conv_id"]:
                        found += [current.result()] if current else []
                        current = Repaired(row["conv_id"])
                    current.edits(row["at"], row["audit"], row["counts"])
                else:
                    current.turn(row["turn"], row["role"], row["text"])
            if found:
                yield batch_of(found)
                found = []
        if current:
            yield batch_of([current.result()])

    return ordered.mapInArrow(run, RESULT)
