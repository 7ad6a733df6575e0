"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes
of the text's word shingles.  Two texts are near-duplicates when their
fingerprints differ in at most ``max_bits`` bits.

Candidate pairs come from the pigeonring principle.  Cut the fingerprint into
``max_bits + 1`` segments and lay them on a ring: if two fingerprints differ
in at most ``max_bits`` bits, then some segment starts a chain in which every
prefix of ``l`` segments differs in at most ``l * max_bits / (max_bits + 1)``
bits, that is in at most ``l - 1``.  Its first segment is therefore equal and
its first two differ in at most one bit, which a join can look up; the longer
prefixes are then checked one after the other, the whole ring last.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.config import stored
from clickmart.llm.components import components
from clickmart.llm.texts import text_fields

BITS = 64
HASH_SEED = 42
BLOCK_WORDS = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of one text as a signed 64-bit integer; 0 without words.

    A-Z are lower-cased; a text with fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    votes = np.zeros(BITS, np.int64)
    for first in range(0, n, BLOCK_WORDS):
        block = words[first : first + BLOCK_WORDS + size - 1]
        joined = b" ".join(block)
        ends = np.cumsum(np.fromiter(map(len, block), np.int64, len(block)) + 1)
        starts = np.concatenate(([0], ends[:-1]))[: len(block) - size + 1].tolist()
        stops = (ends[size - 1 :] - 1).tolist()
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in zip(starts, stops)], "<u8"
        )
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and each text's ``fingerprint`` (BIGINT)."""

    def compute():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    return text_fields(docs, text, list(keep), "fingerprint BIGINT", compute)


def _rotated(column: str, by: int):
    """The fingerprint turned right by ``by`` bits."""
    if by % BITS == 0:
        return F.col(column)
    return F.shiftrightunsigned(column, by).bitwiseOR(F.shiftleft(column, BITS - by))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct values in a column ``fingerprint``, so copies of
    a text never pair up; each value has a bounded number of neighbours.
    """
    count = max_bits + 1
    edges = [BITS * i // count for i in range(count + 1)]
    width = [b - a for a, b in zip(edges, edges[1:])]
    chains = []
    for i in range(count):
        prefix = [sum(width[(i + j) % count] for j in range(n)) for n in range(1, count + 1)]
        pair = prefix[1] if count > 1 else prefix[0]
        chains.append(
            F.struct(
                F.lit(i).alias("start"),
                _rotated("fingerprint", edges[i]).alias("ring"),
                F.lit(_signed((1 << pair) - 1)).alias("pair"),
                F.array(*[F.lit(_signed(m)) for m in [0] + [1 << b for b in range(prefix[0], pair)]]).alias("flips"),
                F.array(*[F.lit(_signed((1 << p) - 1)) for p in prefix[2:]] or [F.lit(-1)]).alias("prefixes"),
            )
        )
    chain = prints.select(F.explode(F.array(*chains)).alias("c")).select("c.*")
    posted = chain.select(
        F.col("start"), F.col("ring").bitwiseAND(F.col("pair")).alias("key"), F.col("ring").alias("other")
    )
    # Of two values that differ in one bit of the second segment, the one with
    # a 0 there looks up the other.
    probes = (
        chain.select("start", "ring", "pair", "prefixes", F.explode("flips").alias("flip"))
        .filter(F.col("ring").bitwiseAND(F.col("flip")) == 0)
        .select(
            "start",
            F.col("ring").bitwiseAND(F.col("pair")).bitwiseOR(F.col("flip")).alias("key"),
            "ring",
            (F.col("flip") == 0).alias("same"),
        )
    )
    differing = F.col("ring").bitwiseXOR(F.col("other"))
    within = F.lit(True)
    for length in range(3, count + 1):
        for_start = F.lit(-1)
        for i in range(count):
            bits = sum(width[(i + j) % count] for j in range(length))
            for_start = F.when(F.col("start") == i, F.lit(_signed((1 << bits) - 1))).otherwise(for_start)
        within = within & (F.bit_count(differing.bitwiseAND(for_start)) <= length - 1)
    pairs = (
        probes.join(posted, ["start", "key"])
        .filter((~F.col("same") | (F.col("ring") < F.col("other"))) & within)
        .filter(F.bit_count(differing) <= max_bits)
    )
    back = lambda c: F.coalesce(*[F.when(F.col("start") == i, _rotated(c, BITS - edges[i])) for i in range(count)])
    return pairs.select(back("ring").alias("a"), back("other").alias("b"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id``, ``component`` and
    ``text_key`` of every row.

    ``component_id`` is the smallest id among the documents reachable over
    links, the document itself included; ``component`` is the component's
    smallest fingerprint and ``text_key`` a hash of the whole text.  Texts
    without words share fingerprint 0 and link like any others.  A NULL id
    never becomes a component's id unless the component has no other.
    """
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        F.xxhash64(F.col(f"`{text}`")).alias("text_key"),
        F.col(f"`{text}`").alias("text"),
    )
    prints = stored(fingerprints(rows, shingle_words, keep=("doc_id", "text_key")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = stored(components(links(distinct.select("fingerprint"), max_bits)), "components")
    members = distinct.join(
        roots.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left"
    ).select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = members.join(smallest, "component").select("fingerprint", "component_id", "component")
    return prints.join(labels, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id", "component", "text_key"
    )


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that of the
    group's smallest ``doc_id``.  Rows that repeat both its id and its text are
    copies as well, and one of them stays."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    copies = groups.groupBy("component", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("copies"))
    chosen = copies.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key", "copies")).alias("first")
    )
    chosen = stored(
        chosen.select(
            F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"), F.col("first.copies").alias("_copies")
        ),
        "representatives",
    )

    def pick(some: DataFrame) -> DataFrame:
        on = docs["doc_id"].eqNullSafe(some["_id"]) & (F.xxhash64(docs["text"]) == some["_key"])
        return docs.join(some, on, "left_semi")

    repeated = pick(chosen.filter(F.col("_copies") > 1))
    return pick(chosen.filter(F.col("_copies") == 1)).unionByName(
        repeated.withColumn("_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_key"]).drop("_key")
    )
