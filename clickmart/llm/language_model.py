"""Language-model scores from a log-frequency Bloom filter.

Counts of single words are exact.  Counts of word pairs are quantised to
levels, each a constant factor above the last, and a pair is put into a Bloom
filter once for every level it reaches.  Its count is then read back by asking
for level after level until one is missing.

The filter and the word counts lie in segments of bounded size, dealt by hash;
a larger corpus has more of them.  A small model is sent to all workers.  A
larger one stays where it is: documents are tied up in bundles, each bundle sends
every segment the different words and pairs that it wants to know about, and gets
their counts back.  Both ways ask the same filter, so the scores are the same.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from clickmart.config import stored
from clickmart.llm.texts import TEXT, slices, text_fields, texts_of

# The end of a text counts as a word; it also stands before the next text's
# first word.  Only empty byte strings have this hash.
END = 0
MIX = np.uint64(0x9E3779B97F4A7C15)
PROBES = 6
BITS_PER_ENTRY = 12
FLUSH_WORDS = 1 << 21
BYTES_PER_WORD = 6
BUNDLE_BYTES, BUNDLE_ROWS = 8 << 20, 1 << 14
WORDS, PAIRS = 0, 1


@dataclass(frozen=True)
class Settings:
    """``pair_weight`` is the share of probability that the pair count gets
    when the word before is known; ``step`` is the ratio of two levels.  A
    segment covers about ``segment_words`` words of the corpus, and models of up
    to ``broadcast_bytes`` are sent to all workers."""

    pair_weight: float = 0.6
    step: float = 2**0.5
    segment_words: int = 1 << 21
    broadcast_bytes: int = 8 << 20


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words, lower-cased in A-Z, each text followed by
    its end; and where each text starts.

    Spark gives all its Python workers the same hash seed.
    """
    if os.environ.get("PYTHONHASHSEED", "random") == "random":
        raise RuntimeError("word hashes need the same PYTHONHASHSEED in all workers")
    words: list[bytes] = []
    starts = []
    for text in texts:
        starts.append(len(words))
        words += text.encode().lower().split()
        words.append(b"")
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), np.array(starts, np.int64)


def before(values: np.ndarray) -> np.ndarray:
    """Each word's predecessor; that of the first is an end like the last."""
    return np.concatenate((values[-1:], values[:-1]))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of each word pair, different from the words' own."""
    mixed = ((first ^ (first >> np.uint64(29))) + np.uint64(1)) * MIX + second
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(29))


def keys_of(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words and of the pairs that end in them.  The leading
    ``bits`` of a hash name its segment; of a pair, 32 more are enough."""
    return words, pair_hashes(before(words), words) >> np.uint64(32 - bits)


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as steps from one to the next.  All first bytes come first,
    then all second ones: the high bytes are zero and take no room compressed."""
    steps = np.diff(keys, prepend=keys.dtype.type(0))
    return steps.view(np.uint8).reshape(len(keys), -1).T.tobytes()


def unpacked(kind: int, data: bytes) -> np.ndarray:
    width = 8 if kind == WORDS else 4
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T)
    return np.cumsum(steps.view(f"<u{width}").ravel(), dtype=f"<u{width}")


def by_segment(kind: int, keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice, bytes]]:
    """Segments of sorted keys: number, place among the keys, and the keys as
    they travel."""
    width = 64 if kind == WORDS else 32 + bits
    segments = (keys >> np.uint64(width - bits)).astype(np.int64)
    numbers, starts = np.unique(segments, return_index=True)
    for number, start, end in zip(numbers.tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]):
        part = keys[start:end]
        yield number, slice(start, end), packed(part if kind == WORDS else part.astype("<u4"))


def positions(keys: np.ndarray, level: int, probe: int, bits: np.uint64) -> np.ndarray:
    """The filter bit that a probe looks at for a pair at a level."""
    turn = np.uint64((level + 1) * int(MIX) % (1 << 64))
    mixed = (keys + turn) * np.uint64(0xC2B2AE3D27D4EB4F)
    step = (mixed >> np.uint64(17)) | np.uint64(1)
    mixed = (mixed ^ (mixed >> np.uint64(31))) + np.uint64(probe) * step
    return (mixed ^ (mixed >> np.uint64(33))) % bits


def build_filter(keys: np.ndarray, counts: np.ndarray, step: float) -> bytes:
    """Bloom filter of one segment's pairs, at all levels that they reach."""
    levels = 1 + np.floor(np.log(counts) / np.log(step) + 1e-9).astype(np.int64)
    bits = np.zeros(max(64, -(-int(levels.sum()) * BITS_PER_ENTRY // 8) * 8), bool)
    for level in range(int(levels.max())):
        reached = keys[levels > level].astype(np.uint64)
        for probe in range(PROBES):
            bits[positions(reached, level, probe, np.uint64(len(bits)))] = True
    return np.packbits(bits, bitorder="little").tobytes()


def levels_of(keys: np.ndarray, segment: bytes) -> np.ndarray:
    """Level of each pair by repeated probes, 0 for pairs never seen."""
    bits = np.frombuffer(segment, np.uint8)
    keys = keys.astype(np.uint64)
    found = np.zeros(len(keys), np.uint8)
    left = np.arange(len(keys))
    while len(left):
        level = int(found[left[0]])
        for probe in range(PROBES):
            bit = positions(keys[left], level, probe, np.uint64(8 * len(bits)))
            left = left[bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1]
        found[left] += 1
    return found


def look_up(kind: int, wanted: bytes, keys: bytes, values: bytes) -> np.ndarray:
    """Counts of words, or levels of pairs, in a segment of the model."""
    asked = unpacked(kind, wanted)
    if kind == PAIRS:
        return levels_of(asked, keys)
    known = np.frombuffer(keys, "<u8")
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    return np.where(known[at] == asked, np.frombuffer(values, "<i8")[at], 0)


@dataclass
class LanguageModel:
    """``segments`` holds the words' hashes and counts, and the pairs' filter;
    there are ``2 ** bits`` of each kind."""

    tokens: int
    types: int
    size: int
    bits: int
    segments: DataFrame
    settings: Settings


def learn(docs: DataFrame, settings: Settings = Settings()) -> LanguageModel:
    """Count the words and word pairs of all texts of ``docs``, whole texts of
    any length.  NULL and empty texts consist of their end alone."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(24, max(3, math.ceil(math.log2(1 + size / BYTES_PER_WORD / settings.segment_words))))

    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        rows = []
        for kind, keys in enumerate(keys_of(np.concatenate(found), bits)):
            keys, counts = np.unique(keys, return_counts=True)
            rows += [(kind, number, part, counts[at].astype("<u4").tobytes()) for number, at, part in by_segment(kind, keys, bits)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["kind", "segment", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for part in (p for batch in batches for p in slices(batch)):
            found.append(word_hashes(texts_of(part, "text"))[0])
            size += len(found[-1])
            if size >= FLUSH_WORDS:
                yield counted(found)
                found, size = [], 0
        if found:
            yield counted(found)

    def add_up(segment: pd.DataFrame) -> pd.DataFrame:
        kind, number = int(segment["kind"].iloc[0]), int(segment["segment"].iloc[0])
        keys = np.concatenate([unpacked(kind, k) for k in segment["keys"]])
        counts = np.frombuffer(b"".join(segment["counts"]), "<u4")
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order].astype(np.int64)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts = keys[starts], np.add.reduceat(counts, starts)
        if kind == WORDS:
            row = [kind, number, keys.tobytes(), counts.tobytes(), int(counts.sum()), len(keys)]
        else:
            row = [kind, number, build_filter(keys, counts, settings.step), b"", 0, 0]
        return pd.DataFrame([row], columns=["kind", "segment", "keys", "counts", "tokens", "types"])

    counts = docs.select("text").mapInArrow(run, "kind BIGINT, segment BIGINT, keys BINARY, counts BINARY")
    schema = "kind BIGINT, segment BIGINT, keys BINARY, counts BINARY, tokens BIGINT, types BIGINT"
    segments = stored(counts.groupBy("kind", "segment").applyInPandas(add_up, schema), "language-model")
    length = F.octet_length("keys") + F.octet_length("counts")
    tokens, types, size = segments.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types", length)]).first()
    return LanguageModel(tokens, types, size, bits, segments, settings)


Find = Callable[[int, np.ndarray], np.ndarray]


def score_texts(texts: list[str], find: Find, model: tuple[int, int, int, Settings]) -> list[np.ndarray]:
    """Tokens, known tokens, base score and score of each text.

    After a known word, a word's probability is the weighted mean of its own and
    of the pair's share of the word before.
    """
    tokens, types, bits, settings = model
    found, starts = word_hashes(texts)
    values = []
    for kind, keys in enumerate(keys_of(found, bits)):
        different, place = np.unique(keys, return_inverse=True)
        values.append(find(kind, different)[place])
    count, level = values[0], values[1].astype(np.float64)
    history = before(count)
    single = (count + 1) / (tokens + types + 1)
    joint = np.where(level > 0, settings.step ** (level - 1), 0.0) / np.maximum(history, 1)
    mixed = (1 - settings.pair_weight) * single + settings.pair_weight * np.minimum(joint, 1.0)
    with_pairs = np.log10(np.where(history > 0, mixed, single))
    sizes = np.diff(np.append(starts, len(found)))
    known = np.add.reduceat(count > 0, starts, dtype=np.int64)
    return [sizes, known, np.add.reduceat(np.log10(single), starts), np.add.reduceat(with_pairs, starts)]


FIELDS = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"


def bundles(rows: DataFrame) -> DataFrame:
    """Tie rows up: each column becomes a list, and ``_bundle`` numbers them."""
    schema = StructType([StructField(f.name, ArrayType(f.dataType)) for f in rows.schema])

    def tied(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [pa.concat_arrays(c) for c in zip(*(p.columns for p in parts))]
        ends = pa.array([0, len(columns[0])], pa.int32())
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, c) for c in columns], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, count = [], 0, 0
        for part in (p for batch in batches for p in slices(batch)):
            parts.append(part)
            size += part.nbytes
            count += part.num_rows
            if size >= BUNDLE_BYTES or count >= BUNDLE_ROWS:
                yield tied(parts)
                parts, size, count = [], 0, 0
        if parts:
            yield tied(parts)

    return stored(rows.mapInArrow(run, schema).withColumn("_bundle", F.monotonically_increasing_id()), "bundles")


def _answers(tied: DataFrame, model: LanguageModel) -> DataFrame:
    """What the model knows of each bundle's words and pairs."""
    bits = model.bits

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, texts in zip(batch.column("_bundle").to_pylist(), batch.column(TEXT)):
                rows = []
                words = word_hashes([t or "" for t in texts.as_py()])[0]
                for kind, keys in enumerate(keys_of(words, bits)):
                    rows += [(bundle, kind, number, part) for number, _, part in by_segment(kind, np.unique(keys), bits)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["_bundle", "kind", "segment", "wanted"])

    def answer(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found = []
        for kind, wanted in zip(asked["kind"], asked["wanted"]):
            if len(known):
                values = look_up(kind, wanted, known["keys"].iloc[0], known["counts"].iloc[0])
            else:
                values = np.zeros(len(wanted) // (8 if kind == WORDS else 4))
            found.append(values.astype("<i8" if kind == WORDS else np.uint8).tobytes())
        return asked[["_bundle", "kind", "segment"]].assign(found=found)

    probes = tied.select("_bundle", TEXT).mapInArrow(ask, "_bundle BIGINT, kind BIGINT, segment BIGINT, wanted BINARY")
    schema = "_bundle BIGINT, kind BIGINT, segment BIGINT, found BINARY"
    by_part = probes.groupBy("kind", "segment").cogroup(model.segments.groupBy("kind", "segment"))
    return by_part.applyInPandas(answer, schema).groupBy("_bundle").agg(
        F.array_sort(F.collect_list(F.struct("kind", "segment", "found"))).alias("_answers")
    )


def scores(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and, for every row, ``n_tokens``, ``n_known``
    (tokens seen in training), ``base_score`` (sum of the log10 add-one
    probabilities of its words) and ``score`` (the same with word pairs).

    NULL and empty texts consist of their end alone; texts of any length are
    scored whole.
    """
    numbers = model.tokens, model.types, model.bits, model.settings
    if model.size <= model.settings.broadcast_bytes:
        table = {(r["kind"], r["segment"]): (bytes(r["keys"]), bytes(r["counts"])) for r in model.segments.collect()}
        shared = docs.sparkSession.sparkContext.broadcast(table)

        def find(kind: int, keys: np.ndarray) -> np.ndarray:
            values = np.zeros(len(keys), np.int64)
            for number, at, wanted in by_segment(kind, keys, numbers[2]):
                if (kind, number) in shared.value:
                    values[at] = look_up(kind, wanted, *shared.value[kind, number])
            return values

        return text_fields(docs, text, list(keep), FIELDS, lambda: lambda texts: score_texts(texts, find, numbers))

    added = StructType.fromDDL(FIELDS)
    kept = [c for c in keep if c not in added.names]
    tied = bundles(docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(TEXT)))
    schema = StructType([StructField(f.name, f.dataType.elementType) for f in tied.schema.fields[: len(kept)]] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                texts = [t or "" for t in part.column(TEXT).flatten().to_pylist()]
                answers = part.column("_answers").to_pylist()[0]
                values = {
                    WORDS: np.frombuffer(b"".join(a["found"] for a in answers if a["kind"] == WORDS), "<i8"),
                    PAIRS: np.frombuffer(b"".join(a["found"] for a in answers if a["kind"] == PAIRS), np.uint8),
                }
                # The answers come in the order of the sorted keys.
                found = score_texts(texts, lambda kind, keys: values[kind], numbers)
                columns = [part.column(c).flatten() for c in kept] + [pa.array(v) for v in found]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return tied.join(_answers(tied, model), "_bundle").mapInArrow(run, schema)
