"""Byte-level BPE by tree reduction.

A text is halved until the pieces are small.  Each piece is encoded on its
own, and neighbours are joined by encoding a window around the seam again.
The window grows on both sides until its ends are places where every text
splits, so the tokens outside it are the same as in one pass over the whole.

Such a place is the gap between a word character and a following space or
line feed: no alternative of the split pattern matches across it, and the
pattern never looks back, so the matches on either side do not depend on the
other side.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from clickmart.llm.texts import text_fields

# Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GAP = re.compile(r"\w(?=[ \n])")
LEAF_CHARS = 2048
WINDOW_CHARS = 32


@functools.lru_cache(maxsize=4)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: a base64 token and its rank on each line."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def last_gap(text: str, start: int, end: int) -> int:
    """The start of the window before a seam at ``end``: the last gap of
    ``text[start:end]``, looked for in growing windows; ``start`` if none."""
    size = WINDOW_CHARS
    while True:
        low = max(start, end - size)
        found = [m.end() for m in GAP.finditer(text, low, end)]
        if found:
            return found[-1]
        if low == start:
            return start
        size *= 4


def first_gap(text: str, start: int, end: int) -> int:
    """The end of the window after a seam at ``start``; ``end`` if no gap."""
    size = WINDOW_CHARS
    while True:
        high = min(end, start + size)
        found = GAP.search(text, start, high)
        if found:
            return found.end()
        if high == end:
            return end
        size *= 4


def encode(text: str, bpe: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Token ids of ``text``, equal to encoding it in one pass."""

    def join(left: list[int], right: list[int], start: int, seam: int, end: int) -> list[int]:
        low, high = last_gap(text, start, seam), first_gap(text, seam, end)
        old_left = len(bpe.encode_ordinary(text[low:seam]))
        old_right = len(bpe.encode_ordinary(text[seam:high]))
        del left[len(left) - old_left :]
        left += bpe.encode_ordinary(text[low:high])
        left += right[old_right:]
        return left

    def tree(start: int, end: int) -> list[int]:
        if end - start <= leaf_chars:
            return bpe.encode_ordinary(text[start:end])
        seam = (start + end) // 2
        return join(tree(start, seam), tree(seam, end), start, seam, end)

    return tree(0, len(text))


def decode(ids: list[int], bpe: tiktoken.Encoding, leaf_tokens: int = LEAF_CHARS) -> bytes:
    """Bytes of the ids, concatenated up the tree."""
    if len(ids) <= leaf_tokens:
        return bpe.decode_bytes(ids)
    half = len(ids) // 2
    return decode(ids[:half], bpe, leaf_tokens) + decode(ids[half:], bpe, leaf_tokens)


def encoded(docs: DataFrame, ranks_path: str, text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``n_tokens`` and ``token_ids`` of every row.
    NULL and empty texts have no tokens."""

    def compute():
        bpe = encoding(ranks_path)

        def work(texts):
            ids = [encode(t, bpe) for t in texts]
            return [[len(i) for i in ids], ids]

        return work

    return text_fields(docs, text, list(keep), "n_tokens BIGINT, token_ids ARRAY<INT>", compute)


def with_token_counts(docs: DataFrame, ranks_path: str, column: str, text: str = "text") -> DataFrame:
    """``docs`` with all its columns and the number of tokens of every text in ``column``."""

    def compute():
        bpe = encoding(ranks_path)
        return lambda texts: [[len(encode(t, bpe)) for t in texts]]

    return text_fields(docs, text, docs.columns, f"`{column}` BIGINT", compute)


def round_trip(docs: DataFrame, ranks_path: str, text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``n_tokens`` and two digests of every row:
    ``ids_sha256`` of the ids as little-endian unsigned 32-bit integers and
    ``decoded_sha256`` of the bytes that decoding them gives."""

    def compute():
        bpe = encoding(ranks_path)

        def work(texts):
            ids = [encode(t, bpe) for t in texts]
            return [
                [len(i) for i in ids],
                [hashlib.sha256(np.array(i, "<u4").tobytes()).hexdigest() for i in ids],
                [hashlib.sha256(decode(i, bpe)).hexdigest() for i in ids],
            ]

        return work

    return text_fields(docs, text, list(keep), "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING", compute)
