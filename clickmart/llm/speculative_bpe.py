"""Byte-pair encoding that guesses first and merges only where the guess fails.

The guess cuts each word into the longest tokens from the left.  Merging would
give the same tokens exactly if no merge across a seam comes before the merges
that build the tokens beside it, and that can be looked up for all seams at once.
Words with a seam that fails are merged as the tokenizer file says, rank by rank.

Words recur, so each task remembers the tokens of those it has seen.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterable

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from clickmart.llm.texts import text_fields

# Split pattern of byte-level tokenizer files.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_MERGE = np.int64(1) << 40
# No byte, read as a character, equals it.
BETWEEN_WORDS = "Ā"
MEMO_WORDS = 400_000
LONGEST_MEMO_WORD = 100


def byte_characters() -> dict[str, int]:
    """The characters that tokenizer files write for the 256 bytes: visible
    Latin-1 characters stand for themselves, the rest for those from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def id_bytes(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Cut a row of ids into pieces of the given sizes, as 32-bit integers."""
    flat = ids.astype("<u4").tobytes()
    ends = (4 * np.cumsum(sizes)).tolist()
    return [flat[start:end] for start, end in zip([0, *ends[:-1]], ends)]


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file.

    ``rank``, ``left`` and ``right`` tell for each token which merge makes it and
    from what; single bytes have the rank -1.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        as_byte = byte_characters()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        size = 1 + max([*ids.values(), *self.special.values()])
        self.tokens = [b""] * size
        for token, number in ids.items():
            self.tokens[number] = bytes(map(as_byte.__getitem__, token))
        for token, number in self.special.items():
            self.tokens[number] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in as_byte.items():
            self.byte_ids[byte] = ids[character]

        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        first, second = (np.array([ids[m[i]] for m in merges], np.int64) for i in (0, 1))
        self.made = np.array([ids[a + b] for a, b in merges], np.int64)
        order = np.argsort(first * size + second)
        self.pairs, self.ranks = (first * size + second)[order], order
        self.left, self.right = np.arange(size), np.arange(size)
        self.rank = np.full(size, -1)
        self.left[self.made], self.right[self.made], self.rank[self.made] = first, second, np.arange(len(merges))
        if len(np.unique(self.made)) < len(merges) or (np.maximum(self.rank[first], self.rank[second]) >= self.rank[self.made]).any():
            raise ValueError(f"{path}: every merge must make a new token from earlier ones")

        self.longest = ahocorasick.Automaton()
        for number in ids.values():
            self.longest.add_word(self.tokens[number].decode("latin-1"), number)
        self.longest.make_automaton()

    def merge_ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens, ``NO_MERGE`` if none."""
        wanted = first * len(self.tokens) + second
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_MERGE)

    def compatible(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves the seam between each two tokens open.

        Go back in time from the finished tokens: the one made last falls into
        its parts, of which the one at the seam counts.  The two pieces at the
        seam would have merged if their merge ranks before the merges that took
        them away.  Of equal merges the left one comes first.
        """
        result = np.ones(len(first), bool)
        open_seams = np.arange(len(first))
        first_ends = second_ends = np.full(len(first), NO_MERGE)
        while len(open_seams):
            rank = self.merge_ranks(first, second)
            merged = (rank < first_ends) & (rank <= second_ends) & (rank < NO_MERGE)
            result[open_seams[merged]] = False
            made_first, made_second = self.rank[first], self.rank[second]
            undo_first = made_first > made_second
            first_ends = np.where(undo_first, made_first, first_ends)
            second_ends = np.where(undo_first, second_ends, made_second)
            first = np.where(undo_first, self.right[first], first)
            second = np.where(undo_first, second, self.left[second])
            on = ~merged & (np.maximum(made_first, made_second) >= 0)
            open_seams, first, second = open_seams[on], first[on], second[on]
            first_ends, second_ends = first_ends[on], second_ends[on]
        return result

    def merged(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word by merging: in every round, each word merges its
        pair of the lowest rank wherever it stands, from the left."""
        tokens = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        finished = []
        while len(tokens):
            rank = np.append(self.merge_ranks(tokens[:-1], tokens[1:]), NO_MERGE)
            rank[:-1][word[:-1] != word[1:]] = NO_MERGE
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            done = lowest == NO_MERGE
            finished.append((word[done], tokens[done]))
            merge = (rank == lowest) & ~done
            # In a run of equal tokens, pairs overlap: take every other one.
            places = np.arange(len(merge))
            run_start = np.maximum.accumulate(np.where(merge & ~np.append(False, merge[:-1]), places, 0))
            merge &= (places - run_start) % 2 == 0
            tokens[merge] = self.made[rank[merge]]
            stay = ~done & ~np.append(False, merge[:-1])
            tokens, word = tokens[stay], word[stay]
        word, tokens = (np.concatenate(c) for c in zip(*finished))
        return id_bytes(tokens[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words)))


class Encoder:
    """Encodes and decodes texts, and counts the words it had to merge."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        special = sorted(self.vocabulary.special, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.memo: dict[str, bytes] = {}
        self.guessed = self.merged = 0

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Token ids of words without repeats, as 32-bit integers."""
        raw = [w.encode() for w in words]
        joined = BETWEEN_WORDS.join(w.decode("latin-1") for w in raw)
        found = np.array(list(self.vocabulary.longest.iter_long(joined)), np.int64).reshape(-1, 2)
        last, tokens = found[:, 0], found[:, 1]
        ends = np.cumsum([len(w) + 1 for w in raw]) - 1
        word = np.searchsorted(ends, last)
        inside = word[1:] == word[:-1]
        failed = np.zeros(len(words), bool)
        failed[word[1:][inside][~self.vocabulary.compatible(tokens[:-1][inside], tokens[1:][inside])]] = True
        ids = id_bytes(tokens, np.bincount(word, minlength=len(words)))
        wrong = np.flatnonzero(failed)
        self.guessed += len(words) - len(wrong)
        self.merged += len(wrong)
        if len(wrong):
            for at, exact in zip(wrong, self.vocabulary.merged([raw[i] for i in wrong])):
                ids[at] = exact
        return dict(zip(words, ids))

    def _plain(self, texts: list[str]) -> list[bytes]:
        split = [SPLIT.findall(t) for t in texts]
        new = list(set().union(*split).difference(self.memo))
        if new:
            if len(self.memo) > MEMO_WORDS:
                self.memo = {}
                new = list(set().union(*split))
            self.memo |= self._learn(new)
        found = [b"".join(map(self.memo.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST_MEMO_WORD:
                del self.memo[word]
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text.  Special tokens written in a text count as
        such, as the tokenizer file has them."""
        rows, parts, ids = [], [], [b""] * len(texts)
        for row, text in enumerate(texts):
            at = 0
            for match in self.special.finditer(text) if self.special else ():
                rows += [row, row]
                parts += [text[at : match.start()], match.group()]
                at = match.end()
            if at == 0:
                continue
            rows.append(row)
            parts.append(text[at:])
        with_special = set(rows)
        for row, found in enumerate(self._plain(["" if r in with_special else t for r, t in enumerate(texts)])):
            ids[row] = found
        if parts:
            special = self.vocabulary.special
            plain = self._plain(["" if p in special else p for p in parts])
            for row, part, found in zip(rows, parts, plain):
                ids[row] += np.array([special[part]], "<u4").tobytes() if part in special else found
        return [np.frombuffer(i, "<u4") for i in ids]

    def decode(self, ids: Iterable[int]) -> str:
        """Text of token ids; bytes that are no UTF-8 give replacement characters."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encoded(docs: DataFrame, path: str, text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``n_tokens`` and ``token_ids`` of every row, by the
    tokenizer file ``path``.  NULL and empty texts have no tokens; texts of any
    length are encoded whole."""

    def work(texts):
        ids = encoder(path).encode(texts)
        return [[len(i) for i in ids], ids]

    return text_fields(docs, text, list(keep), "n_tokens BIGINT, token_ids ARRAY<INT>", lambda: work)


def round_trip(docs: DataFrame, path: str, text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``n_tokens`` and two digests of every row:
    ``ids_sha256`` of the ids in decimal with commas between them, and
    ``decoded_sha256`` of the text decoded from them, in UTF-8.  NULL texts count
    as empty."""

    def compute():
        bpe = encoder(path)
        decimal = [str(i) for i in range(len(bpe.vocabulary.tokens))]

        def work(texts):
            ids = [i.tolist() for i in bpe.encode(texts)]
            return [
                [len(i) for i in ids],
                [hashlib.sha256(",".join(map(decimal.__getitem__, i)).encode()).hexdigest() for i in ids],
                [hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids],
            ]

        return work

    return text_fields(docs, text, list(keep), "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING", compute)
