"""Quality rules: how much of a text repeats itself.

Word n-grams are compared by rolling hashes: the hash of ``n`` words is the
hash of its first ``n - 1`` words times a constant plus the next word's hash,
so one pass per length covers all positions.  Every character inside an n-gram
found at least twice, or on a line seen before, counts as repeated.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from clickmart.llm.texts import WORD, keep_where, text_fields

SYMBOL = re.compile(r"[#*$%&|<>]")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

FIELDS = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,"
    " repeated_line_share DOUBLE, worst_ngram_share DOUBLE, base_failed BOOLEAN, kept BOOLEAN"
)


@dataclass(frozen=True)
class Rules:
    """Limits of a text worth keeping.

    ``repeated_share`` maps an n-gram length in words to the largest share of
    the text's word characters that repeated n-grams of that length may cover;
    shorter n-grams recur naturally and get more room.
    """

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    max_line_share: float = 0.4
    repeated_share: dict[int, float] = field(
        default_factory=lambda: {5: 0.45, 6: 0.43, 7: 0.41, 8: 0.40, 9: 0.39, 10: 0.38}
    )


def repeated_starts(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Those of ``starts`` whose hash occurs at least twice."""
    order = np.argsort(hashes[starts])
    ranked = hashes[starts][order]
    equal = ranked[1:] == ranked[:-1]
    repeated = np.zeros(len(starts), bool)
    repeated[order[1:][equal]] = True
    repeated[order[:-1][equal]] = True
    return starts[repeated]


def covered(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which words lie in the n-grams that begin at ``starts``."""
    edges = np.zeros(words + 1, np.int64)
    edges[starts] += 1
    edges[starts + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def measure(text: str, rules: Rules) -> tuple:
    """The values of ``FIELDS`` for one text."""
    words = WORD.findall(text)
    n = len(words)
    sizes = np.fromiter(map(len, words), np.int64, n)
    chars = int(sizes.sum())
    seen: set[str] = set()
    dup_lines = dup_chars = 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
            dup_chars += sum(map(len, WORD.findall(line)))
        elif WORD.search(line):
            seen.add(line)
    repeat_words, worst, over = 0, 0.0, False
    rolled = hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    lengths = sorted({rules.window_words, *rules.repeated_share})
    starts = None
    for length in range(2, lengths[-1] + 1):
        if n <= length:
            break
        rolled = rolled[:-1] * MULTIPLIER + hashes[length - 1 :]
        if length not in lengths:
            continue
        # A repeated n-gram begins with repeated shorter ones.
        starts = np.arange(len(rolled)) if starts is None else starts[starts < len(rolled)]
        starts = repeated_starts(rolled, starts)
        if not len(starts):
            break
        inside = covered(starts, length, n)
        if length == rules.window_words:
            repeat_words = int(inside.sum())
        if length in rules.repeated_share:
            share = float(sizes[inside].sum()) / chars
            worst = max(worst, share)
            over |= share > rules.repeated_share[length]
    line_share = dup_chars / chars if chars else 0.0
    failed = n < rules.min_words or 100 * repeat_words > rules.max_window_percent * n
    kept = not failed and not over and line_share <= rules.max_line_share
    symbols = len(SYMBOL.findall(text))
    return n, chars, symbols, dup_lines, repeat_words, line_share, worst, failed, kept


def repetition_report(docs: DataFrame, rules: Rules = Rules(), text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, the counts, shares and verdict of every row.

    NULL and empty texts have no words, so they fail the word minimum.
    """

    def compute():
        return lambda texts: list(zip(*(measure(t, rules) for t in texts)))

    return text_fields(docs, text, list(keep), FIELDS, compute)


def without_repetitive(docs: DataFrame, rules: Rules = Rules(), text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text the rules keep, all columns unchanged."""
    return keep_where(docs, text, lambda: lambda texts: [measure(t, rules)[-1] for t in texts])
