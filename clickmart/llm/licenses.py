"""Finding license notices in texts.

Known notices are short templates.  A text is covered with overlapping windows,
each a little longer than the templates of its size class.  Windows and templates
are sets of word shingles, and both are represented by their smallest hashes under
several hash functions.  Each of these is a band of its own: a window that agrees
with a template in any of them becomes a candidate.

A band agrees with the probability of the sets' Jaccard similarity.  That has a
lower bound for windows that hold enough of a template, from which follows how
many bands it takes to miss one notice in ``1 / Matching.miss`` at most.

Candidates are then compared exactly: the share of the template's shingles that
the window contains must reach the limit.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.notices import NOTICES
from clickmart.llm.texts import text_fields

TOKEN = re.compile(r"\w+")
STEP = np.uint64(0x9E3779B97F4A7C15)

# Templates whose sizes differ by less than this share the same windows.
CLASS_RATIO = 1.3
SLOTS = 1 << 16


@dataclass(frozen=True)
class Matching:
    """``containment`` is the least share of a template's shingles, of
    ``shingle_words`` words each, that a notice must have.  ``miss`` is the
    highest probability that such a notice is overlooked."""

    shingle_words: int = 5
    containment: float = 0.8
    miss: float = 1e-6


class Template:
    """A notice and its shingles."""

    def __init__(self, name: str, text: str, how: Matching):
        self.name = name
        words = TOKEN.findall(text.lower())
        self.size = min(how.shingle_words, len(words))
        self.shingles = {tuple(words[i : i + self.size]) for i in range(len(words) - self.size + 1)}
        self.needed = math.ceil(how.containment * len(self.shingles))
        self.hashes = rolled([hash(w) for w in words], self.size)


def rolled(hashes: list[int] | np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every run of ``size`` words."""
    words = np.asarray(hashes, np.int64).view(np.uint64)
    total = words
    for i in range(1, size):
        total = total[:-1] * STEP + words[i:]
    return total ^ (total >> np.uint64(31))


def hashed(shingles: np.ndarray, band: int) -> np.ndarray:
    """The shingles under the hash function of a band."""
    salt = np.uint64((band + 1) * 0xD6E8FEB86659FD93 % (1 << 64))
    mixed = (shingles ^ salt) * STEP
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)


class Windows:
    """Windows for templates of similar size, and the templates' bands.

    A window starts every ``stride`` shingles and has ``length`` of them: enough
    to hold a template wherever it starts, with a few words put in.
    """

    def __init__(self, templates: list[Template], how: Matching):
        largest = max(len(t.shingles) for t in templates)
        self.stride = max(1, largest // 4)
        spare = max(len(t.shingles) - t.needed for t in templates)
        self.blocks = -(-(largest + spare + self.stride - 1) // self.stride)
        self.length = self.blocks * self.stride
        # A window that holds just enough of a template, and nothing twice.
        similar = min(t.needed / (self.length + len(t.shingles) - t.needed) for t in templates)
        self.bands = 1 if similar == 1 else math.ceil(math.log(how.miss) / math.log(1 - similar))
        self.owners: list[dict[int, list[Template]]] = []
        self.slots = np.zeros((self.bands, SLOTS), bool)
        for band in range(self.bands):
            owners: dict[int, list[Template]] = {}
            for t in templates:
                owners.setdefault(int(hashed(t.hashes, band).min()), []).append(t)
            self.owners.append(owners)
            self.slots[band][[value % SLOTS for value in owners]] = True
        for t in templates:
            t.windows = self

    def agreeing(self, values: np.ndarray, band: int):
        """Templates and first shingles of windows that agree in a band."""
        blocks = np.minimum.reduceat(values, np.arange(0, len(values), self.stride))
        least = blocks.copy()
        for i in range(1, min(self.blocks, len(blocks))):
            np.minimum(least[:-i], blocks[i:], out=least[:-i])
        for at in np.flatnonzero(self.slots[band][least % np.uint64(SLOTS)]).tolist():
            for t in self.owners[band].get(int(least[at]), ()):
                yield t, at * self.stride


class Scanner:
    def __init__(self, notices: list[tuple[str, str]], how: Matching):
        self.templates = [Template(n, t, how) for n, t in notices if TOKEN.search(t)]
        classes: dict[int, dict[int, list[Template]]] = {}
        for t in self.templates:
            size_class = round(math.log(len(t.shingles), CLASS_RATIO))
            classes.setdefault(t.size, {}).setdefault(size_class, []).append(t)
        self.windows = {size: [Windows(ts, how) for ts in by_class.values()] for size, by_class in classes.items()}

    def candidates(self, words: list[str]) -> set[tuple[Template, int]]:
        """Templates and first shingles of windows that agree in any band."""
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        found = set()
        for size, windows in self.windows.items():
            if len(words) < size:
                continue
            shingles = rolled(hashes, size)
            for band in range(max(w.bands for w in windows)):
                values = hashed(shingles, band)
                for w in windows:
                    if band < w.bands:
                        found.update(w.agreeing(values, band))
        return found

    def scan(self, texts: list[str]) -> list[list[tuple]]:
        """For each text, ``(name, first word, words, containment)`` of each
        notice found.  The texts are scanned as one stream of words with an
        empty word after each, which no notice contains."""
        words: list[str] = []
        begins = []
        for text in texts:
            begins.append(len(words))
            words += TOKEN.findall(text.lower())
            words.append("")
        found: list[dict] = [{} for _ in texts]
        for t, start in self.candidates(words):
            span = range(start, min(start + t.windows.length, len(words) - t.size + 1))
            by_text: dict[int, list[int]] = {}
            for i in span:
                if tuple(words[i : i + t.size]) in t.shingles:
                    by_text.setdefault(bisect_right(begins, i) - 1, []).append(i)
            for text, at in by_text.items():
                held = len({tuple(words[i : i + t.size]) for i in at})
                if held >= t.needed:
                    first, share = at[0] - begins[text], held / len(t.shingles)
                    place = (t.name, first, at[-1] + t.size - at[0])
                    found[text][place] = max((share, held, at), found[text].get(place, (0.0,)))
        return [_without_overlaps(_without_variants(f)) for f in found]


def _without_variants(found: dict[tuple, tuple]) -> list[tuple]:
    """Leave out finds whose words mostly fit another license better, such as
    another version of the same notice."""
    kept = []
    best: dict[int, dict[str, int]] = {}
    for (name, *_), (_, held, at) in found.items():
        for i in at:
            here = best.setdefault(i, {})
            here[name] = max(held, here.get(name, 0))
    for place, (share, held, at) in found.items():
        better = sum(any(h > held and name != place[0] for name, h in best[i].items()) for i in at)
        if 2 * better <= len(at):
            kept.append((*place, share))
    return kept


def _without_overlaps(found) -> list[tuple]:
    """Of overlapping finds of one license, the fullest and longest."""
    kept: list[tuple] = []
    for name, first, length, share in sorted(found, key=lambda f: (f[0], -f[3], -f[2], f[1])):
        if all(k[0] != name or first >= k[1] + k[2] or k[1] >= first + length for k in kept):
            kept.append((name, first, length, share))
    return sorted(kept, key=lambda f: (f[1], f[0]))


def license_notices(
    docs: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    how: Matching = Matching(),
    text: str = "text",
    keep: tuple = ("doc_id",),
) -> DataFrame:
    """One row for each notice found: the ``keep`` columns, ``license``,
    ``first_word`` (counted from 0), ``n_words`` and ``containment``.

    Texts without a notice, empty and NULL ones among them, give no row.  Texts
    of any length are searched whole.
    """

    def compute():
        scanner = Scanner(notices, how)

        def work(texts):
            rows = scanner.scan(texts)
            names = ("license", "first_word", "n_words", "containment")
            return [[[dict(zip(names, r)) for r in found] for found in rows]]

        return work

    fields = "_found ARRAY<STRUCT<license: STRING, first_word: INT, n_words: INT, containment: DOUBLE>>"
    found = text_fields(docs, text, list(keep), fields, compute)
    return found.select(*keep, F.inline("_found"))
