"""Token counts that follow edits.

Each document keeps a segment tree: its leaves are stretches of text that end
where every text splits into tokens, with their lengths and token counts, and
each inner node holds the sums of its two children.  An edit re-encodes only
the leaves it touches, together with a neighbour if the edit removed the split
between them, and updates the sums on the way up.  Leaves can be kept in a table,
from which a later run goes on when more edits arrive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.bpe import GAP, encoding
from clickmart.llm.texts import slices, text_fields

LEAF_CHARS = 512
LEAVES = "array<struct<chars: int, tokens: int>>"
EDITS = "array<struct<start: int, end: int, new: string>>"
Edit = tuple[int, int, str]
# Personal data and secrets, and what takes their place.
PRIVATE = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)|(?P<key>\bAKIA[0-9A-Z]{16}\b)|(?P<card>\b\d{13,19}\b)"
)


class CountTree:
    """Leaves of a text and the sums of their lengths and token counts.

    ``known`` are the ``sizes`` of an earlier tree of the same text, which is
    then not encoded again.
    """

    def __init__(
        self, text: str, bpe: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS, known: Sequence[tuple[int, int]] = ()
    ):
        self.bpe = bpe
        self.encoded_chars = 0
        self.leaves = []
        start = 0
        for chars, _ in known:
            self.leaves.append(text[start : start + chars])
            start += chars
        while start < len(text) or not self.leaves:
            gap = GAP.search(text, start + leaf_chars)
            end = gap.end() if gap else len(text)
            self.leaves.append(text[start:end])
            start = end
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.chars = [0] * (2 * self.width)
        self.tokens = [0] * (2 * self.width)
        for i, leaf in enumerate(self.leaves):
            self.chars[self.width + i] = len(leaf)
            self.tokens[self.width + i] = known[i][1] if i < len(known) else self._count(leaf)
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def sizes(self) -> list[tuple[int, int]]:
        """Length and token count of each leaf that is not empty."""
        return [(len(leaf), self.tokens[self.width + i]) for i, leaf in enumerate(self.leaves) if leaf]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _count(self, text: str) -> int:
        self.encoded_chars += len(text)
        return len(self.bpe.encode_ordinary(text))

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _set(self, leaf: int, text: str) -> None:
        self.leaves[leaf] = text
        node = self.width + leaf
        self.chars[node], self.tokens[node] = len(text), self._count(text)
        while node > 1:
            node //= 2
            self._add_up(node)

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a position, and the place in it."""
        node = 1
        while node < self.width:
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position -= self.chars[node]
                node += 1
        return node - self.width, position

    def _neighbour(self, leaf: int, step: int) -> int | None:
        leaf += step
        while 0 <= leaf < len(self.leaves) and not self.leaves[leaf]:
            leaf += step
        return leaf if 0 <= leaf < len(self.leaves) else None

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of the characters from start to end."""
        first, at = self._find(start)
        last, until = self._find(end) if end > start else (first, at)
        changed = self.leaves[first][:at] + new + self.leaves[last][until:]
        touched = range(first, last + 1)
        before, after = self._neighbour(first, -1), self._neighbour(last, 1)
        if before is not None and not GAP.match((self.leaves[before][-1:] + changed[:1])):
            changed = self.leaves[before] + changed
            touched = range(before, touched.stop)
        if after is not None and not GAP.match((changed[-1:] + self.leaves[after][:1])):
            changed += self.leaves[after]
            touched = range(touched.start, after + 1)
        for leaf in touched[1:]:
            if self.leaves[leaf]:
                self._set(leaf, "")
        self._set(touched[0], changed)


def redactions(text: str) -> list[Edit]:
    """Edits that replace mail addresses, access keys and card numbers."""
    return [(m.start(), m.end(), f"[{m.lastgroup}]") for m in PRIVATE.finditer(text)]


def counts_after_edits(
    docs: DataFrame,
    ranks_path: str,
    find_edits: Callable[[str], list[Edit]] = redactions,
    text: str = "text",
    keep: tuple = ("doc_id",),
) -> DataFrame:
    """The ``keep`` columns and each text's token count before and after its
    edits, which are disjoint ``(start, end, new text)`` spans of characters.

    ``recounted_chars`` says how much text the edits made the count encode
    again.  NULL and empty texts count 0 tokens.
    """

    def compute():
        bpe = encoding(ranks_path)

        def count(document: str) -> tuple:
            tree = CountTree(document, bpe)
            before, tree.encoded_chars = tree.total, 0
            edits = find_edits(document)
            for start, end, new in sorted(edits, reverse=True):
                tree.replace(start, end, new)
            return len(edits), before, tree.total, tree.encoded_chars

        return lambda texts: list(zip(*map(count, texts)))

    fields = "n_edits BIGINT, tokens_before BIGINT, tokens_after BIGINT, recounted_chars BIGINT"
    return text_fields(docs, text, list(keep), fields, compute)


def counted_leaves(docs: DataFrame, ranks_path: str, edits: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``text`` with its edits made, ``leaves``, ``n_tokens`` and
    ``recounted_chars``, how much text was encoded for it.

    Write the result as a table and pass it as ``docs`` with the next ``edits``
    (``doc_id, start, end, new``; disjoint spans of a document's characters):
    only the leaves they touch are encoded again.  Documents without ``leaves``
    are encoded whole.
    """
    leaves = F.col("leaves") if "leaves" in docs.columns else F.lit(None)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), leaves.cast(LEAVES).alias("leaves"))
    if edits is None:
        rows = rows.withColumn("edits", F.lit(None).cast(EDITS))
    else:
        made = F.collect_list(F.struct("start", "end", F.coalesce("new", F.lit("")).alias("new"))).cast(EDITS)
        rows = rows.join(edits.groupBy("doc_id").agg(made.alias("edits")), "doc_id", "left")
    zero = F.lit(0).cast("long")
    schema = rows.select("doc_id", "text", "leaves", zero.alias("n_tokens"), zero.alias("recounted_chars")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(schema)
        bpe = encoding(ranks_path)
        for part in (p for batch in batches for p in slices(batch)):
            texts, sizes, totals, encoded = [], [], [], []
            for text, known, changes in zip(*(part.column(i).to_pylist() for i in (1, 2, 3))):
                tree = CountTree(text, bpe, known=[(leaf["chars"], leaf["tokens"]) for leaf in known or ()])
                for start, end, new in sorted(((e["start"], e["end"], e["new"]) for e in changes or ()), reverse=True):
                    tree.replace(start, end, new)
                texts.append(tree.text)
                sizes.append([{"chars": chars, "tokens": tokens} for chars, tokens in tree.sizes])
                totals.append(tree.total)
                encoded.append(tree.encoded_chars)
            columns = [pa.array(v, type=t.type) for v, t in zip((texts, sizes, totals, encoded), list(types)[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=schema.names)

    return rows.mapInArrow(run, schema)
