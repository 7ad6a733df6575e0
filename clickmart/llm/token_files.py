"""Token ids as flat binary files.

Documents are written in ascending ``doc_id`` order, one set of files for each
range of ids:

* ``<part>.ids``: the ids of all documents one after the other, as
  little-endian unsigned integers of 2 bytes, or 4 for larger vocabularies;
* ``<part>.offsets``: where each document starts in it, and the end, counted
  in ids, as 64-bit unsigned integers;
* ``<part>.docs``: the documents' ids, as 64-bit integers.

The table of parts adds each part's base, the number of ids in all parts
before it: a document's global start is its part's base plus its offset.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmart.config import new_work_dir, stored
from clickmart.llm.texts import slices, texts_of

PART_FIELDS = (
    "part INT, file STRING, id_bytes INT, n_docs BIGINT, null_ids BIGINT, n_tokens BIGINT"
)
# A text falls apart where white space follows something else and where a
# Latin word ends: the vocabulary's split pattern matches across neither.
UNIT = re.compile(
    r"[ \t\r\n]*(?:[A-Za-zÀ-ÖØ-öø-ɏ]+(?![^\W\d_])|[^ \t\r\n]+)|[ \t\r\n]+"
)
OTHER_SPACE = re.compile(r"[^\S \t\r\n]")
# Encoded units remembered in each of two generations.
MEMO_UNITS = 300_000


class TextEncoder:
    """Encodes texts with a tokenizer file, and each recurring unit only once."""

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.dtype).tobytes()
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        width = self.dtype.itemsize
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(found), self.dtype).tobytes()
        end = 0
        for ids in found:
            start, end = end, end + width * len(ids)
            yield flat[start:end]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end id, in the file format."""
        if len(self.memo) > MEMO_UNITS:
            self.older, self.memo = self.memo, {}
        units = [[] if OTHER_SPACE.search(t) else UNIT.findall(t) for t in texts]
        missing = set().union(*units).difference(self.memo)
        # Units of the last generation stay if they recur in this one.
        self.memo.update({u: self.older[u] for u in missing & self.older.keys()})
        new = list(missing.difference(self.older))
        self.memo.update(zip(new, self._encode(new)))
        ids = [b"".join(map(self.memo.__getitem__, text)) + self.end for text in units]
        # Rare kinds of white space join up in other ways: encode such texts whole.
        whole = [i for i, t in enumerate(texts) if t and not units[i]]
        for i, found in zip(whole, self._encode([texts[i] for i in whole])):
            ids[i] = found + self.end
        return ids


@functools.lru_cache(maxsize=2)
def text_encoder(path: str, end_id: int) -> TextEncoder:
    return TextEncoder(path, end_id)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder; local files are memory-mapped."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(use_mmap=True), uri
    return pafs.FileSystem.from_uri(uri)


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Encode every text, write the files to ``folder`` and return the table of
    parts with their bases.

    ``folder`` must be reachable from all executors.  Rows without an id come
    first, rows with equal ids in the order of a hash of their texts.  A task
    that runs again writes files under a new name, and only the files of the
    finished one are listed in the table.
    """
    rows = docs.select(
        F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
        F.xxhash64(F.col(f"`{text}`")).alias("tie"),
        F.col(f"`{text}`").alias("text"),
    )
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}"
        encode = text_encoder(tokenizer_path, end_id)
        width = encode.dtype.itemsize
        ends, nulls = [0], 0
        batches = (part for batch in batches for part in slices(batch))
        first = next(batches, None)
        if first is None:
            return
        fs, root = file_system(folder)
        fs.create_dir(root, recursive=True)
        with fs.open_output_stream(f"{root}/{name}.ids") as ids, fs.open_output_stream(f"{root}/{name}.docs") as keys:
            for part in (p for source in ([first], batches) for p in source):
                for found in encode(texts_of(part, "text")):
                    ids.write(found)
                    ends.append(ends[-1] + len(found) // width)
                column = part.column(0)
                nulls += column.null_count
                keys.write(column.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
        with fs.open_output_stream(f"{root}/{name}.offsets") as offsets:
            offsets.write(np.array(ends, "<u8").tobytes())
        row = [[task.partitionId()], [name], [width], [len(ends) - 1], [nulls], [ends[-1]]]
        types = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = ["part", "file", "id_bytes", "n_docs", "null_ids", "n_tokens"]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names)

    parts = stored(ordered.mapInArrow(write, PART_FIELDS), "token-parts")
    # One row for each part, so a single task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """Each document's ``doc_id``, global ``start``, ``n_tokens`` and the
    CRC-32 of its ids as unsigned 32-bit integers, read from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(folder)

        def mapped(name: str, dtype: str) -> np.ndarray:
            with fs.open_input_file(f"{root}/{name}") as file:
                return np.frombuffer(file.read_buffer(), dtype)

        for part in (row for batch in batches for row in batch.to_pylist()):
            ids = mapped(part["file"] + ".ids", f"<u{part['id_bytes']}")
            ends = mapped(part["file"] + ".offsets", "<u8").astype(np.int64)
            keys = mapped(part["file"] + ".docs", "<i8")
            for first in range(0, len(keys), 10_000):
                last = min(first + 10_000, len(keys))
                at = ends[first : last + 1]
                crcs = [zlib.crc32(ids[i:j].astype("<u4").tobytes()) for i, j in zip(at[:-1], at[1:])]
                missing = np.arange(first, last) < part["null_ids"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[first:last], pa.int64(), mask=missing),
                        pa.array(at[:-1] + part["base"]),
                        pa.array(np.diff(at)),
                        pa.array(crcs, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = parts.repartition(max(1, parts.count()))
    return spread.mapInArrow(read, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")


def token_file_index(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Write the token files of ``docs`` to a fresh shared folder and list its
    documents as read back from there."""
    folder = new_work_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer_path, folder, end_id), folder)
