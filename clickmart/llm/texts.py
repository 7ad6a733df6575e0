"""Running Python text functions over document tables.

Texts travel to Python in Arrow batches and are handed on in small slices, so
that a task holds a few hundred texts at a time whatever the table's size.
NULL texts read as empty texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart.config import configure

TEXT = "_text"
SLICE_ROWS = 256
# Words are runs of anything but the six ASCII white-space characters.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

Compute = Callable[[list[str]], list]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, SLICE_ROWS):
        yield batch.slice(start, SLICE_ROWS)


def texts_of(batch: pa.RecordBatch, column: str = TEXT) -> list[str]:
    values = batch.column(batch.schema.get_field_index(column)).to_pylist()
    return [v if v is not None else "" for v in values]


def text_fields(
    docs: DataFrame, text: str, keep: list[str], fields: str, compute: Callable[[], Compute]
) -> DataFrame:
    """The ``keep`` columns of ``docs`` plus ``fields`` (a DDL list) computed
    from each text.

    ``compute`` is called once per task and returns the function that turns a
    list of texts into one list of values per field.  A kept column named like
    a computed field gives way to it; all other columns are left out.
    """
    added = StructType.fromDDL(fields)
    kept = [c for c in keep if c not in added.names]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(TEXT))
    schema = StructType(source.schema.fields[:-1] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(added)
        work = compute()
        for batch in batches:
            for part in slices(batch):
                values = work(texts_of(part))
                arrays = [pa.array(v, type=t.type) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + arrays, names=schema.names)

    return source.mapInArrow(run, schema)


def keep_where(docs: DataFrame, text: str, decide: Callable[[], Compute]) -> DataFrame:
    """Rows of ``docs``, all columns unchanged, whose text gets a true verdict.
    ``decide`` works like ``compute`` above and yields one list of booleans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = decide()
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(work(texts_of(part, text)), type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
