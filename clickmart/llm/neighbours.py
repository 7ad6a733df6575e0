"""Approximate nearest neighbours with a permutation index.

A few vectors serve as pivots.  Every vector is represented by its nearest
pivots in order, and posted in the inverted files of the nearest of them.  A
query opens the files of its own nearest pivots, ranks what is posted there by
the footrule distance between the two pivot orders, and compares the best
ranked vectors exactly.

Vectors may differ in length, and a long one can have a large inner product with
many queries.  For the pivot orders each vector therefore gets one more component,
which makes all of them equally long; queries have zero there, so that inner
products stay the same.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.config import stored


@dataclass(frozen=True)
class Index:
    """``pivots`` vectors are sampled by a hash of their ids.  ``order`` is how
    many positions of the pivot order count, ``post`` in how many files a
    vector stands, ``open`` how many a query reads.  From each part of a file
    (``part_rows`` vectors on average) the best ``rerank`` share, and at least
    ``rerank_least`` vectors, are compared exactly."""

    pivots: int = 128
    order: int = 64
    post: int = 3
    open: int = 40
    rerank: float = 0.15
    rerank_least: int = 64
    part_rows: int = 8192
    seed: int = 5


def usable(vector: Column) -> Column:
    """Neither NULL, nor zero, nor with a NULL or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(vectors) -> np.ndarray:
    return np.array([np.asarray(v, np.float64) for v in vectors])


def _equally_long(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with one more component, which gives them all this length."""
    missing = np.sqrt(np.maximum(length**2 - np.einsum("ij,ij->i", vectors, vectors), 0.0))
    return np.column_stack((vectors, missing))


def _pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable").astype(np.int16)


def _positions(order: np.ndarray, cut: int) -> np.ndarray:
    """Where each pivot stands in each order; all places from ``cut`` on are equal."""
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order.astype(np.int64), np.arange(order.shape[1], dtype=np.int16)[None, :], 1)
    return np.minimum(places, cut)


def _search(queries: pd.DataFrame, posted: pd.DataFrame, pivots: np.ndarray, length: float, k: int, how: Index) -> pd.DataFrame:
    """The ``k`` best posted vectors of one part of a file for each query."""
    posted = posted.sort_values("vec_id")
    ids, vectors = posted["vec_id"].to_numpy(), _matrix(posted["vector"])
    # Copies of a vector stand in for each other: of each only the k + 1
    # smallest ids can be among a query's k nearest.
    _, copy_of = np.unique(vectors, axis=0, return_inverse=True)
    place = pd.Series(copy_of.ravel()).groupby(copy_of.ravel()).cumcount().to_numpy()
    ids, vectors, copy_of = ids[place <= k], vectors[place <= k], copy_of.ravel()[place <= k]
    firsts = np.unique(copy_of, return_index=True)[1]
    places = _positions(_pivot_order(_equally_long(vectors[firsts], length), pivots), how.order)
    depth = min(len(firsts), max(how.rerank_least, k + 1, int(how.rerank * len(firsts))))
    out = []
    asked = _matrix(queries["asked_vector"])
    asked_places = _positions(_pivot_order(asked, pivots[:, :-1]), how.order)
    for query, vector, order in zip(queries["asked_id"], asked, asked_places):
        if depth < len(firsts):
            footrule = np.abs(places - order).sum(1, dtype=np.int32)
            near = np.zeros(len(firsts), bool)
            near[np.argpartition(footrule, depth - 1)[:depth]] = True
            chosen = np.flatnonzero(near[copy_of])
        else:
            chosen = np.arange(len(ids))
        chosen = chosen[ids[chosen] != query]
        score = np.einsum("ij,j->i", vectors[chosen], vector)
        best = np.lexsort((ids[chosen], -score))[:k]
        out.append((np.full(len(best), query), ids[chosen][best], score[best]))
    names = ("query_id", "vec_id", "score")
    return pd.DataFrame({n: np.concatenate(c) for n, c in zip(names, zip(*out))})


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    how: Index = Index(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: for each row
    that ``is_query`` selects, the ``k`` other vectors with the largest inner
    products that the index finds, ties to the smaller id.

    Vectors without id, NULL, zero or with NULL or non-finite components take
    no part, nor do vectors of another number of components than most have; of
    rows that repeat an id, one does.  With fewer than ``k`` other vectors all are
    returned.
    """
    rows = vectors.withColumn("_query", is_query).select(
        F.col(f"`{vec_id}`").cast("long").alias("vec_id"),
        F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double")).alias("vector"),
        "_query",
    )
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("vector", "_query")).alias("v")).select("vec_id", "v.*")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("longest"))
    most = widths.orderBy(F.desc("n"), F.desc("width")).first()
    if most:
        rows = rows.filter(F.size("vector") == most["width"])
    sample = rows.orderBy(F.xxhash64("vec_id", F.lit(how.seed))).limit(how.pivots).collect()
    if not sample:
        return rows.sparkSession.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE")
    length = most["longest"]
    pivots = _equally_long(np.unique(_matrix([r["vector"] for r in sample]), axis=0), length)

    def order_pivots(batches):
        for batch in batches:
            if batch.num_rows:
                width = pivots.shape[1] - 1
                flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                orders = _pivot_order(_equally_long(flat, length), pivots), _pivot_order(flat, pivots[:, :-1])
                firsts = [o[:, :n].astype(np.int32) for o, n in zip(orders, (how.post, how.open))]
                columns = [pa.array(list(o), pa.list_(pa.int32())) for o in firsts]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["vec_id", "vector", "_query", "post", "open"])

    ordered = stored(
        rows.mapInArrow(
            order_pivots, "vec_id BIGINT, vector ARRAY<DOUBLE>, _query BOOLEAN, post ARRAY<INT>, open ARRAY<INT>"
        ),
        "pivot-orders",
    )
    files = ordered.select("vec_id", "vector", F.explode("post").alias("file"))
    # One row for each pivot: a large file is split into parts.
    parts = files.groupBy("file").agg(F.ceil(F.count(F.lit(1)) / how.part_rows).cast("int").alias("parts"))
    parts = F.broadcast(stored(parts, "posting-files"))
    posted = files.join(parts, "file").select(
        "file", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), "vec_id", "vector"
    )
    asking = (
        ordered.filter("_query")
        .select("vec_id", "vector", F.explode("open").alias("file"))
        .join(parts, "file")
        .select(
            F.col("file").alias("asked_file"),
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("asked_part"),
            F.col("vec_id").alias("asked_id"),
            F.col("vector").alias("asked_vector"),
        )
    )

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search(asked, there, pivots, length, k, how)

    found = (
        asking.groupBy("asked_file", "asked_part")
        .cogroup(posted.groupBy("file", "part"))
        .applyInPandas(search, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.dropDuplicates(["query_id", "vec_id"])
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
