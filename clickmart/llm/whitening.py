"""Whitening of vectors by distributed block matrices.

Whitened components are uncorrelated and have unit variance.  The centred rows
are dealt to blocks of a distributed matrix.  Its transposed product with itself
is the scatter matrix, which is as small as the vectors are short: the driver
finds its eigenvectors, and a second block product projects all rows on them.

Centring comes before any product, so a large common offset costs no digits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clickmart.config import stored


BLOCK_ROWS = 4096
# Row blocks that one task of a transposed product multiplies and adds up.
BLOCKS_PER_TASK = 8
VECTOR, WHITENED, INDEX, PLACE = "_vector", "_whitened", "_index", "_place"


@dataclass(frozen=True)
class Whitening:
    """``table`` has the kept columns of every usable row, its ``_vector`` and
    its ``_whitened`` components, by falling variance.  ``sums`` holds the
    vectors' sum in each dimension, exact if they are whole numbers.
    ``explained`` is each component's share of the total variance, and
    ``identity_error`` the largest entry by which the covariance of the whitened
    rows differs from the identity."""

    table: DataFrame
    rows: int
    sums: list
    explained: list[float]
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)
    return vector.isNotNull() & F.forall(vector.cast("array<double>"), finite)


def _numbered(rows: DataFrame) -> DataFrame:
    """Number stored rows from 0 without gaps, by their place in the tasks that
    wrote them."""
    task = F.shiftright(PLACE, 33)
    sizes = rows.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_size"))
    # One row for each task that wrote the table.
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("_task", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    place = F.col(PLACE).bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(bases, task == F.col("_task")).withColumn(INDEX, F.col("_base") + place).drop("_task", "_base")


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times the matrix itself."""
    tasks = max(1, -(-matrix.numRows() // (BLOCK_ROWS * BLOCKS_PER_TASK)))
    turned = matrix.transpose()._java_matrix_wrapper
    # The product is a single block: without a number of splits, one task would
    # get all rows.
    product = turned.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 32, keep: tuple = ("vec_id",)) -> Whitening:
    """Fit the whitening to all usable vectors of ``column`` and apply it.

    Rows whose vector is NULL, or holds NULL or an entry that is not finite, are
    left out, and so are vectors of another length than most (of the longer, if
    two lengths are equally frequent).  Repeated rows count as often as they
    occur.  Shorter vectors have fewer components.  A component without any
    variance cannot be scaled: it is NULL, and ``identity_error`` passes over it.
    """
    kind = vectors.schema[column].dataType.elementType
    exact = "bigint" if isinstance(kind, IntegralType) else "double"
    source = vectors.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{column}`").cast(f"array<{exact}>").alias(VECTOR))
    source = source.filter(usable(F.col(VECTOR)))
    sizes = source.groupBy(F.size(VECTOR).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if most is None or most["size"] == 0:
        nothing = source.limit(0).withColumn(WHITENED, F.lit(None).cast("array<double>"))
        return Whitening(nothing, 0, [], [], 0.0)
    size, n = most
    same_size = source.filter(F.size(VECTOR) == size)
    rows = _numbered(stored(same_size.withColumn(PLACE, F.monotonically_increasing_id()), "vectors"))
    entries = rows.select(F.posexplode(VECTOR).alias("at", "entry"))
    sums = [r["total"] for r in entries.groupBy("at").agg(F.sum("entry").alias("total")).orderBy("at").collect()]

    centred = F.zip_with(VECTOR, F.lit([s / n for s in sums]), lambda x, mean: x - mean)
    indexed = rows.select(F.col(INDEX).alias("index"), array_to_vector(centred).alias("vector"))
    indexed = MLUtils.convertVectorColumnsFromML(indexed, "vector")
    matrix = IndexedRowMatrix(indexed, n, size).toBlockMatrix(BLOCK_ROWS, size)
    covariance = _scatter(matrix) / n
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variances, kind="stable")[:components]
    kept = np.maximum(variances[order], 0.0)
    varies = kept > max(variances.max(), 0.0) * size * np.finfo(float).eps
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, kept, 1.0)), 0.0)
    weights = Matrices.dense(size, len(order), (directions[:, order] * scale).ravel(order="F"))
    context = vectors.sparkSession.sparkContext
    projected = matrix.multiply(BlockMatrix(context.parallelize([((0, 0), weights)], 1), size, len(order)))
    error = np.abs(_scatter(projected) / n - np.eye(len(order)))[np.ix_(varies, varies)]

    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    values = vector_to_array("vector")
    if not varies.all():
        values = F.zip_with(values, F.lit(varies.tolist()), lambda x, real: F.when(real, x))
    found = MLUtils.convertVectorColumnsToML(found, "vector").select(F.col("index").alias(INDEX), values.alias(WHITENED))
    trace = float(np.trace(covariance))
    return Whitening(
        rows.join(found, INDEX).select(*keep, VECTOR, WHITENED),
        n,
        sums,
        [float(v) / trace if trace > 0 else 0.0 for v in kept],
        float(error.max(initial=0.0)),
    )
