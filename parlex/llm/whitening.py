"""Whitening of embeddings: new axes on which all vectors vary equally and independently.

Vectors are first put on a grid of whole numbers, so that counts, sums and distances
from the mean are exact and equal on every cluster. The centred rows then become
a matrix in distributed blocks. Its product with itself gives the covariance, which is as
large as the vectors are long and is taken apart on the driver; a second product
with the resulting axes gives every vector its whitened form.

Each different vector counts once for the mean and the covariance, so that copies
do not pull the axes towards themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlex.llm.common import numbered, saved

SCALE = 64
ORIGIN = 1_000_000
LARGEST = 2.0**40
# About 4 MB of numbers in a block, and so many blocks in a task of a product.
BLOCK_NUMBERS = 1 << 19
TASK_BLOCKS = 8
# Axes with a smaller share of the largest variance are flat but for rounding.
LEAST_SHARE = 1e-10


def on_grid(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` with ``vector`` as whole numbers, ``floor(64 * value) + 1000000``.

    Left out are vectors that are null, empty, of another length than most, or hold
    a null, a non-finite value or one beyond 2^40, where such numbers are no longer exact.
    """
    valid = F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) <= LARGEST, F.lit(False)))
    rows = rows.filter((F.size(vector) > 0) & valid)
    common = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.filter(F.size(vector) == (common["n"] if common else 0))
    return rows.withColumn(vector, F.transform(vector, lambda v: F.floor(v.cast("double") * SCALE).cast("long") + ORIGIN))


def block_matrix(rows: DataFrame, values: str, height: int, width: int) -> BlockMatrix:
    """``values`` as the rows of a matrix, each at the place that ``place`` gives; other rows are zero."""
    vectors = rows.select("place", array_to_vector(values).alias("row"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "row"), height, width).toBlockMatrix(
        max(1, BLOCK_NUMBERS // width), width
    )


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times itself, summed up over tasks that hold a few blocks each."""
    splits = -(-matrix.numRowBlocks // TASK_BLOCKS)
    wrapper = matrix.transpose()._java_matrix_wrapper
    product = wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def axes(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    clear = values > max(values[0], 0) * LEAST_SHARE
    return values[clear], vectors[:, clear]


def whitened(rows: DataFrame, vector: str = "embedding", components: int = 16) -> DataFrame:
    """``rows`` of ``on_grid`` with whitened vectors. These columns are added, or replaced:

    * ``n``: how many different vectors there are;
    * ``deviation``: the squared distance from the mean, times ``n`` squared, exactly;
    * ``whitened``: the vector on the ``components`` axes with the most variance, fewer
      where the vectors differ in fewer directions, none where all are equal;
    * ``explained``: the share of each of these axes in the variance;
    * ``identity_error``: how far the covariance of the result is from the identity.
    """
    spark = rows.sparkSession
    others = [c for c in rows.columns if c not in (vector, "n", "deviation", "whitened", "explained", "identity_error")]
    rows = rows.select(F.struct(*others).alias("kept"), F.col(vector).alias("grid"))
    rows = saved(numbered(rows, [], "place"), "grid")
    first = saved(rows.groupBy("grid").agg(F.min("place").alias("place")), "different-vectors")
    sums = first.select(F.posexplode("grid").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s"), F.count("*").alias("n"))
    sums = sums.orderBy("i").collect()
    if not sums:
        nothing = {"n": "long", "deviation": "decimal(38,0)", "whitened": "array<double>", "explained": "array<double>"}
        nothing["identity_error"] = "double"
        return rows.select("kept.*", F.col("grid").alias(vector), *(F.lit(None).cast(kind).alias(c) for c, kind in nothing.items()))
    n, width, height = sums[0]["n"], len(sums), rows.count()
    total = F.array(*(F.lit(r["s"]) for r in sums))

    def centred(table: DataFrame) -> DataFrame:
        """Distances from the mean as whole numbers, ``n`` times too large, and as they are."""
        table = table.withColumn("gap", F.zip_with("grid", total, lambda v, s: v * n - s))
        return table.withColumn("centred", F.transform("gap", lambda v: v / F.lit(float(n))))

    fit = block_matrix(centred(first), "centred", height, width)
    covariance = scatter(fit) / n
    values, directions = axes(covariance, components)
    kept = len(values)
    exact = F.aggregate(
        "gap", F.lit(0).cast("decimal(38,0)"), lambda a, v: (a + v.cast("decimal(19,0)") * v.cast("decimal(19,0)")).cast("decimal(38,0)")
    )
    known = ["kept.*", F.col("grid").alias(vector), F.lit(n).cast("long").alias("n"), exact.alias("deviation")]
    if not kept:
        none = F.array().cast("array<double>")
        return centred(rows).select(*known, none.alias("whitened"), none.alias("explained"), F.lit(0.0).alias("identity_error"))
    scaled = Matrices.dense(width, kept, (directions / np.sqrt(values)).ravel(order="F"))
    to_axes = BlockMatrix(spark.sparkContext.parallelize([((0, 0), scaled)], 1), width, kept)
    error = float(np.abs(scatter(fit.multiply(to_axes)) / n - np.eye(kept)).max())
    product = block_matrix(centred(rows), "centred", height, width).multiply(to_axes).toIndexedRowMatrix()
    projected = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    projected = projected.select(F.col("index").alias("place"), vector_to_array("vector").alias("whitened"))
    shares = F.array(*(F.lit(float(v)) for v in values / np.trace(covariance)))
    found = centred(rows).join(projected, "place")
    return found.select(*known, "whitened", shares.alias("explained"), F.lit(error).alias("identity_error"))
