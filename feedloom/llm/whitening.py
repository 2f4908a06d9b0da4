"""Whitening of vectors with distributed block matrices.

The distinct vectors are numbered, centred and laid out as the blocks of a matrix. The matrix
times its own transpose is the scatter of the vectors, as small as their length squared, whose
eigenvectors are found on the driver. The blocks times the whitening matrix are the projected
vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import checkpoint_root

#: Rows and columns of a block, and blocks that one task multiplies.
ROWS, COLUMNS, BLOCKS_TOGETHER = 1024, 1024, 32
#: Directions with a smaller share of the variance are taken for constant.
LEAST_SHARE = 1e-11

_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows with ``index`` from 0, without gaps. ``rows`` must be checkpointed, so that a row keeps its partition."""
    inner = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = rows.select("*", F.spark_partition_id().alias("part"), inner.alias("inner"))
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"))  # one row per partition
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.join(sizes.select("part", before.alias("before")), "part").withColumn("index", F.col("before") + F.col("inner")).drop("part", "inner", "before")


def _covariance(rows: BlockMatrix) -> np.ndarray:
    """The covariance of centred rows. The rows' dimension is split over tasks, whose products are then added."""
    splits = -(-rows.numRows() // (ROWS * BLOCKS_TOGETHER))
    turned = rows.transpose()
    # Python's multiply() has no argument for the number of splits
    product = turned._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, turned.rowsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray() / rows.numRows()


def whitened_vectors(table: DataFrame, components: int = 16) -> DataFrame:
    """Project vectors of whole numbers on their principal components, each with variance 1.

    ``table`` needs ``vec_id`` and ``embedding``, an array of longs; other columns are ignored.
    Means and covariances are those of the distinct vectors, each taken once, with their
    number as divisor. Returns one row per input row and component, at most ``components`` of
    them: vec_id, component (from 1, by falling variance), n (distinct vectors), deviation
    (squared length of n times the centred vector, exact; null beyond a long), whitened (the
    projection), explained (the component's share of the variance) and identity_error (how far
    the covariance of the projected distinct vectors is from the identity, at most).

    Vectors that are null or empty or hold a null are left out, as are those of another length
    than most have. Directions in which all vectors agree have no component, so a table
    without two different vectors gives no rows, like an empty one.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    x = F.col("embedding").cast("array<long>")
    rows = table.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(F.forall(x, lambda v: v.isNotNull())).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return spark.createDataFrame([], _RESULT)
    length = length["length"]
    rows = rows.where(F.size("x") == length)
    distinct = _numbered(rows.select("x").distinct().checkpoint(eager=True)).checkpoint(eager=True)
    n = distinct.count()
    sums = [row["s"] for row in distinct.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s")).orderBy("i").collect()]  # one per dimension
    # n times the distance from the mean is a whole number, so centring loses nothing
    away = F.zip_with("x", F.lit(np.array(sums, np.int64)), lambda v, s: v * n - s)
    centred = distinct.select("index", array_to_vector(F.transform(away, lambda v: v / F.lit(float(n)))).alias("vector"))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, length).toBlockMatrix(ROWS, COLUMNS)
    blocks.persist(StorageLevel.DISK_ONLY)
    variances, directions = np.linalg.eigh(_covariance(blocks))
    total = float(variances.sum())
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST_SHARE * total]
    if not kept:
        return spark.createDataFrame([], _RESULT)
    whitening = directions[:, kept] / np.sqrt(variances[kept])
    parts = [((i, 0), Matrices.dense(*part.shape, part.ravel(order="F").tolist())) for i, part in enumerate(np.split(whitening, range(COLUMNS, length, COLUMNS)))]
    projected = blocks.multiply(BlockMatrix(spark.sparkContext.parallelize(parts, 1), COLUMNS, COLUMNS)).persist(StorageLevel.DISK_ONLY)
    error = float(np.abs(_covariance(projected) - np.eye(len(kept))).max())
    found = projected.toIndexedRowMatrix().rows.map(lambda row: (row.index, row.vector.toArray().tolist())).toDF("index long, whitened array<double>").checkpoint(eager=True)

    squares = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda sum_, v: (sum_ + v.cast("decimal(19,0)") * v.cast("decimal(19,0)")).cast("decimal(38,0)"))
    named = rows.join(distinct.select("x", "index", squares.try_cast("long").alias("deviation")), "x").join(found, "index")
    shares = F.lit((variances[kept] / total).tolist())
    return (named.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares[F.col("i")].alias("explained"), F.lit(error).alias("identity_error")))
