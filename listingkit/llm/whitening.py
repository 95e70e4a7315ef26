"""Whitened embeddings: uncorrelated components of variance one, by distributed block matrices.

Entries first become whole numbers, so that counts, sums and deviations are
exact.  The directions come from the *fit list*, which has every distinct
vector once: copies of a document must not bend the space towards it.

1. Centred vectors are packed into blocks of a distributed matrix.
2. The fit list's matrix, transposed and multiplied by itself, gives the
   scatter of the dimensions, a small matrix whose eigenvectors are the
   components.
3. The matrix of all rows, multiplied by the scaled eigenvectors, gives the
   whitened rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit.llm.common import all_finite, read_table, ship_package
from listingkit.plans.storage import new_location

COMPONENTS = 16
# An entry c counts as floor(STEPS * c) + OFFSET.
STEPS = 64
OFFSET = 1_000_000
# Entries beyond this count as this much, so that sums over any table fit 64 bits.
MOST = float(1 << 20)
ROWS_PER_BLOCK = 1024
# Blocks that one task multiplies at a time (half a megabyte each at 64 dimensions).
BLOCKS_PER_TASK = 64
# Components with less than this share of the largest one's variance are rounding errors.
LEAST_VARIANCE = 1e-12

PLACE = T.StructType([T.StructField("i", T.LongType()), T.StructField("j", T.LongType())])


def whole_vectors(embeddings: DataFrame, vector: str, *others: str) -> DataFrame:
    """``others`` and x, the vector in whole numbers, of rows whose vector is all finite."""
    def whole(c):
        return F.floor(F.greatest(F.least(c.cast("double"), F.lit(MOST)), F.lit(-MOST)) * STEPS) + OFFSET

    return embeddings.where(all_finite(vector)).select(*others, F.transform(vector, whole).alias("x"))


def _deviations(moved: np.ndarray) -> list[int | None]:
    """Exact sums of squares by row; None where 64 bits can't hold one."""
    if float(np.abs(moved).max(initial=0)) ** 2 * moved.shape[1] < 2**63:
        return (moved * moved).sum(1).tolist()
    sums = (moved.astype(object) ** 2).sum(1)
    return [int(s) if s < 2**63 else None for s in sums]


def _matrices(blocks: list[np.ndarray]) -> pa.Array:
    """Dense matrices as MLlib stores them, row by row."""
    n = len(blocks)
    none = pa.nulls(n, pa.list_(pa.int32()))
    ends = np.cumsum([0] + [b.size for b in blocks]).astype(np.int32)
    values = pa.ListArray.from_arrays(ends, np.concatenate([b.ravel() for b in blocks]))
    rows, columns = (pa.array([b.shape[k] for b in blocks], pa.int32()) for k in (0, 1))
    parts = [pa.array([1] * n, pa.int8()), rows, columns, none, none, values, pa.array([True] * n)]
    return pa.StructArray.from_arrays(parts, [f.name for f in MatrixUDT.sqlType().fields])


def _values(matrices: pa.StructArray) -> Iterator[np.ndarray]:
    for m in matrices:
        shape = m["numRows"].as_py(), m["numCols"].as_py()
        values = m["values"].values.to_numpy()
        yield values.reshape(shape) if m["isTransposed"].as_py() else values.reshape(shape[::-1]).T


def _stored_blocks(rows: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """Centred rows in blocks of a matrix, written once so that every block keeps its number.

    ``block`` counts through the tasks' blocks.  ``members`` has the rows'
    other columns, and their deviations from the mean.
    """
    others = [f for f in rows.schema.fields if f.name != "x"]
    member = T.StructType([*others, T.StructField("deviation", T.LongType())])
    schema = T.StructType(
        [
            T.StructField("task", T.LongType()),
            T.StructField("part", T.LongType()),
            T.StructField("members", T.ArrayType(member)),
            T.StructField("matrix", MatrixUDT()),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, part = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BLOCK):
                batch = whole.slice(at, ROWS_PER_BLOCK)
                moved = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1) * n - sums
                columns = [*(batch[f.name] for f in others), pa.array(_deviations(moved), pa.int64())]
                members = pa.StructArray.from_arrays(columns, member.names)
                members = pa.ListArray.from_arrays(pa.array([0, len(members)], pa.int32()), members)
                row = [pa.array([task]), pa.array([part]), members, _matrices([moved / n])]
                yield pa.RecordBatch.from_arrays(row, schema.names)
                part += 1

    spark = rows.sparkSession
    folder = new_location(spark, "matrix")
    rows.mapInArrow(pack, schema).write.parquet(folder)
    stored = spark.read.parquet(folder)
    tasks = stored.agg(F.coalesce(F.max("task"), F.lit(0)) + 1).scalar()
    return stored.select((F.col("part") * tasks + F.col("task")).alias("block"), "members", "matrix")


def _block_matrix(blocks: DataFrame, height: int, width: int, rows: int, columns: int) -> BlockMatrix:
    """A distributed matrix from (place, matrix) rows, without a detour through Python objects."""
    java = callMLlibFunc("createBlockMatrix", blocks, height, width, height * rows, width * columns)
    return BlockMatrix(java, height, width, height * rows, width * columns)


def _scatter(blocks: DataFrame, count: int, width: int) -> np.ndarray:
    """The blocks' matrix, transposed and multiplied by itself."""
    place = F.struct(F.col("block").alias("i"), F.lit(0).cast("long").alias("j"))
    matrix = _block_matrix(blocks.select(place, "matrix"), ROWS_PER_BLOCK, width, count, 1)
    # The result is a single block.  Its parts are summed where they arise, in as
    # many tasks as keep each small; only MLlib's own interface takes their number.
    java = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, ceil(count / BLOCKS_PER_TASK)
    )
    return BlockMatrix(java, width, width).toLocalMatrix().toArray()


def _projected(blocks: DataFrame, count: int, directions: np.ndarray) -> DataFrame:
    """(i, j, rows): the blocks' matrix multiplied by ``directions``.

    MLlib deals a product's blocks to tasks by rows and by columns.  A tall
    matrix would leave it few tasks, so the blocks lie in a square, and the
    directions stand on the diagonal of a matrix as wide as that.
    """
    width, kept = directions.shape
    side = isqrt(max(count - 1, 0)) + 1
    place = F.struct(F.floor(F.col("block") / side).alias("i"), (F.col("block") % side).alias("j"))
    left = _block_matrix(blocks.select(place, "matrix"), ROWS_PER_BLOCK, width, side, side)

    def diagonal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pa.StructArray.from_arrays([batch["id"], batch["id"]], ["i", "j"])
            for at in range(batch.num_rows):
                yield pa.RecordBatch.from_arrays([places.slice(at, 1), _matrices([directions])], ["place", "matrix"])

    schema = T.StructType([T.StructField("place", PLACE), T.StructField("matrix", MatrixUDT())])
    tasks = ceil(count / BLOCKS_PER_TASK)
    right = blocks.sparkSession.range(0, side, 1, tasks).mapInArrow(diagonal, schema)
    product = left.multiply(_block_matrix(right, width, kept, side, side))
    found = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model).toDF("place", "rows")
    return found.select((F.col("place._1").cast("long") * side + F.col("place._2")).alias("block"), "rows")


def _directions(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """(directions, explained): eigenvectors over their deviation, as columns, and their shares of the variance."""
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > max(values.max(initial=0) * LEAST_VARIANCE, 0)]
    vectors = vectors[:, order]
    # Either sign would do; the largest entry is positive, so that reruns agree.
    largest = np.abs(vectors).argmax(0)
    vectors = vectors * np.sign(vectors[largest, np.arange(len(order))])
    return vectors / np.sqrt(values[order]), values[order] / np.trace(covariance)


def _identity_error(blocks: DataFrame, n: int, directions: np.ndarray) -> float:
    """How far the covariance of the fit list's whitened rows is from the identity, at its worst entry."""
    kept = directions.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept + 1, kept))
        for batch in batches:
            for block in _values(batch["matrix"]):
                white = block @ directions
                total += np.vstack([white.T @ white, white.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    summed = blocks.select("matrix").mapInArrow(sums, "at long, value double").groupBy("at").agg(F.sum("value"))
    total = np.array([value for _, value in sorted(map(tuple, summed.collect()))]).reshape(kept + 1, kept) / n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(kept)).max(initial=0))


def whiten(embeddings: DataFrame, components: int = COMPONENTS, vector: str = "embedding", row_id: str = "vec_id") -> DataFrame:
    """(row id, component, n, deviation, whitened, explained, identity_error) per row and component.

    n is the length of the fit list.  deviation is the squared distance from
    its mean, times n squared; it is NULL where 64 bits can't hold it.
    explained is the component's share of all variance, and identity_error
    tells how well the fit list came out white.

    Rows drop out if their vector is NULL or empty, has NULL or non-finite
    entries, or differs in length from most distinct vectors.  Repeated rows
    all stay.  Components that don't vary are left out, so a table of equal
    vectors gives no rows, like an empty one.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    fit_folder = new_location(spark, "distinct-vectors")
    whole_vectors(embeddings, vector).distinct().write.parquet(fit_folder)
    fit = spark.read.parquet(fit_folder)
    lengths = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    row_type = embeddings.schema[row_id].dataType
    result = T.StructType(
        [
            T.StructField(row_id, row_type),
            T.StructField("component", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("deviation", T.LongType()),
            T.StructField("whitened", T.DoubleType()),
            T.StructField("explained", T.DoubleType()),
            T.StructField("identity_error", T.DoubleType()),
        ]
    )
    if lengths is None:
        return spark.createDataFrame([], result)
    width, n = lengths
    fit = fit.where(F.size("x") == width)
    sums = np.array(fit.agg(*[F.sum(F.get("x", F.lit(k))) for k in range(width)]).first(), np.int64)

    fit_blocks = _stored_blocks(fit, n, sums)
    covariance = _scatter(fit_blocks, fit_blocks.agg(F.max("block")).first()[0] + 1, width) / n
    directions, explained = _directions(covariance, components)
    kept = len(explained)
    if not kept:
        return spark.createDataFrame([], result)
    error = _identity_error(fit_blocks, n, directions)

    rows = whole_vectors(embeddings, vector, row_id).where(F.size("x") == width)
    blocks = _stored_blocks(rows, n, sums)
    projected = _projected(blocks, blocks.agg(F.max("block")).first()[0] + 1, directions)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, white in zip(batch["members"], _values(batch["rows"]), strict=True):
                ids, deviation = (members.values.field(k) for k in (0, 1))
                take = pa.array(np.repeat(np.arange(len(ids)), kept))
                each = len(ids)
                columns = [
                    ids.take(take),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), each)),
                    pa.array(np.full(each * kept, n)),
                    deviation.take(take),
                    pa.array(np.ascontiguousarray(white).ravel()),
                    pa.array(np.tile(explained, each)),
                    pa.array(np.full(each * kept, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, result.names)

    return projected.join(blocks.select("block", "members"), "block").select("members", "rows").mapInArrow(spread, result)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's first 16 whitened components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
