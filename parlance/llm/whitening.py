"""Whiten embeddings along their directions of largest variance.

The directions are the leading eigenvectors of the vectors' covariance, found
by Chebyshev-filtered subspace iteration. The covariance matrix is never built:
one pass over the vectors multiplies it with a thin block of trial directions.
A polynomial of such products damps everything below the block's smallest
eigenvalue, then an orthogonal basis and a small eigenproblem on the driver
(Rayleigh-Ritz) give the next block. This ends when the residual of every
wanted direction certifies it to about double precision.

Entries are used as whole numbers, floor(1024 * entry) + 100000, so that means
and deviations are exact.

Defined results: vectors that are null, empty, or hold null, non-finite or
enormous (2^40 and more) entries are left out, and so are those that have not
the most common length (the longer one, if equally common); equal vectors count
each time; directions without variance are not returned; a deviation too large
for a long is null; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from parlance.llm.components import checkpointed

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
#: Trial directions; those beyond the wanted ones speed up convergence.
BLOCK = 32
#: Products with the covariance between two Rayleigh-Ritz steps, at most.
DEGREE = 10
#: How much more a filter may raise the first wanted direction than the last one.
SPREAD = 1e8
#: Largest residual of a certified direction, relative to the largest eigenvalue.
RESIDUAL = 1e-12
#: Entries of one stored block of vectors.
BLOCK_ENTRIES = 1 << 20


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(ids, dims, x) from rows of (vec_id, embedding): the usable vectors as 64-bit whole numbers, many to a row."""
    for batch in batches:
        ids, vectors = batch.columns
        lengths = np.asarray(vectors.value_lengths().fill_null(0))
        for dims in np.unique(lengths[lengths > 0]):
            for rows in np.array_split(np.flatnonzero(lengths == dims), -(-len(lengths) * int(dims) // BLOCK_ENTRIES)):
                entries = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan)
                entries = np.asarray(entries).reshape(-1, dims)
                usable = (np.abs(entries) < 2.0**40).all(axis=1)
                if usable.any():
                    x = np.floor(SCALE * entries[usable]).astype(np.int64) + OFFSET
                    own = ids.take(pa.array(rows[usable]))
                    yield pa.record_batch({"ids": pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
                                           "n": [len(own)], "dims": pa.array([dims], pa.int32()), "x": [x.tobytes()]})


def _matrices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for x in batch.column("x"):
            yield np.frombuffer(x.as_buffer(), np.int64).reshape(-1, dims)


def _summed(blocks: DataFrame, part, kind: str) -> np.ndarray:
    """Sum over all tasks of the array that ``part`` makes of a task's batches; Spark adds the entries up."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = part(batches)
        yield pa.record_batch({"at": np.arange(values.size), "value": values.ravel()})

    rows = blocks.select("x").mapInArrow(emit, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return rows.toPandas().sort_values("at")["value"].to_numpy()


class Covariance:
    """Products with the covariance of the vectors in ``blocks``, each one pass over them."""

    def __init__(self, blocks: DataFrame, dims: int, n: int):
        self.blocks, self.dims, self.n = blocks, dims, n
        self.sums = _summed(blocks, lambda batches: sum((x.sum(axis=0) for x in _matrices(batches, dims)), np.zeros(dims, np.int64)), "long")
        self.mean = self.sums / n
        mean = self.mean
        self.trace = _summed(blocks, lambda batches: sum((np.square(x - mean).sum(axis=0) for x in _matrices(batches, dims)), np.zeros(dims)),
                             "double").sum() / n

    def times(self, directions: np.ndarray) -> np.ndarray:
        dims, mean = self.dims, self.mean

        def part(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(directions.shape)
            for x in _matrices(batches, dims):
                centred = x - mean
                total += centred.T @ (centred @ directions)
            return total

        return _summed(self.blocks, part, "double").reshape(directions.shape) / self.n


def leading_directions(covariance: Covariance, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors as columns), largest first, at most ``wanted`` and only those above zero."""
    basis = np.random.default_rng(7).standard_normal((covariance.dims, min(BLOCK, covariance.dims)))
    while True:
        basis, _ = np.linalg.qr(basis)
        product = covariance.times(basis)
        inner = basis.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        top = values[:wanted]
        # Less variance than the rounding errors of the products is none.
        top = top[top > max(values[0], 0) * covariance.dims * 1e-14]
        residuals = np.linalg.norm(product[:, :len(top)] - basis[:, :len(top)] * top, axis=0)
        if not len(top) or residuals.max() <= RESIDUAL * top[0]:
            return top, basis[:, :len(top)]
        basis = _filtered(covariance, basis, product, values, len(top))


def _filtered(covariance: Covariance, basis: np.ndarray, product: np.ndarray, values: np.ndarray, wanted: int) -> np.ndarray:
    """Chebyshev polynomial of the covariance times ``basis``: at most 1 from 0 to the block's smallest eigenvalue, steep above."""
    middle = max(values[-1], values[0] * 1e-12) / 2
    height = np.arccosh(np.maximum(values[[0, wanted - 1]] / middle - 1, 1))
    degree = int(min(DEGREE, max(1, np.log(SPREAD) // max(height[0] - height[1], 1e-9))))
    before, now = basis, product / middle - basis
    for _ in range(degree - 1):
        before, now = now, 2 * (covariance.times(now) / middle - now) - before
    return now / np.linalg.norm(now, axis=0)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Rows of (vec_id, embedding) projected on the leading directions and scaled to unit variance.

    One row for each vector and component: vec_id, component (from 1), n (the
    vectors used), deviation (n squared times the vector's squared distance
    from the mean), whitened, explained (the component's share of the variance)
    and identity_error (how far the covariance of the whitened vectors is from
    the identity).
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    blocks = checkpointed(vectors.select("vec_id", "embedding").mapInArrow(_blocks, f"ids array<{id_type}>, n long, dims int, x binary"))
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = blocks.groupBy("dims").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dims, n = lengths
    blocks = blocks.where(F.col("dims") == dims)
    covariance = Covariance(blocks, dims, n)
    values, directions = leading_directions(covariance, components)
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance.times(scaled) - np.eye(len(values))).max()) if len(values) else 0.0
    explained, sums, mean = values / covariance.trace if len(values) else values, covariance.sums, covariance.mean

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in zip(batch.column("ids"), _matrices([batch], dims)):
                rows, k = len(x), len(explained)
                far = n * x - sums
                deviation = pa.array((far * far).sum(axis=1), mask=np.square(far.astype(float)).sum(axis=1) >= 2.0**63)
                each = pa.array(np.repeat(np.arange(rows), k))
                yield pa.record_batch({
                    "vec_id": ids.values.take(each), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), rows),
                    "n": np.full(rows * k, n), "deviation": deviation.take(each), "whitened": ((x - mean) @ scaled).ravel(),
                    "explained": np.tile(explained, rows), "identity_error": np.full(rows * k, error)})

    return blocks.select("ids", "x").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading whitened components of every usable embedding."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
