"""Whitening of embeddings: uncorrelated coordinates of unit variance along their main directions.

Entries are rounded down to 1/256 and kept as whole numbers. The covariance V is that of the
distinct vectors, so copies don't count. V itself is never formed. Its leading eigenvectors
come from Chebyshev-filtered subspace iteration on products V Q, each of which is one pass
over the stored vectors in Spark: centre a block of vectors, multiply it by the few columns
of Q and by itself transposed, and add the blocks' results up.

One cycle applies a Chebyshev polynomial of V to the subspace by its three-term recurrence.
The polynomial stays within 1 on the unwanted part of the spectrum, from 0 to the least
Ritz value of the subspace, and grows fast above it. QR and a Rayleigh-Ritz step then give
new eigenpairs with their residuals. The cycles end once the residuals certify the wanted
pairs, or when rounding keeps them from shrinking further.

Vectors that are null, empty or hold a null or non-finite entry are left out, as are vectors
of another length than most have. Rows with a null id or repeated rows are whitened like any
other. Directions without variance can't be scaled, so there are fewer components than asked
for where vectors span fewer dimensions, and no rows for an empty table or copies of a single
vector. Only the id and vector columns are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import settle

SCALE = 256
BLOCK_ROWS = 8192
GUARD = 8  # columns of the subspace for each wanted component
GROWTH = 1e10  # most that one cycle lets the first direction outgrow the unwanted ones
MERGED = 64  # partial sums that one task adds up


@dataclass(frozen=True)
class Whitening:
    """Main directions of a set of vectors, by falling variance."""

    count: int                # distinct vectors
    sums: np.ndarray          # their sum in each dimension, whole numbers
    directions: np.ndarray    # one column for each component
    variances: np.ndarray
    total_variance: float
    identity_error: float     # largest entry of the whitened covariance less the identity

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.directions / np.sqrt(self.variances)


def whole_entries(vector: Column) -> Column:
    """The vector in whole 1/256ths, or null if it can't be used."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = (F.size(entries) > 0) & F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * SCALE).cast("long")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _as_blocks(size: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(0), size)
                blocks = [vectors[i:i + BLOCK_ROWS].tobytes() for i in range(0, len(vectors), BLOCK_ROWS)]
                yield pa.record_batch([pa.array(blocks, pa.binary())], ["block"])

    return pack


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for part in batch.column(0):
            part = np.frombuffer(part.as_py())
            total = part if total is None else total + part
    if total is not None:
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])


def _total(blocks: DataFrame, tasks: int, size: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``work`` over all blocks of vectors, added up in tasks of bounded input."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (work(np.frombuffer(b.as_py(), np.int64).reshape(-1, size))
                   for batch in batches for b in batch.column(0))
        return _add_up(pa.record_batch([pa.array([r.tobytes()], pa.binary())], ["total"]) for r in results)

    partial = blocks.mapInArrow(parts, "total binary")
    while tasks > 1:
        tasks = -(-tasks // MERGED)
        partial = partial.repartition(tasks).mapInArrow(_add_up, "total binary")
    [row] = partial.collect()
    return np.frombuffer(row["total"])


def _filtered(product: Callable, basis: np.ndarray, top: float, cut: float) -> np.ndarray:
    """``basis`` under a Chebyshev polynomial that damps eigenvalues from 0 to ``cut``."""
    half = centre = cut / 2
    reach = (top - centre) / half
    degree = int(np.clip(np.log(GROWTH) / np.arccosh(max(reach, 1 + 1e-9)), 2, 16))
    sigma = first = half / (top - centre)
    before, now = basis, (product(basis) - centre * basis) * (sigma / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - sigma)
        before, now = now, (2 * following / half) * (product(now) - centre * now) - sigma * following * before
        sigma = following
    return now


def _leading_pairs(product: Callable, size: int, wanted: int, precision: float) -> tuple[np.ndarray, np.ndarray]:
    """Leading eigenvalues and eigenvectors of the matrix that ``product`` multiplies by."""
    width = min(size, max(wanted, 1) * GUARD)
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(size, width)))[0]
    best, stuck = np.inf, 0
    while True:
        image = product(basis)
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        gaps = np.linalg.norm(image - basis * values, axis=0)[:wanted]
        error = float(gaps.max() / values[0]) if values[0] > 0 else 0.0
        stuck = stuck + 1 if error > best / 2 else 0
        best = min(best, error)
        if error <= precision or (stuck >= 3 and best < 1e-9) or stuck >= 50:
            return values[:wanted], basis[:, :wanted]
        grown = _filtered(product, basis, values[0], max(values[-1], values[0] * 1e-6))
        basis = np.linalg.qr(grown / np.linalg.norm(grown, axis=0))[0]


def fit(embeddings: DataFrame, components: int = 4, precision: float = 2e-15,
        vector_column: str = "embedding") -> Whitening | None:
    """Directions learnt from every distinct vector; None if there is none to learn from.

    ``precision`` bounds the residual of each eigenpair, as a share of the first eigenvalue.
    """
    entries = embeddings.select(whole_entries(F.col(vector_column)).alias("x")).filter("x IS NOT NULL")
    distinct = settle(entries.distinct(), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return None
    size = lengths["size"]
    blocks = settle(distinct.filter(F.size("x") == size).mapInArrow(_as_blocks(size), "block binary"), "blocks")
    tasks = blocks.rdd.getNumPartitions()

    sums = _total(blocks, tasks, size, lambda x: np.append(x.sum(axis=0), len(x)).astype(float))
    count, sums = int(sums[-1]), sums[:-1]
    mean = sums / count
    total_variance = float(_total(blocks, tasks, size, lambda x: np.array([np.square(x - mean).sum()]))[0]) / count

    def product(columns: np.ndarray) -> np.ndarray:
        def work(vectors: np.ndarray) -> np.ndarray:
            centred = vectors - mean
            return (centred.T @ (centred @ columns)).ravel()

        return _total(blocks, tasks, size, work).reshape(columns.shape) / count

    values, directions = _leading_pairs(product, size, min(components, size), precision)
    kept = values > total_variance * 1e-12
    found = Whitening(count, sums.astype(np.int64), directions[:, kept], values[kept], total_variance, 0.0)
    if not kept.any():
        return found
    spread = _total(blocks, tasks, size, lambda x: (found.project(x).T @ found.project(x)).ravel()) / count
    error = float(np.abs(spread - np.eye(int(kept.sum())).ravel()).max())
    return Whitening(count, found.sums, found.directions, found.variances, total_variance, error)


def _deviations(vectors: np.ndarray, count: int, sums: np.ndarray) -> np.ma.MaskedArray:
    """Sum over dimensions of (count * x - sum)^2, masked where 64 bits can't hold it."""
    rough = np.square(vectors.astype(float) * count - sums).sum(axis=1)
    exact = np.square(vectors * count - sums).sum(axis=1)
    return np.ma.masked_array(exact, rough > 9.2e18)


def whiten(embeddings: DataFrame, whitening: Whitening | None, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Every usable vector in whitened coordinates: id, whitened (one number for each component)
    and deviation, the exact squared distance from the mean times count squared (null if it
    doesn't fit 64 bits)."""
    rows = embeddings.select(F.col(id_column), whole_entries(F.col(vector_column)).alias("x"))
    schema = rows.select(id_column, F.lit(0).cast("long").alias("deviation"),
                         F.array(F.lit(0.0)).alias("whitened")).schema
    if whitening is None or not len(whitening.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    size = len(whitening.sums)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), size)
            coordinates = whitening.project(vectors)
            deviations = _deviations(vectors, whitening.count, whitening.sums)
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * coordinates.shape[1]
            yield pa.record_batch([
                batch.column(0), pa.array(deviations.data, mask=np.ma.getmaskarray(deviations)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(coordinates.ravel()))],
                [id_column, "deviation", "whitened"])

    return rows.filter(F.size("x") == size).mapInArrow(work, schema)
