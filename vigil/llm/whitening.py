"""Whitens embeddings: uncorrelated components of variance one, largest first.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred
vectors X.  Each step is one pass that multiplies Xv and then X'u.  The driver
only keeps vectors as long as an embedding: a left vector u, which has an entry
per row, is written as X p, so tasks compute it again from p, and its inner
products with earlier ones follow from their X'u.  Both sides are fully
reorthogonalised.  The singular values and right vectors of the small
bidiagonal matrix give the deviations and components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import stored
from vigil.session import load_table

GRID = 64
OFFSET = 1_000_000
_BLOCK = 4096  # vectors held as one matrix
_LARGEST = 2**46  # entries beyond this have no exact place on the grid


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector rounded down to whole 64ths (array ``x`` of longs, without the offset).

    Vectors that are null, empty, of an unusual length, or hold a null, a
    non-finite number or one beyond 2**46 are left out.
    """
    whole = f"size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < {_LARGEST}D)"
    usable = vectors.where(whole).selectExpr("cast(vec_id as long) as vec_id", f"transform(embedding, c -> cast(floor({GRID}D * c) as long)) as x")
    usual = usable.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size("x") == (usual["n"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors packed into the bytes of matrices, so that later passes read no single rows."""
    for batch in batches:
        for i in range(0, batch.num_rows, _BLOCK):
            part = batch.slice(i, _BLOCK)
            yield pa.RecordBatch.from_arrays([pa.array([part.num_rows]), pa.array([_matrix(part.column("x")).tobytes()])], ["n", "block"])


def _summed(blocks: DataFrame, of_block, kind: str) -> list:
    """Entry-wise sum of the array that ``of_block`` makes of each matrix of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for n, block in zip(batch.column("n").to_pylist(), batch.column("block").to_pylist()):
                total = total + of_block(np.frombuffer(block, np.int64).reshape(n, -1))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "part"])

    rows = blocks.mapInArrow(run, f"at long, part {kind}").groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)" if kind == "long" else kind)))
    return [value for _, value in sorted(rows.collect())]


@dataclass
class Whitening:
    """``n`` distinct vectors with the sums ``sums`` per dimension; components (rows), their variances and shares of all variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def __post_init__(self):
        parts = [divmod(s, self.n) for s in self.sums]  # the mean is whole + rest / n
        self.whole, self.rest = np.array([w for w, _ in parts], np.int64), np.array([r for _, r in parts], np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean; the large whole part goes before anything is rounded."""
        return (x - self.whole) - self.rest / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over the dimensions of (n * x - sum) ** 2, exact."""
        apart = x - self.whole
        if (int(np.abs(apart).max(initial=0)) + 1) ** 2 * self.n**2 * x.shape[1] < 2**63:
            return ((apart * self.n - self.rest) ** 2).sum(1).tolist()
        return [sum((a * self.n - r) ** 2 for a, r in zip(row, self.rest.tolist())) for row in apart.tolist()]


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def bidiagonalise(multiply, size: int, wanted: int, total: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X and their right vectors (rows).

    ``multiply(p)`` gives X'Xp and the squared length of Xp; ``total`` is the
    squared length of all rows of X.  Stops early only when these vectors have
    converged and what is left of ``total`` is too little for a missed one.
    """
    random = np.random.default_rng(5)
    start = random.normal(size=size)
    right, left, images = [start / np.linalg.norm(start)], [], []
    b, found, tiny = np.zeros((size, size + 1)), 0.0, 1e-12 * max(total, 1e-300) ** 0.5
    for j in range(size):
        p = right[j] - (b[j - 1, j] * left[j - 1] if j else 0)
        for _ in range(2 if left else 0):  # against every earlier u: its product with Xp is that of X'u with p
            p = p - np.array(left).T @ (np.array(images) @ p)
        image, squared = multiply(p)
        b[j, j] = length = max(squared, 0) ** 0.5
        if length > tiny:
            left.append(p / length)
            images.append(image / length)
        else:
            b[j, j] = 0
            left.append(np.zeros(size))
            images.append(np.zeros(size))
        found += b[j, j] ** 2 + (b[j - 1, j] ** 2 if j else 0)
        rest = _orthogonal(images[j] - b[j, j] * right[j], right)
        length = np.linalg.norm(rest)
        if length > tiny:
            b[j, j + 1] = length
        else:  # these vectors span all they reach; go on from a new one
            rest = _orthogonal(random.normal(size=size), right)
            length = np.linalg.norm(rest)
        if j + 1 < size and (j < wanted or j % 8):
            right.append(rest / length)
            continue
        u, values, v = np.linalg.svd(b[: j + 1, : j + 1])
        converged = (b[j, j + 1] * np.abs(u[-1, :wanted]) <= 1e-14 * values[0]).all()
        if j + 1 == size or (converged and total - found < values[wanted - 1] ** 2):
            break
        right.append(rest / length)
    return values[:wanted], v[:wanted] @ np.array(right)


def fit_whitening(grid: DataFrame, components: int = 16) -> Whitening | None:
    """Fit to each distinct vector of ``grid`` once; None without vectors.

    Components without variance are left out.  The distinct vectors are stored
    once, in blocks; a step of the fit reads these and returns one number per
    dimension.
    """
    blocks = stored(grid.select("x").distinct().mapInArrow(_blocks, "n long, block binary"), "vector-blocks")
    n = blocks.agg(F.sum("n")).first()[0]
    if not n:
        return None
    sums = [int(s) for s in _summed(blocks, lambda x: x.sum(0), "long")]
    model = Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), np.zeros(0))
    total = _summed(blocks, lambda x: (model.centred(x) ** 2).sum(keepdims=True).ravel(), "double")[0]

    def multiply(p: np.ndarray) -> tuple[np.ndarray, float]:
        def products(x: np.ndarray) -> np.ndarray:
            centred = model.centred(x)
            u = centred @ p
            return np.r_[u @ centred, u @ u]

        found = np.array(_summed(blocks, products, "double"))
        return found[:-1], found[-1]

    values, vectors = bidiagonalise(multiply, len(sums), min(components, len(sums)), total)
    held = values**2 > 1e-18 * total
    variances = values[held] ** 2 / n
    model = Whitening(n, sums, vectors[held], variances, variances * n / total if total else variances)
    if held.any():
        k = len(variances)
        squares = lambda x: (lambda w: np.r_[(w.T @ w).ravel(), w.sum(0)])(model.project(x))
        found = np.array(_summed(blocks, squares, "double")) / n
        means = found[k * k :]
        model.identity_error = float(np.abs(found[: k * k].reshape(k, k) - np.outer(means, means) - np.eye(k)).max())
    return model


_SCHEMA = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def whiten(grid: DataFrame, model: Whitening) -> DataFrame:
    """A row per vector and component, numbered from 1: the whitened value and what the model says of the component.

    ``deviation`` is the vector's squared distance from the mean, times n squared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.variances)
        for batch in batches:
            for i in range(0, batch.num_rows if k else 0, _BLOCK):
                part = batch.slice(i, _BLOCK)
                x, rows = _matrix(part.column("x")), np.repeat(np.arange(part.num_rows), k)
                deviations = pa.array(model.deviations(x), pa.decimal128(38, 0)).take(pa.array(rows))
                columns = [np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(rows), model.n), deviations, model.project(x).ravel()]
                columns += [np.tile(model.explained, len(x)), np.full(len(rows), model.identity_error)]
                names = [f.split()[0] for f in _SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([part.column("vec_id").take(pa.array(rows)), *map(pa.array, columns)], names)

    return grid.mapInArrow(run, _SCHEMA)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their 16 main components; a deviation too large for a long is null."""
    grid = grid_vectors(load_table(spark, sf_dir, "embeddings"))
    model = fit_whitening(grid)
    if model is None:
        return spark.createDataFrame([], _SCHEMA.replace("decimal(38,0)", "long"))
    return whiten(grid, model).withColumn("deviation", F.expr("try_cast(deviation as long)"))
