"""Whiten embeddings: project them on their principal components and scale each to variance one.

Each partition keeps the eigenvectors and eigenvalues of the vectors it has seen. A further
vector is a rank-one update of them: the new eigenvalues are the roots of a secular equation,
and directions that the vector does not touch are left alone (deflation). Partitions' spectra
are combined in the same way, one eigenvector after the other. A last pass over all vectors
projects their exact covariance onto the combined basis and rotates it (Rayleigh-Ritz).

Entries are held as whole numbers, so sums and means are exact however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STEP, SHIFT, LARGEST = 1024, 100_000, float(1 << 40)
EPS = np.finfo(float).eps
# Partial results meet in so many tasks before one task combines these.
FAN = 32


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights**2 / (poles - x)), one above each pole, as nearest pole and distance from it.

    ``poles`` ascend without repeats and no weight is zero. Distances keep full precision even for a root
    that almost meets its pole.
    """
    size, squares = len(poles), weights**2
    ends = np.append(poles, poles[-1] + squares.sum())
    gaps = np.diff(ends)
    middle = 1 + (squares / (poles - (poles + gaps / 2)[:, None])).sum(1)
    right = (middle < 0) & (np.arange(size) < size - 1)
    origin = np.arange(size) + right
    low, high = np.where(right, -gaps / 2, 0.0), np.where(right, 0.0, gaps)
    high = np.where((middle >= 0) & ~right, gaps / 2, high)
    low[-1] = gaps[-1] / 2 if middle[-1] < 0 else 0.0
    x = (low + high) / 2
    away = poles - poles[origin][:, None]
    below, above = ends[:-1] - poles[origin], ends[1:] - poles[origin]
    lower = np.tri(size)
    for _ in range(80):
        terms = away - x[:, None]
        parts = squares / terms
        value, noise = 1 + parts.sum(1), EPS * (1 + np.abs(parts).sum(1))
        done = np.abs(value) <= 8 * noise
        if done.all():
            break
        parts /= terms
        slope, left = parts.sum(1), (parts * lower).sum(1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # The equation with only the two nearest poles, fitted to value and slopes here, is a quadratic.
        p, q = below - x, above - x
        c = value - p * left - q * (slope - left)
        a, b = (p + q) * value - p * q * slope, p * q * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(all="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        following = x + step
        following = np.where((following > low) & (following < high), following, (low + high) / 2)
        x = np.where(done, x, following)
    return origin, x


@dataclass
class Spectrum:
    """Number, sums and scatter of some vectors; the scatter as eigenvalues and the eigenvectors in columns."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def update(self, vector: np.ndarray) -> None:
        """Add the outer product of ``vector`` with itself to the scatter."""
        weights = vector @ self.vectors
        norm = np.sqrt(weights @ weights)
        small = 8 * EPS * max(self.values[-1], norm * norm)
        if norm * norm <= small * EPS:
            return
        # Equal eigenvalues leave their eigenvectors free: turn them so that only one meets the vector.
        apart = np.diff(self.values) > small
        if not apart.all():
            edges = np.concatenate([[0], np.flatnonzero(apart) + 1, [len(weights)]])
            for a, b in zip(edges, edges[1:]):
                length = np.sqrt(weights[a:b] @ weights[a:b])
                if b - a > 1 and length > 0:
                    mirror = weights[a:b].copy()
                    mirror[-1] += np.copysign(length, mirror[-1])
                    mirror /= np.sqrt(mirror @ mirror)
                    self.vectors[:, a:b] -= np.outer(self.vectors[:, a:b] @ mirror, 2 * mirror)
                    weights[a:b] = 0
                    weights[b - 1] = -np.copysign(length, mirror[-1])
        active = np.flatnonzero(np.abs(weights) * norm > small)
        if not len(active):
            return
        poles, weights = self.values[active], weights[active]
        origin, x = secular_roots(poles, weights)
        # Weights for which the roots found are exact give eigenvectors that are orthogonal.
        apart = (poles[origin] - poles[:, None]) + x
        ratios = poles - poles[:, None]
        np.fill_diagonal(ratios, 1.0)
        weights = np.copysign(np.sqrt(np.abs((apart / ratios).prod(1))), weights)
        turn = weights[:, None] / apart
        turn /= np.sqrt((turn * turn).sum(0))
        self.vectors[:, active] = self.vectors[:, active] @ turn
        self.values[active] = poles[origin] + x
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, other: Spectrum) -> None:
        """Take in the vectors of ``other``, by one update for each of its eigenvectors and one for the means."""
        if other.count and self.count:
            between = other.sums / other.count - self.sums / self.count
            self.update(between * np.sqrt(self.count * other.count / (self.count + other.count)))
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.update(vector * np.sqrt(value))
        self.count += other.count
        self.sums = self.sums + other.sums

    def add_copies(self, vector: np.ndarray, copies: int) -> None:
        """Take in ``copies`` of one vector of whole numbers."""
        if self.count:
            away = (self.count * vector - self.sums) / self.count
            self.update(away * np.sqrt(self.count * copies / (self.count + copies)))
        self.count += copies
        self.sums = self.sums + copies * vector


@dataclass
class Whitening:
    """Number and exact sums of the fitted vectors, their components in columns with variances, and the total variance."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``count`` times each vector's distance from the mean, exactly; as Python numbers where 64 bits are too few."""
        if len(vectors) and int(np.abs(vectors).max()) * self.count >= 1 << 61:
            vectors = vectors.astype(object)
        return self.count * vectors - self.sums

    def project(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.count).astype(float) @ self.components / np.sqrt(self.variances)


def whole_vectors(batch: pa.RecordBatch, column: str, size: int) -> np.ndarray:
    entries = batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(entries * STEP).astype(np.int64).reshape(-1, size) + SHIFT


def usable_vectors(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows with a vector of finite entries below 2**40 in size and of the usual length, and that length."""
    entries = F.col(column)
    sound = F.coalesce(F.forall(entries, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)), F.lit(False))
    rows = vectors.where(sound & (F.size(entries) > 0))
    usual = rows.groupBy(F.size(entries).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    return rows.where(F.size(entries) == size), size


def _combined(vectors: DataFrame, column: str, partial: Callable[[Iterator[pa.RecordBatch]], list[np.ndarray]], combine: Callable) -> list[np.ndarray] | None:
    """Arrays that ``partial`` makes of each partition, combined by twos in a tree of tasks."""
    schema = "part int, arrays array<binary>"

    def row(arrays: list[np.ndarray]) -> pa.RecordBatch:
        part = TaskContext.get().partitionId()
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "arrays": pa.array([[a.tobytes() for a in arrays]], pa.list_(pa.binary()))})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (arrays := partial(batches)) is not None:
            yield row(arrays)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = None
        for batch in batches:
            for arrays in batch.column("arrays").to_pylist():
                whole = combine(whole, arrays)
        if whole is not None:
            yield row(whole)

    partials = vectors.select(column).mapInArrow(first, schema).repartition(FAN, "part").mapInArrow(merge, schema)
    whole = partials.repartition(1).mapInArrow(merge, schema).first()
    return whole and list(whole["arrays"])


def _spectrum(arrays: list[bytes], size: int) -> Spectrum:
    count, sums, values, vectors = arrays
    return Spectrum(int(np.frombuffer(count, np.int64)[0]), np.frombuffer(sums, np.int64), np.frombuffer(values).copy(), np.frombuffer(vectors).reshape(size, size).copy())


def _summed(vectors: DataFrame, column: str, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple) -> np.ndarray:
    """The sum of the arrays that ``part`` makes of all batches."""

    def partial(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        return [sum(map(part, batches), np.zeros(shape))]

    def combine(whole: list | None, arrays: list[bytes]) -> list[np.ndarray]:
        return [np.frombuffer(arrays[0]).reshape(shape) + (whole[0] if whole else 0)]

    found = _combined(vectors, column, partial, combine)
    return np.frombuffer(found[0]).reshape(shape) if found else np.zeros(shape)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """The mean of all vectors and the ``components`` directions in which they vary most.

    Each entry c counts as the whole number floor(1024 c) + 100000. Rows without a usable vector
    are left out, see ``usable_vectors``. Directions without variance are no components, so equal
    vectors, one vector and an empty table have none. Equal vectors of a batch are one update.
    """
    rows, size = usable_vectors(vectors, column)
    if not size:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)

    def arrays(spectrum: Spectrum) -> list[np.ndarray]:
        return [np.array([spectrum.count]), spectrum.sums, spectrum.values, np.ascontiguousarray(spectrum.vectors)]

    def partial(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray] | None:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            for vector, copies in zip(*np.unique(whole_vectors(batch, column, size), axis=0, return_counts=True)):
                spectrum.add_copies(vector, int(copies))
        return arrays(spectrum) if spectrum.count else None

    def combine(whole: list | None, part: list[bytes]) -> list[np.ndarray]:
        spectrum = _spectrum(part, size)
        if whole is not None:
            before = Spectrum(int(whole[0][0]), *whole[1:])
            before.add(spectrum)
            spectrum = before
        return arrays(spectrum)

    found = _spectrum(_combined(rows, column, partial, combine), size)
    basis = Whitening(found.count, found.sums, found.vectors, np.ones(size), 0.0)

    def projected(batch: pa.RecordBatch) -> np.ndarray:
        sides = basis.project(basis.centred(whole_vectors(batch, column, size)))
        return sides.T @ sides

    variances, turn = np.linalg.eigh(_summed(rows, column, projected, (size, size)) / found.count)
    chosen = np.argsort(-variances)[:components]
    chosen = chosen[variances[chosen] > 1e-12 * variances.max()]
    return Whitening(found.count, found.sums, found.vectors @ turn[:, chosen], variances[chosen], float(variances.sum()))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Rows with a usable vector, with their ``whitened`` entries and ``deviation``.

    ``deviation`` is the squared distance from the mean times the square of the number of fitted
    vectors, exactly; null beyond 64 bits. Columns of the input with these names, in any letter
    case, give way. Repeated rows are all kept.
    """
    rows, size = usable_vectors(vectors, column)
    rows = rows.drop(*(name for name in rows.columns if name.lower() in ("whitened", "deviation")))
    if size != len(model.sums):
        rows = rows.limit(0)
    kept, largest = rows.columns, (1 << 63) - 1

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = model.centred(whole_vectors(batch, column, size))
            if len(centred) and int(np.abs(centred).max()) ** 2 * size > largest:
                centred = centred.astype(object)
            deviation = [x if x <= largest else None for x in (centred * centred).sum(1).tolist()]
            new = [pa.array(list(model.project(centred)), pa.list_(pa.float64())), pa.array(deviation, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*kept, "whitened", "deviation"])

    added = [T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())]
    return rows.mapInArrow(apply, T.StructType([*rows.schema.fields, *added]))


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    rows, size = usable_vectors(vectors, column)
    width = len(model.variances)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        sides = model.project(model.centred(whole_vectors(batch, column, size)))
        return np.vstack([sides.T @ sides, sides.sum(0)])

    if not width:
        return 0.0
    found = _summed(rows, column, moments, (width + 1, width)) / model.count
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(width)).max())


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's first eight whitened entries, a row for each, beside how well the components fit."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    explained = F.array(*(F.lit(float(x / model.total)) for x in model.variances)).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )
