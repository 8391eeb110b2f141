"""Whitening directions of embeddings from a bidiagonal singular value solver.

Forming a covariance matrix squares the condition of the data. Here centred rows are reduced by QR
factorisations instead: every block of rows leaves a small triangle, and triangles are merged in a
tree. One task then solves the last triangle. Householder reflections make it bidiagonal, the
differential quotient-difference algorithm with shifts (dqds) finds its singular values to high
relative accuracy, and a twisted factorisation for each of them gives its direction. Rows are
projected on these directions where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import text as t

#: Components become whole multiples of 1 / SCALE. Moving them all alike would change no result.
SCALE = 64
COMPONENTS = 32
#: Triangles that are merged in one task at most, besides those of one task of the first step.
GROUPS = 64
EPS = np.finfo(float).eps


# --- the solver: small matrices, in one task ------------------------------------------------------

def reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """``v`` and ``length`` such that ``x - 2 v (v @ x)`` is ``length`` in its first place, else 0."""
    length = -np.copysign(np.sqrt((x * x).sum()), x[0])
    v = x.copy()
    v[0] -= length
    norm = np.sqrt((v * v).sum())
    return (v / norm if norm else v), float(length)


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right reflections of the bidiagonal form of a square ``r``:
    ``right.T @ r.T @ r @ right`` is the square of the bidiagonal matrix."""
    a, size = r.copy(), len(r)
    right = np.eye(size)
    above = np.zeros(max(0, size - 1))
    diagonal = np.zeros(size)
    for k in range(size):
        v, diagonal[k] = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 1 < size:
            v, above[k] = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return diagonal, above, right


def dqds(q: list[float], e: list[float]) -> list[float]:
    """The squared singular values, highest first, of an unreduced bidiagonal matrix with squared
    diagonal ``q`` and squared upper diagonal ``e``.

    Each sweep subtracts a shift that must not pass the least value left. A shift that turned out
    too high is quartered and tried again, and in the end left out. All other steps only add,
    multiply and divide positive numbers, which keeps small values accurate."""
    found, total, q, e = [], 0.0, list(q), list(e)
    shift = 0.0
    while len(q) > 1:
        if e[-1] <= EPS * EPS * (total + q[-1]) or e[-1] * q[-1] == 0:
            found.append(total + q.pop())
            e.pop()
            shift = 0.0
            continue
        d = q[0] - shift
        next_q, next_e, least = [], [], d
        for i, above in enumerate(e):
            here = d + above
            if d < 0 or here == 0:
                break
            ratio = q[i + 1] / here
            next_q.append(here)
            next_e.append(above * ratio)
            d = d * ratio - shift
            least = min(least, d)
        else:
            if d >= 0:
                total += shift
                q, e = [*next_q, d], next_e
                # The least pivot bounds the least value from above; most of it is a good next shift.
                shift = least * (1 - 2 * min(0.5, (e[-1] / max(q[-1], 1e-300)) ** 0.5)) if least else 0.0
                continue
        shift = shift / 4 if shift > EPS * total else 0.0
    found.append(total + q[0])
    return sorted(found, reverse=True)


def twisted(q: np.ndarray, e: np.ndarray, value: float, skip: set[int]) -> tuple[np.ndarray, int]:
    """The unit eigenvector for ``value`` of the squared bidiagonal matrix, and where the
    factorisation from the top meets the one from the bottom. It is the place with the least
    remainder that is not in ``skip``.

    The squared matrix has the diagonal ``q[i] + e[i - 1]`` and beside it ``sqrt(q[i] * e[i])``."""
    size = len(q)
    beside = np.sqrt(q[:-1] * e)
    tiny = EPS * EPS * q.max()
    # Stationary transformation: pivots from the top, with s = pivot - q.
    down, s = np.empty(size), -value
    top = np.empty(size)
    for i in range(size):
        top[i] = s
        down[i] = q[i] + s
        if abs(down[i]) < tiny:
            down[i] = -tiny
        if i + 1 < size:
            s = s * e[i] / down[i] - value
    # Progressive transformation: pivots from the bottom.
    up, p = np.empty(size), q[-1] - value
    bottom = np.empty(size)
    bottom[-1] = p
    for i in range(size - 2, -1, -1):
        up[i + 1] = e[i] + p
        if abs(up[i + 1]) < tiny:
            up[i + 1] = -tiny
        p = p * q[i] / up[i + 1] - value
        bottom[i] = p
    remainder = np.abs(top + bottom + value)
    remainder[list(skip)] = np.inf
    k = int(np.nanargmin(remainder))
    z = np.zeros(size)
    z[k] = 1
    for i in range(k - 1, -1, -1):
        z[i] = -z[i + 1] * beside[i] / down[i]
    for i in range(k, size - 1):
        z[i + 1] = -z[i] * beside[i] / up[i + 1]
    return z / np.sqrt((z * z).sum()), k


def principal_directions(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of ``r``, highest first, and their right directions as columns.
    Directions in which ``r`` has no extent beyond rounding are left out."""
    size = len(r)
    if not np.abs(r).max(initial=0):
        return np.zeros(0), np.zeros((size, 0))
    diagonal, above, right = bidiagonalise(r)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    # A zero on the diagonal is moved by less than the rounding of the reduction.
    q = np.maximum(np.abs(diagonal) / scale, EPS * EPS) ** 2
    e = (above / scale) ** 2
    cuts = [0, *(np.flatnonzero(np.sqrt(e) <= EPS * (np.sqrt(q[:-1]) + np.sqrt(q[1:]))) + 1), size]
    signs = np.cumprod(np.concatenate([[1], np.where(diagonal[:-1] * above < 0, -1, 1)]))
    values, vectors = [], []
    least = (size * EPS) ** 2 * (q + np.append(e, 0)).max()
    for low, high in zip(cuts, cuts[1:]):
        block_q, block_e = q[low:high], e[low:high - 1]
        near: list[np.ndarray] = []
        used: set[int] = set()
        before = np.inf
        for value in dqds(block_q.tolist(), block_e.tolist()):
            if value <= least:
                break
            if before - value > 1e-3 * before:
                near, used = [], set()
            z, k = twisted(block_q, block_e, value, used) if high - low > 1 else (np.ones(1), 0)
            # Directions of close values are made orthogonal, twice for full accuracy.
            for other in near * 2:
                z = z - other * (other * z).sum()
            z /= np.sqrt((z * z).sum())
            near.append(z)
            before = value
            # Values too close to part give the same vector from the same place.
            if len(near) > 1 or value * EPS * 100 >= before - value > 0:
                used.add(k)
            values.append(value)
            vectors.append(np.concatenate([np.zeros(low), z, np.zeros(size - high)]))
    order = np.argsort(values)[::-1]
    found = np.array(vectors).reshape(len(values), size)[order]
    return np.array(values)[order] * scale ** 2, right @ (found * signs).T


# --- the data: rows in blocks, triangles in a tree ------------------------------------------------

@dataclass
class Triangle:
    """``rows`` rows with these column ``sums``; ``r.T @ r`` is the sum of squares around their mean."""

    rows: int
    sums: np.ndarray
    r: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> Triangle:
        if not len(block):
            return cls(0, np.zeros(0), np.zeros((0, 0)))
        return cls(len(block), block.sum(axis=0), np.linalg.qr(block - block.mean(axis=0), mode="r"))

    def __add__(self, other: Triangle) -> Triangle:
        if not self.rows or not other.rows:
            return self if self.rows else other
        size = max(len(self.sums), len(other.sums))
        a, b = (np.pad(part.sums, (0, size - len(part.sums))) for part in (self, other))
        both = self.rows + other.rows
        apart = (a / self.rows - b / other.rows) * np.sqrt(self.rows * other.rows / both)
        rows = [np.pad(part.r, ((0, 0), (0, size - part.r.shape[1]))) for part in (self, other)]
        return Triangle(both, a + b, np.linalg.qr(np.vstack([*rows, apart]), mode="r"))

    def square(self) -> np.ndarray:
        size = len(self.sums)
        return np.pad(self.r, ((0, size - len(self.r)), (0, 0)))


TRIANGLE = "part int, n long, sums array<double>, r array<double>"
SCHEMA = pa.schema([("part", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.float64())),
                    ("r", pa.list_(pa.float64()))])


def to_arrow(part: int, found: Triangle) -> dict[str, list]:
    return {"part": [part], "n": [found.rows], "sums": [found.sums], "r": [found.r.ravel()]}


def merge(table: pa.Table) -> Triangle:
    found = Triangle.of(np.zeros((0, 0)))
    for row in table.to_pylist():
        size = len(row["sums"])
        found += Triangle(row["n"], np.array(row["sums"]),
                          np.reshape(row["r"], (len(row["r"]) // max(1, size), size)))
    return found


def whole_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are not null and hold only finite numbers, and their scaled components. A
    shorter vector is filled with zeros."""
    lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keep = column.is_valid().to_numpy(zero_copy_only=False).copy()
    keep[row[~np.isfinite(values)]] = False
    scaled = np.zeros((len(column), int(lengths.max(initial=0))))
    scaled[row, place] = np.floor(SCALE * values)
    return keep, scaled[keep, :lengths[keep].max(initial=0)]


def triangle_of(df: DataFrame, rows) -> DataFrame:
    """One row of ``TRIANGLE`` for all of ``rows(batch)`` over the batches of ``df``."""
    t.use_short_batches(df.sparkSession)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Triangle.of(np.zeros((0, 0)))
        for batch in batches:
            found += Triangle.of(rows(batch))
        part = TaskContext.get().partitionId() % GROUPS
        yield pa.RecordBatch.from_pydict(to_arrow(part, found), SCHEMA)

    def join(table: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(to_arrow(0, merge(table)), SCHEMA)

    return (df.mapInArrow(fold, TRIANGLE).groupBy("part").applyInArrow(join, TRIANGLE)
            .groupBy("part").applyInArrow(join, TRIANGLE))


@dataclass(frozen=True)
class Whitening:
    """What whitens a row ``x``: ``(x - sums / rows) @ directions``."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    #: Each component's share of the variance.
    explained: list[float]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The whitening of ``vectors(embedding)`` to at most ``components`` dimensions, by falling
    variance. Directions without variance can't be whitened and are left out."""

    def solve(batch: pa.RecordBatch) -> dict:
        found = merge(pa.Table.from_batches([batch]))
        values, directions = (principal_directions(found.square()) if len(found.sums)
                              else (np.zeros(0), np.zeros((0, 0))))
        scales = np.sqrt(found.rows / values[:components])
        return {"n": [found.rows], "sums": [found.sums],
                "explained": [values[:components] / (found.r ** 2).sum()],
                "directions": [(directions[:, :components] * scales).ravel()]}

    fitted = t.map_batches(
        triangle_of(vectors.select("embedding"), lambda batch: whole_rows(batch.column(0))[1]), solve,
        "n long, sums array<double>, explained array<double>, directions array<double>").first()
    if fitted is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), [])
    return Whitening(fitted["n"], np.array(fitted["sums"]),
                     np.reshape(fitted["directions"], (len(fitted["sums"]), len(fitted["explained"]))),
                     fitted["explained"])


def centred(rows: np.ndarray, by: Whitening) -> np.ndarray:
    """``rows`` times their number, minus their sums: whole numbers."""
    return by.rows * np.pad(rows, ((0, 0), (0, len(by.sums) - rows.shape[1]))) - by.sums


def whiten(vectors: DataFrame, by: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened)`` for every row of ``vectors(vec_id, embedding)`` that is not
    null and holds only finite numbers. ``deviation`` is the squared length of the row's centred
    multiple, exact as long as sums of components stay below 2 ** 53."""
    shared = vectors.sparkSession.sparkContext.broadcast(by)

    def squares(rows: np.ndarray) -> list[int]:
        largest = np.abs(rows).max(initial=0)
        whole = rows.astype(np.int64 if largest ** 2 * max(1, rows.shape[1]) < 2.0 ** 62 else object)
        return [int(total) for total in (whole * whole).sum(axis=1)]

    def project(batch: pa.RecordBatch) -> dict:
        keep, rows = whole_rows(batch.column("embedding"))
        rows = centred(rows, shared.value)
        return {"vec_id": batch.column("vec_id").filter(pa.array(keep)),
                "deviation": [Decimal(total) if total < 10 ** 38 else None for total in squares(rows)],
                "whitened": list(rows / max(1, shared.value.rows) @ shared.value.directions)}

    return t.map_batches(vectors.select("vec_id", "embedding"), project,
                         "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """The largest absolute entry of the covariance of ``whitened(whitened)`` minus the identity."""
    rows = lambda batch: np.array(batch.column(0).to_pylist(), float).reshape(batch.num_rows, -1)
    row = triangle_of(whitened.select("whitened"), rows).first()
    if row is None or not row["sums"]:
        return 0.0
    r = np.reshape(row["r"], (-1, len(row["sums"])))
    return float(np.abs(np.einsum("ki,kj->ij", r, r) / row["n"] - np.eye(r.shape[1])).max())


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for each sound vector and component, with the measures of the whole whitening.

    Without sound vectors, or without variance in them, there are no rows."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    by = fit(vectors)
    rows = whiten(vectors, by)
    shares = F.array(*map(F.lit, by.explained)).cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"),
                    F.lit(by.rows).cast("long").alias("n"),
                    F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
                    shares[F.col("place")].alias("explained"),
                    F.lit(identity_error(rows)).alias("identity_error")))
