"""Whiten vectors along their principal components.

The components come from the covariance by spectral divide and conquer. The polar factor
of the covariance, shifted by its mean eigenvalue, has the eigenvalues 1 and -1 and so
gives a projector on the part of space with more variance than that. Both parts are split
again in the same way until they are lines. The polar factor itself is found by the
QR-based, dynamically weighted Halley iteration, which uses nothing but QR
factorisations and products.

Sums over the vectors are taken in integers, so they don't depend on how Spark deals out
the rows. The driver only sees matrices of the vectors' length.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import run_folder

_EPS = np.finfo(float).eps
_LARGEST = float(1 << 30)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8, scale: int = 1024,
           offset: int = 100_000) -> DataFrame:
    """Coordinates of each vector on the first ``components`` principal components, each
    with variance 1. One row per vector and component: the id, ``component`` (from 1, by
    falling variance), ``n`` (vectors in all), ``deviation`` (squared distance of ``n``
    times the vector from the sum of all), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (largest difference between the
    covariance of the results and the identity matrix).

    Entries c are rounded to the integers floor(``scale`` * c) + ``offset`` first.

    Vectors that are NULL or empty, or hold NULL, non-finite or huge entries (over 2**30),
    are left out, and so are those of another length than most. Equal vectors count each
    time, and rows may lack an id. A component without variance has ``whitened`` NULL and
    doesn't count for ``identity_error``; ``explained`` is NULL if there is no variance at
    all. A ``deviation`` over 64 bits is NULL. Other columns are ignored."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= _LARGEST))
    )
    common = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common.size if common else 1
    folder = run_folder(spark, "whitening")
    usable = rows.where(F.size("v") == size).select("id", F.transform("v", lambda c: F.floor(c * scale) + offset).alias("x"))
    usable.write.parquet(folder)
    fitted = spark.read.schema(usable.schema).parquet(folder)

    n = fitted.count()
    sums = _total(fitted, lambda x: x.sum(0), (size,))
    centre = [round(s / max(n, 1)) for s in sums]
    rest = np.array([s - n * c for s, c in zip(sums, centre, strict=True)], float)
    # Centred at whole numbers, which lie within a half of the means; ``rest`` makes up for that.
    middle = np.array(centre, float)
    squares = _total(fitted, lambda x: (x - middle).T @ (x - middle), (size, size))
    covariance = (np.array(squares, float).reshape(size, size) - np.outer(rest, rest) / max(n, 1)) / max(n, 1)

    values, axes = principal_components(covariance, min(components, size))
    trace = float(np.trace(covariance))
    varies = values > size * _EPS * max(trace, _EPS)
    values = np.where(varies, values, 0)
    to_white = np.where(varies, axes / np.sqrt(np.where(varies, values, 1)), 0)
    mean = middle + rest / max(n, 1)

    # The result's covariance, measured on the rows; its mean is zero.
    found = _total(fitted, lambda x: np.rint(_white(x, mean, to_white).T @ _white(x, mean, to_white) * 2.0 ** 40), (len(values),) * 2)
    difference = np.array([float(v) / 2.0 ** 40 / max(n, 1) for v in found]).reshape(len(values), -1) - np.eye(len(values))
    error = float(np.abs(difference[np.ix_(varies, varies)]).max(initial=0))
    explained = [float(v) / trace if trace > 0 else None for v in values]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            for low in range(0, len(batch), 2000):
                part = batch.slice(low, 2000)
                x = _matrix(part.column("x"))
                white = _white(x, mean, to_white)
                rows = np.repeat(np.arange(len(part)), count)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(part))),
                     pa.array(np.full(len(rows), n)), pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(rows)),
                     pa.array(white.ravel(), mask=np.tile(~varies, len(part))), pa.array(explained * len(part), pa.float64()),
                     pa.array(np.full(len(rows), error))],
                    names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    kind = dict(vectors.dtypes)[id_col]
    return fitted.mapInArrow(
        placed, f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    ).withColumnRenamed("id", id_col)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _white(x: np.ndarray, mean: np.ndarray, to_white: np.ndarray) -> np.ndarray:
    return (x - mean) @ to_white


def _total(fitted: DataFrame, part, shape: tuple[int, ...]) -> list[int]:
    """The sum over all rows of ``part``, an array of ``shape`` for each batch of vectors."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for low in range(0, len(batch), 2000):
                own = np.asarray(part(_matrix(batch.column("x").slice(low, 2000)))).ravel()
                own = np.array([int(v) for v in own], object)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))], names=["at", "part"]
            )

    found = fitted.select("x").mapInArrow(sums, "at int, part decimal(38, 0)").groupBy("at").agg(F.sum("part").alias("part")).collect()
    total = [0] * int(np.prod(shape))
    for at, value in found:
        total[at] = int(value)
    return total


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Per row of ``x``, the exact sum of the squares of ``n * x - sums``."""
    far = max((max(abs(n * int(low) - s), abs(n * int(high) - s)) for low, high, s in zip(x.min(0), x.max(0), sums, strict=True)), default=0) if len(x) else 0
    kind = np.int64 if far * far * len(sums) < 1 << 63 and n * int(np.abs(x).max(initial=0)) < 1 << 63 else object
    apart = n * x.astype(kind) - np.array(sums, kind)
    return [int(v) if v < 1 << 63 else None for v in (apart * apart).sum(1).tolist()]


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit
    eigenvectors as columns."""
    scale = max(np.abs(covariance).max(initial=0), np.finfo(float).tiny)
    parts, done = [np.eye(len(covariance))], []
    while parts and len(done) < count:
        basis = parts.pop()
        inner = basis.T @ covariance @ basis / scale
        halves = _split((inner + inner.T) / 2)
        if halves is None:
            done += list(basis.T)
        else:
            # What varies more comes first, so parts below the wanted components stay whole.
            parts += [basis @ halves[1], basis @ halves[0]]
    axes = np.array(done).T
    values = np.einsum("ij,ij->j", axes, covariance @ axes)
    order = np.argsort(-values, kind="stable")[:count]
    return np.maximum(values[order], 0), axes[:, order]


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces above and below a shift near the mean
    eigenvalue; None if all eigenvalues are equal to rounding."""
    size = len(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / size ** 0.5
    if size == 1 or spread <= 4 * _EPS * size:
        return None
    # An eigenvalue at the shift itself belongs to neither side; then another shift is taken.
    best = None
    for step in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
        projector = (polar_factor(matrix - (mean + step * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(float(np.trace(projector)))
        fault = np.linalg.norm(projector @ projector - projector)
        if 0 < rank < size and (best is None or fault < best[0]):
            best = fault, projector, rank
            if fault < 1e-12 * size:
                break
    if best is None:
        return None
    _, projector, rank = best
    start = np.random.default_rng(size).normal(size=(size, rank))
    for _ in range(2):
        whole, _ = np.linalg.qr(projector @ start, mode="complete")
        start = whole[:, :rank]
    return whole[:, :rank], whole[:, rank:]


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, whose eigenvalues are the signs
    of the matrix's own."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    # A lower bound of the singular values; too low a bound costs a round or two.
    least = _EPS
    for _ in range(30):
        gap = (4 * (1 - least ** 2) / least ** 4) ** (1 / 3)
        a = (1 + gap) ** 0.5 + 0.5 * (8 - 4 * gap + 8 * (2 - least ** 2) / (least ** 2 * (1 + gap) ** 0.5)) ** 0.5
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack((c ** 0.5 * x, np.eye(size))))
        after = b / c * x + (a - b / c) / c ** 0.5 * q[:size] @ q[size:].T
        after = (after + after.T) / 2
        moved = np.linalg.norm(after - x)
        x, least = after, min(1, least * (a + b * least ** 2) / (1 + c * least ** 2))
        if moved < 4 * _EPS ** (1 / 3) and 1 - least < 1e-8:
            break
    return x
