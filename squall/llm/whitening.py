"""Whitening of embeddings: rotated to uncorrelated components of unit variance.

The rows are reduced to the covariance of their distinct vectors, a matrix as wide
as one vector. Its eigenvectors come from spectral divide and conquer: the polar
factor of the covariance, shifted by a value between its eigenvalues, gives the
projectors on the two invariant subspaces on either side of the shift, and each is
split again until single components are left. Every row is then projected on the
leading ones, which are broadcast."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.tables import stored

EPS = np.finfo(float).eps
STEP, OFFSET = 64, 1_000_000  # a vector's entry c is kept as the whole number floor(STEP * c) + OFFSET


# ---------------------------------------------------------------- spectral divide and conquer

def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix by the QR-based,
    dynamically weighted Halley iteration (Nakatsukasa, Bai and Gygi 2010)."""
    x, low, one = a / np.linalg.norm(a), EPS, np.eye(len(a))
    for _ in range(30):
        ratio = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + ratio)
        u = root + np.sqrt(np.maximum(8 - 4 * ratio + 8 * (2 - low**2) / (low**2 * root), 0)) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(w) * x, one]))
        last, x = x, v / w * x + (u - v / w) / np.sqrt(w) * q[:len(a)] @ q[len(a):].T
        low = min(1.0, low * (u + v * low**2) / (1 + w * low**2))
        if np.linalg.norm(x - last) <= np.cbrt(EPS) and 1 - low < 10 * EPS:
            break
    return (x + x.T) / 2


def leading_components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their
    unit eigenvectors as columns."""
    random = np.random.default_rng(11)
    scale = max(np.linalg.norm(a), np.finfo(float).tiny)
    values, vectors = [], []
    todo = [(a, np.eye(len(a)))]  # blocks of falling eigenvalues, the highest on top
    while todo and len(values) < most:
        block, basis = todo.pop()
        n, middle = len(block), np.trace(block) / len(block)
        shifted = block - middle * np.eye(n)
        if n == 1 or np.linalg.norm(shifted) <= 4 * n * EPS * scale:  # equal eigenvalues: any basis will do
            values += [middle] * n
            vectors += list(basis.T)
            continue
        # some eigenvalues lie above their mean and some below it
        above = (polar_factor(shifted) + np.eye(n)) / 2
        rank = min(max(round(np.trace(above)), 1), n - 1)
        q = np.linalg.qr(above @ random.normal(size=(n, rank)))[0]
        q = np.linalg.qr(np.hstack([above @ q, random.normal(size=(n, n - rank))]))[0]
        for part in (q[:, rank:], q[:, :rank]):
            inner = part.T @ block @ part
            todo.append(((inner + inner.T) / 2, basis @ part))
    order = np.argsort(values, kind="stable")[::-1][:most]
    return np.array(values)[order], np.array(vectors).reshape(-1, len(a))[order].T


# ---------------------------------------------------------------- moments and projection

@dataclass
class Whitening:
    """What whitens a row x of ``width`` entries: (x - sums / n) @ axes / sqrt(values)."""
    width: int
    n: int
    sums: list[int]
    values: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.n, self.sums) @ self.axes / np.sqrt(self.values)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): the rows whose vector is neither null nor empty and wholly finite,
    each entry c as the whole number floor(64 * c) + 1000000."""
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    odd = F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return v.where((F.size("v") > 0) & ~odd).select(
        "vec_id", F.transform("v", lambda c: F.floor(c * STEP).cast("long") + OFFSET).alias("x"))


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """x - sums / n, the whole part of the mean taken off first, without rounding."""
    whole = np.array([s // n for s in sums])
    return (x - whole) - np.array([s % n / n for s in sums])


def summed_products(x: DataFrame, rows_of, width: int) -> np.ndarray:
    """The sum of outer products of ``rows_of(x)`` over all rows, added up within each
    task and then by matrix row."""
    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                y = rows_of(matrix(batch.column(0).slice(at, 4096)))
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total))], ["i", "row"])

    rows = x.select("x").mapInArrow(products, "i long, row array<double>")
    sums = rows.select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v"))
    out = np.zeros((width, width))
    for i, j, v in sums.toLocalIterator():
        out[i, j] = v
    return out


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_whitening(x: DataFrame, most: int = 16) -> Whitening | None:
    """The whitening of vectors ``x``, each distinct one counted once; None without
    any. The most frequent length is the width, of equally frequent ones the
    greatest. Components without variance are left out."""
    widths = x.groupBy(F.size("x").alias("w")).count().orderBy(F.desc("count"), F.desc("w")).first()
    if widths is None:
        return None
    width = widths["w"]
    fit = stored(x.where(F.size("x") == width).select("x").distinct(), "distinct_vectors")
    sums = fit.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s"), F.count("v").alias("n"))
    by_place = sorted(sums.collect())
    n, totals = by_place[0]["n"], [r["s"] for r in by_place]
    covariance = summed_products(fit, lambda y: centred(y, n, totals), width) / n
    trace = np.trace(covariance)
    values, axes = leading_components(covariance, most)
    real = values > width * EPS * trace
    model = Whitening(width, n, totals, values[real], axes[:, real], values[real] / (trace or 1.0), 0.0)
    if real.any():
        white = summed_products(fit, model.apply, int(real.sum())) / n
        model.identity_error = float(np.abs(white - np.eye(len(white))).max())
    return model


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error): each row of
    ``vectors`` (vec_id, embedding) in its ``most`` leading components.

    ``n`` is the number of distinct vectors fitted and ``deviation`` the exact sum of
    squares of n * x less the sum of all x. ``explained`` is each component's share of
    the variance; ``identity_error`` is how far the covariance of the result is from
    the identity at most. Vectors that are null, empty or not wholly finite, or of
    another length than most, are left out."""
    x = whole_vectors(vectors)
    model = fit_whitening(x, most)
    kind = x.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches):
        m = shared.value
        sums = np.array(m.sums, dtype=object)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                rows = matrix(part.column(1))
                # whole numbers of any size: the squares may pass 64 bits
                apart = ((rows.astype(object) * m.n - sums) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "vec_id": part.column(0).to_pandas(), "n": m.n, "deviation": [Decimal(int(d)) for d in apart],
                    "whitened": list(m.apply(rows)), "explained": [m.explained] * len(rows),
                    "identity_error": m.identity_error}), schema=pa.schema([
                        ("vec_id", part.schema.field(0).type), ("n", pa.int64()), ("deviation", pa.decimal128(38, 0)),
                        ("whitened", pa.list_(pa.float64())), ("explained", pa.list_(pa.float64())),
                        ("identity_error", pa.float64())]))

    return x.where(F.size("x") == model.width).mapInArrow(project, schema)
