"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance of centred rows is factored without ever forming it in one
step, whose rounding would lose small components: each pass over the rows
multiplies them by the inverse of the triangular factor found so far, adds up
the products of all their columns and factors these once more (Cholesky, the
first time with a small shift that keeps it defined). After three passes the
product R of the factors is that of a QR factorisation to double precision, and
the singular values and vectors of R are those of the rows. Only arrays of the
width of a vector squared leave a task.

Vectors hold whole numbers here, so sums and means are exact. Equal vectors are
fitted once, however often they occur. Components without variance can't be
whitened and are left out: equal vectors, or a single one, give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.totals import add_up
from clickflow.llm.words import after_id
from clickflow.sources.tables import read_table

#: Components returned for each vector.
COMPONENTS = 16
#: Passes of the factorisation; the third brings the columns to full precision.
PASSES = 3
#: Embeddings are rounded down to whole 64ths, counted from a positive offset.
GRID, OFFSET = 64, 1_000_000
#: Entries from here on don't fit the grid's whole numbers and count as not finite.
LARGEST = 2.0**24
_LONG = 2**63 - 1


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: the count and sums of the fitted vectors, and the components."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total_variance: float

    def offsets(self, rows: np.ndarray) -> np.ndarray:
        """n times each row's distance from the mean, exact."""
        return self.n * rows - self.sums

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (self.offsets(rows) / self.n) @ self.vectors / np.sqrt(self.variances)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _factor(products: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular factor of a matrix of column products, shifted if asked or singular."""
    if not shift:
        try:
            return np.linalg.cholesky(products).T
        except np.linalg.LinAlgError:
            shift = len(products) ** 2 * np.finfo(float).eps
    return np.linalg.cholesky(products + shift * max(np.trace(products), 1e-300) * np.eye(len(products))).T


def fit_whitening(fitted: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the rows of ``x`` (array<int> of ``width`` entries); None without any variance."""
    total = add_up(fitted, lambda b: np.append(_rows(b.column("x")).sum(0), b.num_rows), width + 1, "long")
    n, sums = int(total[-1]), total[:-1]
    if n < 2:
        return None
    factor = np.eye(width)
    for turn in range(PASSES):

        def products(batch: pa.RecordBatch, factor=factor) -> np.ndarray:
            centred = (n * _rows(batch.column("x")) - sums) / n
            columns = np.linalg.solve(factor.T, centred.T)
            return (columns @ columns.T).ravel()

        shift = 0.0 if turn else 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2
        gram = add_up(fitted, products, width * width).reshape(width, width)
        if not gram.any():
            return None
        factor = _factor(gram, min(shift, 1e-3)) @ factor
    _, sizes, vectors = np.linalg.svd(factor)
    variances = sizes**2 / n
    kept = np.flatnonzero(variances > width * np.finfo(float).eps * variances[0])[:components]
    return Whitening(n, sums, vectors[kept].T, variances[kept], float(variances.sum()))


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten the vectors ``x`` (array<int>) of rows with an ``id``; one output row per component.

    Columns: id, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors fitted), ``deviation`` (sum of squares of n*x - S, exact; null
    beyond a long), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error``, the largest entry of the whitened rows'
    covariance minus the identity. All vectors need one width: those of another
    than the most common one (of equally common ones, the largest) are left
    out, and so are null and empty vectors. Null and repeated ids stay.
    """
    rows = rows.where(F.size("x") > 0).select("id", "x")
    fitted = rows.select("x").distinct().checkpoint()
    schema = after_id(rows, "component int, n long, deviation long, whitened double, explained double, identity_error double")
    widths = fitted.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    fitted = fitted.where(F.size("x") == (widths["width"] if widths else 0))
    model = fit_whitening(fitted, widths["width"], components) if widths else None
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    k = len(model.variances)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        white = model.apply(_rows(batch.column("x")))
        return (white.T @ white).ravel()

    error = float(np.abs(add_up(fitted, products, k * k).reshape(k, k) / model.n - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch.column("x"))
            offsets = model.offsets(x)
            fits = (offsets.astype(float) ** 2).sum(1) < _LONG / 2
            deviation = np.where(fits, (np.where(fits[:, None], offsets, 0) ** 2).sum(1), 0)
            row = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), model.n)),
                    pa.array(deviation[row], mask=~fits[row]),
                    pa.array(model.apply(x).ravel()),
                    pa.array(np.tile(model.variances / model.total_variance, len(x))),
                    pa.array(np.full(len(row), error)),
                ],
                schema.names,
            )

    return rows.where(F.size("x") == widths["width"]).mapInArrow(run, schema)


def on_grid(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Vectors as whole numbers: (id, x). Vectors that are null or hold null or non-finite entries go."""

    def fits(c: Column) -> Column:
        return F.abs(c.cast("double")) < LARGEST

    x = F.transform(vector, lambda c: F.when(fits(c), (F.floor(c.cast("double") * GRID) + OFFSET).cast("int")))
    return vectors.select(F.col(vector_id).alias("id"), x.alias("x")).where(F.forall("x", lambda c: c.isNotNull()))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16 largest whitened components of each embedding."""
    return whiten(on_grid(read_table(spark, base_dir, "embeddings"))).withColumnRenamed("id", "vec_id")
