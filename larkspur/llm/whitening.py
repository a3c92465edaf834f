"""Project embeddings on their leading principal components, each scaled to variance one.

Spark sums up the covariance of all distinct vectors; its leading eigenvalues are found by
spectrum slicing. Counting the positive pivots of LDLt of the shifted covariance tells how
many eigenvalues lie above the shift, so halving an interval isolates the one with a given
number. From there, Rayleigh quotient iteration converges cubically, and two more counts,
just above and just below the result, certify that it has this number.

Vectors are rounded down to whole steps of 1/64, so sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import stored
from larkspur.sources import read_table

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 16
# Larger entries would not keep their steps in double precision.
LARGEST_ENTRY = 2.0 ** 40
EPSILON = float(np.finfo("float64").eps)


def levels(vector: Column) -> Column:
    """The vector in whole steps, from zero up for usual entries. It is missing if the vector
    is missing or empty or has an entry that is missing, not finite or beyond 2 ** 40."""
    entries = vector.cast("array<double>")
    fits = (F.size(entries) > 0) & F.forall(
        entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST_ENTRY))
    return F.when(fits, F.transform(entries, lambda c: F.floor(c * STEPS).cast("long") + OFFSET))


class Spectrum:
    """Eigenvalues of a symmetric matrix by their number, from the largest down."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.size = len(matrix)
        self.bound = float(np.abs(matrix).sum(1).max())
        self.margin = 8 * self.size * EPSILON * (self.bound or 1.0)
        self.diagonal, self.beside = self._tridiagonal()

    def _tridiagonal(self) -> tuple[list[float], list[float]]:
        """Diagonal and squared neighbours of a similar tridiagonal matrix, whose pivots
        can be counted without exchanging rows."""
        a = self.matrix.astype("float64")
        for k in range(self.size - 2):
            mirror = a[k + 1:, k].copy()
            mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
            length = np.linalg.norm(mirror)
            if length > 0:
                mirror /= length
                a[k + 1:, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1:, k:])
                a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ mirror, mirror)
        return np.diag(a).tolist(), [0.0, *np.square(np.diag(a, -1)).tolist()]

    def count_above(self, shift: float) -> int:
        """How many eigenvalues are larger than ``shift``."""
        count, pivot = 0, 1.0
        for own, beside in zip(self.diagonal, self.beside):
            pivot = own - shift - beside / pivot
            if pivot == 0:
                pivot = -EPSILON * (self.bound or 1.0)
            count += pivot > 0
        return count

    def certified(self, value: float, number: int) -> bool:
        return self.count_above(value + self.margin) < number <= self.count_above(value - self.margin)

    def leading(self, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """The largest eigenvalues, falling, and their unit vectors as columns.

        Those that rounding can't tell from zero are left out.
        """
        values, vectors = [], np.zeros((self.size, 0))
        for number in range(1, min(wanted, self.size) + 1):
            low, high = -self.bound - self.margin, self.bound + self.margin
            while True:
                middle = (low + high) / 2
                if self.count_above(middle) >= number:
                    low = middle
                else:
                    high = middle
                alone = self.count_above(low) == number and self.count_above(high) == number - 1
                if alone or high - low <= self.margin:
                    value, vector = self._refined((low + high) / 2, vectors)
                    if self.certified(value, number):
                        break
                    if high - low <= self.margin / 4:
                        raise ArithmeticError(f"eigenvalue {number} could not be certified")
            if value <= self.margin:
                break
            values.append(value)
            vectors = np.c_[vectors, vector]
        return np.array(values), vectors

    def _refined(self, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
        """Rayleigh quotient iteration from ``shift``, apart from the vectors found before."""
        vector = np.random.default_rng(found.shape[1]).standard_normal(self.size)
        value, residual = shift, np.inf
        for step in range(30):
            try:
                vector = np.linalg.solve(self.matrix - value * np.eye(self.size), vector)
            except np.linalg.LinAlgError:
                value += self.margin
                continue
            for _ in range(2):
                vector -= found @ (found.T @ vector)
                vector /= np.linalg.norm(vector)
            # The first steps keep the shift, so that the vector nearest to it wins.
            quotient = float(vector @ self.matrix @ vector)
            before, residual = residual, float(np.linalg.norm(self.matrix @ vector - quotient * vector))
            if step >= 2:
                value = quotient
                if residual >= before / 2 and residual <= self.margin:
                    break
        return quotient, vector


class Whitening(NamedTuple):
    """``rows`` distinct vectors with their ``sums``; eigenvalues and unit vectors of their
    covariance; its ``trace``; and how far the whitened covariance is from the identity."""

    rows: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x * self.rows - self.sums) / self.rows

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> list[int]:
        """The exact sum of squares of ``rows * x - sums``."""
        apart = x * self.rows - self.sums
        if np.square(apart.astype("float64")).sum(1).max(initial=0) < 2.0 ** 62:
            return np.square(apart).sum(1).tolist()
        return [sum(c * c for c in row) for row in apart.tolist()]


def _summed(fit: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``of(x)``, a matrix for each batch of vectors, over all batches.

    Every task adds up its own batches, so what is shuffled depends on the number of
    dimensions and tasks, not on the rows.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(of(np.stack(batch["x"].to_list())) for batch in batches if len(batch))
        if np.ndim(total):
            yield pd.DataFrame({"line": range(len(total)), "entries": list(total)})

    def add(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": lines["line"][:1], "entries": [np.sum(np.stack(lines["entries"].to_list()), 0)]})

    layout = f"line int, entries array<{kind}>"
    lines = fit.mapInPandas(partial, layout).groupBy("line").applyInPandas(add, layout).collect()
    return np.array([row.entries for row in sorted(lines, key=lambda row: row.line)])


def fit_whitening(vectors: DataFrame, *, components: int = COMPONENTS) -> Whitening | None:
    """Fit on every distinct vector of the column ``x``, as made by ``levels``.

    Missing vectors take no part, nor do those without the most frequent length. There may be fewer
    components than wanted: at most one for each dimension in which the vectors differ. Without
    any vector there is no result.
    """
    fit = stored(vectors.where("x IS NOT NULL").select("x").distinct(), "distinct-vectors")
    length = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return None
    fit = fit.where(F.size("x") == length["size"])
    sums, rows = _summed(fit, lambda x: x.sum(0)[None, :], "long")[0], length["count"]
    start = Whitening(rows, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0, 0.0)

    def products(model: Whitening, apply: Callable) -> np.ndarray:
        def of(x: np.ndarray) -> np.ndarray:
            z = apply(model, x)
            return z.T @ z
        return _summed(fit, of, "double") / rows

    covariance = products(start, Whitening.centred)
    values, axes = Spectrum((covariance + covariance.T) / 2).leading(components)
    fitted = start._replace(values=values, vectors=axes, trace=float(np.trace(covariance)))
    if not len(values):
        return fitted
    error = np.abs(products(fitted, Whitening.apply) - np.eye(len(values))).max()
    return fitted._replace(identity_error=float(error))


def whitened(x: Column, model: Whitening) -> Column:
    """A struct of ``deviation`` (exact, as a decimal) and ``whitened``, one number for each
    component. Both are missing for vectors that the model can't take."""
    size = len(model.sums)

    @F.pandas_udf("deviation string, whitened array<double>")
    def make(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block = np.stack(batch.to_list()) if len(batch) else np.zeros((0, size), "int64")
            yield pd.DataFrame({"deviation": [str(d) for d in model.deviations(block)],
                                "whitened": list(model.apply(block))})

    made = make(F.when(F.size(x) == size, x).otherwise(F.array_repeat(F.lit(0).cast("long"), size)))
    return F.when(F.size(x) == size, F.struct(made["deviation"].cast("decimal(38,0)").alias("deviation"),
                                              made["whitened"].alias("whitened")))


def whitened_components(df: DataFrame, *, key: str = "vec_id", vector: str = "embedding",
                        components: int = COMPONENTS) -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error``: a row for each
    component of each row that takes part. Repeated rows and missing keys stay as they are.

    Vectors that ``levels`` or ``fit_whitening`` leave out give no rows, nor does a table
    whose vectors are all equal.
    """
    rows = df.select(F.col(key).alias("key"), levels(F.col(vector)).alias("x")).where("x IS NOT NULL")
    model = fit_whitening(rows, components=components)
    if model is None or not len(model.values):
        model, rows = Whitening(0, np.zeros(1), np.ones(1), np.ones((1, 1)), 1.0, 0.0), rows.limit(0)
    explained = F.array(*[F.lit(float(v) / model.trace) for v in model.values])
    made = rows.where(F.size("x") == len(model.sums)).select("key", whitened(F.col("x"), model).alias("made"))
    return made.select("key", "made.deviation", F.posexplode("made.whitened").alias("place", "whitened")).select(
        F.col("key").alias(key), (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
        "deviation", "whitened", explained[F.col("place")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen leading components of all embeddings. A deviation too large for a long is missing."""
    made = whitened_components(read_table(spark, data_dir, "embeddings"))
    return made.withColumn("deviation", F.col("deviation").try_cast("long"))
