"""Whitening of embeddings: components of equal variance, the largest ones first.

1. Sums and products of all vectors are gathered by position, so the driver sees
   a covariance matrix, whose size depends on the length of vectors alone.
   Vectors are whole numbers and are centred before they are multiplied, so a
   mean far from zero costs no digits.
2. The leading eigenvalues are separated by spectrum slicing: the signs of the
   pivots in an LDL^T factorization of the covariance minus a shift tell how
   many eigenvalues lie above the shift.
3. Rayleigh quotient iteration then finds each eigenvector, tripling the right
   digits with each step, and two more counts certify which number it has.
4. Every vector is projected on the components.  The covariance of the results
   is measured and compared with the identity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.expressions import matrix
from railyard.session import Scratch

DECIMAL = pa.decimal128(38, 0)


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    rest, diagonal, beside = symmetric.astype("f8"), [], []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        mirror = rest[1:, 0].copy()
        length = -np.copysign(np.linalg.norm(mirror), mirror[0])
        beside.append(length)
        mirror[0] -= length
        rest = rest[1:, 1:]
        if norm := np.linalg.norm(mirror):
            mirror /= norm
            turned = rest @ mirror
            turned -= (mirror @ turned) * mirror
            rest = rest - 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
    return np.array([*diagonal, *rest[0]]), np.array(beside)


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of LDL^T of the shifted matrix."""
    count, pivot = 0, 1.0
    smallest = np.finfo("f8").tiny / np.finfo("f8").eps
    for d, b in zip(diagonal, [0.0, *beside], strict=True):
        pivot = d - shift - b * b / pivot
        if abs(pivot) < smallest:
            pivot = -smallest
        count += pivot > 0
    return count


def leading_components(covariance: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``n`` largest eigenvalues and, as rows, their unit eigenvectors; those of no variance are left out.

    Eigenvalues that agree to double precision get any orthogonal eigenvectors.
    """
    size, scale = len(covariance), np.linalg.norm(covariance)
    blur = 8 * size * np.finfo("f8").eps * scale
    diagonal, beside = tridiagonal(covariance) if size else (np.zeros(0), np.zeros(0))
    above = lambda shift: count_above(diagonal, beside, shift)
    values, vectors, random = [], np.zeros((0, size)), np.random.default_rng(5)
    for number in range(1, min(n, above(blur) if size else 0) + 1):
        low, high = 0.0, 1.1 * scale
        while True:
            # Halve until only this eigenvalue is left between low and high, or until they can't be told apart.
            while high - low > blur and not (above(low) == number and above(high) == number - 1):
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= number else (low, middle)
            value, vector = _iterate(covariance, (low + high) / 2, random.normal(size=size), vectors, blur)
            if low - blur <= value <= high + blur and above(value + 2 * blur) < number <= above(value - 2 * blur):
                break
            if high - low <= blur:
                raise ArithmeticError(f"component {number} has no certain place among the eigenvalues")
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _iterate(covariance: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray, blur: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its eigenvector, which is orthogonal to those found before."""
    value = shift
    for step in range(40):
        shifted = covariance - value * np.identity(len(covariance))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(shifted + blur / 8 * np.identity(len(covariance)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        quotient = vector @ covariance @ vector
        if step >= 3 and np.linalg.norm(covariance @ vector - quotient * vector) <= blur / 8:
            return quotient, vector
        if step >= 2:  # the first steps keep the shift, to settle on the eigenvalue next to it
            value = quotient
    return quotient, vector


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum of each component."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = matrix(batch.column(0)).astype("i8").sum(axis=0)
                yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "sums": [sums]})

    parts = vectors.select("vector").mapInArrow(add, "n long, sums array<long>")
    total = parts.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("sum")).orderBy("pos").collect()
    return (total[0].n if total else 0), np.array([r["sum"] for r in total], "i8")


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of all vectors, with divisor n."""
    centre = np.rint(sums / n)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(centre), len(centre)))
        for batch in batches:
            if batch.num_rows:
                centred = matrix(batch.column(0)) - centre
                products += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"row": np.arange(len(centre)), "products": list(products)})

    parts = vectors.select("vector").mapInArrow(multiply, "row long, products array<double>")
    cells = parts.select("row", F.posexplode("products")).groupBy("row", "pos").agg(F.sum("col").alias("product")).toArrow()
    products = np.zeros((len(centre), len(centre)))
    products[cells.column("row").to_numpy(), cells.column("pos").to_numpy()] = cells.column("product").to_numpy()
    left = (sums - n * centre) / n  # what rounding the means to whole numbers left
    return products / n - np.outer(left, left)


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """``vectors(vec_id, vector)``, whole numbers -> a row for each vector and component.

    The columns are ``vec_id``, ``component`` (from 1, by falling variance),
    ``n`` (vectors), ``deviation`` (squared distance from the mean times n^2,
    exact), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (the largest departure of the covariance of ``whitened``
    from the identity).  All vectors have the same length and no nulls.  Every
    row is a vector, also where ids are null or repeated.  Components without
    variance are left out, so equal vectors alone give no rows.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    vectors = scratch.write(vectors.select("vec_id", "vector"), "vectors")
    n, sums = _sums(vectors)
    covariance = _covariance(vectors, n, sums) if n else np.zeros((0, 0))
    values, axes = leading_components(covariance, components)
    explained = values / np.trace(covariance) if len(values) else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                off = n * matrix(batch.column(1)).astype("i8") - sums
                small = len(sums) * float(np.abs(off).max(initial=0)) ** 2 < 2**62
                squares = ((off if small else off.astype(object)) ** 2).sum(axis=1)
                deviation = pa.array(squares, pa.int64()).cast(DECIMAL) if small else pa.array(list(squares), DECIMAL)
                whitened = off / n @ axes.T / np.sqrt(values)
                yield pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.array(list(whitened))], ["vec_id", "deviation", "whitened"])

    projected = scratch.write(vectors.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>"), "projected")
    at = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    measured = projected.agg(F.count(F.lit(1)), *[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in at]).first()[1:]
    error = max((abs(found - (i == j)) for found, (i, j) in zip(measured, at, strict=True)), default=0.0)
    shares = F.array(*map(F.lit, explained.tolist())).cast("array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
