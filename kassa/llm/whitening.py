"""Whitened principal components of embeddings, from an exact characteristic polynomial.

1. Components are scaled and rounded down to whole numbers, and equal vectors count once. Each task
   adds up their products exactly; together they give the scatter matrix in whole numbers.
2. Its characteristic polynomial is found modulo many primes, each by reduction to Hessenberg form in
   some task, and put together by Chinese remaindering. The product of the primes exceeds what the
   trace allows for any coefficient, so the polynomial is exact.
3. All its roots are real, so the sign changes of its coefficients, moved to a point, count the
   roots above that point. That isolates each of the largest roots, and bisection narrows it to
   ``BITS`` bits behind the point.
4. Inverse iteration in as many digits finds the null space of the matrix less each root. A root that
   repeats gives as many vectors at right angles.

What reaches the driver is the square of the number of dimensions, whatever the number of vectors.

Rows take no part when their vector is null or empty or a component is null, infinite or not a
number. Vectors of different lengths are separate sets, each with its own components. Vectors that
don't vary at all, or not in so many directions, have fewer components; an empty table has none.
Rows that repeat an id or a vector each get their own result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal, localcontext
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import read_table, stored

SCALE = 256
BITS = 96
_EXACT = 2**53  # floats hold whole numbers up to here


class Components(NamedTuple):
    """What a vector is whitened with: the number of distinct vectors, their sums, one direction per
    column divided by the root of its scatter, and the share of the variance that each explains."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: list[float]
    identity_error: float = 0.0


# ------------------------------------------------------------------------------ 1. scatter matrix


def _products(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows in whole numbers without a limit."""
    largest = int(np.abs(rows).max(initial=1)) or 1
    most = _EXACT // largest**2
    if not most:
        return rows.astype(object).T @ rows.astype(object)
    parts = (rows[i : i + most].astype(float) for i in range(0, len(rows), most))
    return sum((part.T @ part).astype(np.int64).astype(object) for part in parts)


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, row numbers and vectors for each length in the batch."""
    lengths = np.array(batch.column("length"))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        flat = batch.column("x").take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield int(length), rows, flat.reshape(len(rows), -1)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for length, _, x in _matrices(batch):
            own = _products(np.concatenate([np.ones((len(x), 1), np.int64), x], 1))
            total[length] = total.get(length, 0) + own
    for length, own in total.items():
        i, j = np.triu_indices(len(own))
        yield pa.record_batch(
            [pa.array(np.full(len(i), length)), pa.array(i), pa.array(j),
             pa.array([Decimal(int(v)) for v in own[i, j]], pa.decimal128(38, 0))],
            ["length", "i", "j", "product"])


def _scatter(fit: DataFrame) -> dict[int, tuple[int, list[int], np.ndarray]]:
    """For each length: n, the sums, and n squared times the covariance matrix."""
    rows = fit.mapInArrow(_summed, "length long, i long, j long, product decimal(38,0)").groupBy(
        "length", "i", "j").agg(F.sum("product").cast("decimal(38,0)").alias("product")).collect()
    products: dict[int, np.ndarray] = {}
    for length, i, j, value in rows:
        own = products.setdefault(length, np.zeros((length + 1, length + 1), object))
        own[i, j] = own[j, i] = int(value)
    return {length: (own[0, 0], own[0, 1:], own[0, 0] * own[1:, 1:] - np.outer(own[0, 1:], own[0, 1:]))
            for length, own in products.items()}


# ------------------------------------------------------------------- 2. characteristic polynomial


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime p, from the constant on."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        m = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - m[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * m % p).sum(1)) % p
    found = np.zeros((d + 1, d + 1), np.int64)  # row m: polynomial of the first m rows and columns
    found[0, 0] = 1
    for m in range(d):
        found[m + 1, 1:] = found[m, :-1]
        factor, chain = np.empty(m + 1, np.int64), 1
        for i in range(m, -1, -1):
            factor[i] = int(h[i, m]) * chain % p
            chain = chain * int(h[i, i - 1]) % p
        found[m + 1] = (found[m + 1] - (factor[:, None] * found[: m + 1] % p).sum(0)) % p
    return found[d]


def _is_prime(n: int) -> bool:
    """Certain for odd n below 3,215,031,751."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), from the constant on, for a symmetric matrix of whole numbers
    without negative eigenvalues."""
    d, trace = len(matrix), int(np.trace(matrix))
    most = 2 * (Fraction(trace, d) + 1) ** d  # no coefficient is larger, by the means of the roots
    primes, modulus, p = [], 1, 2**31 - 1
    while modulus <= most:
        if _is_prime(p):
            primes.append(p)
            modulus *= p
        p -= 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [polynomial_modulo(matrix, p) for p in batch.column("p").to_pylist()]
            yield pa.record_batch([batch.column("p"), pa.array(own, pa.list_(pa.int64()))],
                                  ["p", "rest"])

    rests = spark.createDataFrame([(p,) for p in primes], "p long").mapInArrow(
        run, "p long, rest array<long>").collect()
    found, modulus = [0] * (d + 1), 1
    for p, rest in rests:
        inverse = pow(modulus, -1, p)
        found = [x + modulus * ((r - x) * inverse % p) for x, r in zip(found, rest)]
        modulus *= p
    return [x - modulus if 2 * x > modulus else x for x in found]


# ----------------------------------------------------------------------------- 3. largest roots


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots, all of them real, lie above ``point``."""
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += point * moved[i - 1]
    signs = [x > 0 for x in moved if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bits: int = BITS) -> list[Fraction]:
    """The ``count`` largest positive roots, repeated ones as often as they occur, rounded up to
    ``bits`` bits behind the point; fewer if there are fewer."""
    d = len(polynomial) - 1
    fine = [c << bits * (d - i) for i, c in enumerate(polynomial)]
    found = []
    for k in range(1, min(count, roots_above(polynomial, 0)) + 1):
        low, high = 0, (-polynomial[-2] << bits) + 1  # no root exceeds their sum
        within = [roots_above(fine, low), 0]  # roots above either end
        while high - low > 1:
            middle = (low + high) // 2
            if within[0] - within[1] == 1:  # isolated: the sign tells the side
                value = 0
                for c in reversed(fine):
                    value = value * middle + c
                above = within[1] if not value or (value > 0) == (within[1] % 2 == 0) else within[0]
            else:
                above = roots_above(fine, middle)
            if above >= k:
                low, within[0] = middle, above
            else:
                high, within[1] = middle, above
        found.append(Fraction(high, 1 << bits))
    return found


# ------------------------------------------------------------------------------- 4. null spaces


def _solved(matrix: np.ndarray, right: np.ndarray, least: Decimal) -> np.ndarray:
    """x with matrix @ x = right; a pivot of 0, as in a singular matrix, counts as ``least``."""
    a, d = np.concatenate([matrix, right[:, None]], 1), len(matrix)
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or least
        a[k + 1 :, k:] -= (a[k + 1 :, k] / a[k, k])[:, None] * a[k, k:]
    x = np.zeros(d, object)
    for k in range(d - 1, -1, -1):
        x[k] = (a[k, d] - (a[k, k + 1 : d] @ x[k + 1 :] if k < d - 1 else 0)) / a[k, k]
    return x


def eigenvectors(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix of whole numbers, one column for each root."""
    found: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = 60 + len(str(int(np.trace(matrix)))) + BITS // 3
        exact = np.vectorize(Decimal, otypes=[object])
        whole = exact(matrix)
        least = Decimal(10) ** (20 - context.prec)
        for k, root in enumerate(roots):
            less = whole - exact(np.eye(len(matrix), dtype=int)) * (
                Decimal(root.numerator) / root.denominator)
            x = exact(np.random.default_rng(k).integers(1, 1000, len(matrix)))
            for _ in range(3):
                x = _solved(less, x, least)
                x = x / np.abs(x).max()
                for other in found:  # keeps the vectors of a repeated root apart
                    x = x - (x @ other) * other
                x = x / (x @ x).sqrt()
            found.append(x)
    return np.array(found, float).T


# ---------------------------------------------------------------------------------- whitening


def _projected(models: dict[int, Components], columns: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, x in _matrices(batch):
                if length not in models:
                    continue
                own = models[length]
                away = own.n * x - own.sums
                values, k = away.astype(float) @ own.directions, len(own.explained)
                out = {"length": np.full(len(x) * k, length), "component": np.tile(np.arange(1, k + 1), len(x)),
                       "n": np.full(len(x) * k, own.n), "deviation": np.repeat((away * away).sum(1), k),
                       "whitened": values.ravel(), "explained": np.tile(own.explained, len(x)),
                       "identity_error": np.full(len(x) * k, own.identity_error)}
                if "vec_id" in columns:
                    out["vec_id"] = batch.column("vec_id").take(pa.array(np.repeat(rows, k)))
                if "values" in columns:
                    out = {"length": np.full(len(x), length), "values": pa.array(list(values))}
                yield pa.record_batch([pa.array(out[c]) for c in columns], columns)

    return run


def _identity_errors(fit: DataFrame, models: dict[int, Components], count: int) -> dict[int, float]:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    rows = fit.mapInArrow(_projected(models, ["length", "values"]), "length long, values array<double>")
    found = rows.groupBy("length").agg(*[
        F.covar_pop(F.get("values", F.lit(i)), F.get("values", F.lit(j))) for i, j in pairs]).collect()
    return {row[0]: max(abs(value - (i == j)) for value, (i, j) in zip(row[1:], pairs) if value is not None)
            for row in found}


def whitened_components(vectors: DataFrame, count: int = 4, scale: int = SCALE) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) and each of the ``count`` strongest components,
    numbered from 1: vec_id, component, n (distinct vectors), deviation (squared distance of n times
    the vector from the sum of all), whitened (the vector's place along the component, with variance
    1), explained (the component's share of the variance) and identity_error."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where((F.size("embedding") > 0) & sound).select(
        F.col("vec_id").cast("long"), whole.alias("x"), F.size("embedding").cast("long").alias("length"))
    fit = stored(usable.select("x", "length").distinct(), "distinct-vectors")
    models = {}
    for length, (n, sums, scatter) in _scatter(fit).items():
        roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), count)
        if roots:
            models[length] = Components(
                n, sums.astype(np.int64), eigenvectors(scatter, roots) / np.sqrt(np.array(roots, float)),
                [float(root / int(np.trace(scatter))) for root in roots])
    for length, error in _identity_errors(fit, models, count).items():
        models[length] = models[length]._replace(identity_error=error)
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return usable.mapInArrow(_projected(models, columns), (
        "vec_id long, component long, n long, deviation long, whitened double, explained double, "
        "identity_error double")).withColumn("component", F.col("component").cast("int"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest components of every embedding."""
    return whitened_components(read_table(spark, tables_dir, "embeddings"))
