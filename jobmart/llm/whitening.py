"""Whiten vectors by the exact principal components of their integer scatter.

1. Entries become integers, whose sums and products add up exactly over all tasks. The scatter
   matrix n * sum(x x^T) - S S^T is thus an exact integer matrix, n^2 times the covariance.
2. Its characteristic polynomial is computed modulo many primes at once, by reduction to
   Hessenberg form, and put together by Chinese remaindering.
3. All its roots are real, so the sign changes of the polynomial moved to a point count exactly
   the roots above that point. Bisection on integers gives each root to ROOT_BITS binary places.
4. Inverse iteration in fixed-point numbers finds the null space of the matrix less the root.

Steps 2 to 4 see one matrix whose size is the vectors' length, whatever the number of rows.
Their time grows with the fourth to fifth power of that length; it is meant for a few hundred.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPONENTS = 8
STEPS = 1024          # integer steps of one unit
LARGEST = 2.0 ** 40   # entries are held within this many steps
ROOT_BITS = 64
SUMS = "i int, j int, total decimal(38,0)"


def integer_matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of floor(STEPS * entry); a constant added to them all would change no result here."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(STEPS * flat), -LARGEST, LARGEST).reshape(len(vectors), -1)


def scatter(rows: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """(n, S, n * sum(x x^T) - S S^T) of ``vector``, exactly."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = integer_matrix(batch["vector"])
            x = np.c_[np.ones(len(x)), x]
            # Products of doubles are exact while no sum can reach 2^53.
            block = max(1, int(2.0 ** 52 / max(1.0, np.abs(x).max()) ** 2)) if len(x) else 1
            if block < 64:
                x, block = x.astype(np.int64).astype(object), len(x)
            for at in range(0, len(x), block):
                part = x[at:at + block]
                total = total + (part.T @ part).astype(object)
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(
                [Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], names=["i", "j", "total"])

    sums = rows.select("vector").mapInArrow(add, SUMS).groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    known = {(r["i"], r["j"]): int(r["total"]) for r in sums}
    n, width = known[0, 0], max(j for _, j in known)
    s = [known[0, j] for j in range(1, width + 1)]
    return n, s, [[n * known[min(i, j) + 1, max(i, j) + 1] - s[i] * s[j] for j in range(width)] for i in range(width)]


def primes_below(limit: int, count: int) -> np.ndarray:
    """The ``count`` largest primes below ``limit``."""
    small = np.arange(3, math.isqrt(limit) + 1, 2)
    small = np.array([2, *[p for p in small if (p % small[small <= math.isqrt(p)]).all()]])
    found = []
    for n in range(limit - 1, 1, -1):
        if len(found) == count:
            break
        if (n % small[small <= math.isqrt(n)]).all():
            found.append(n)
    return np.array(found, np.int64)


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverse of each value modulo its prime; 0 for 0."""
    power, result, base = primes - 2, np.ones_like(values), values.copy()
    while power.any():
        result = np.where(power & 1, result * base % primes, result)
        base, power = base * base % primes, power >> 1
    return result


def characteristic_residues(matrix: list[list[int]], primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(t - matrix), lowest first, modulo each of the ``primes``."""
    d, each = len(matrix), np.arange(len(primes))
    h = np.array(np.array(matrix, object)[None] % primes.astype(object)[:, None, None], np.int64)
    p = primes[:, None]
    for k in range(d - 2):
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        h[each, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[each, pivot]
        h[each, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[each, :, pivot]
        factor = h[:, k + 2:, k] * _inverse(h[:, k + 1, k], primes)[:, None] % p
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, k + 1][:, None] % p[..., None]) % p[..., None]
        for i in range(k + 2, d):
            h[:, :, k + 1] = (h[:, :, k + 1] + factor[:, i - k - 2, None] * h[:, :, i]) % p
    minors = np.zeros((d + 1, len(primes), d + 1), np.int64)
    minors[0, :, 0] = 1
    for k in range(1, d + 1):
        minors[k, :, 1:] = minors[k - 1, :, :-1]
        below = np.ones_like(primes)
        for i in range(k, 0, -1):
            minors[k] = (minors[k] - (h[:, i - 1, k - 1] * below % primes)[:, None] * minors[i - 1]) % p
            below = below * h[:, i - 1, i - 2] % primes if i > 1 else below
    return minors[d]


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(t - matrix), lowest first, for a matrix without negative eigenvalues."""
    d, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # No coefficient is larger than that of (t + trace / d)^d.
    bound = max(math.comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    primes = primes_below(2 ** 31, (2 * bound).bit_length() // 30 + 1)
    residues = characteristic_residues(matrix, primes)
    modulus = math.prod(map(int, primes))
    weights = [modulus // int(p) * pow(modulus // int(p), -1, int(p)) for p in primes]
    whole = [sum(int(r) * w for r, w in zip(column, weights)) % modulus for column in residues.T]
    return [c - modulus if 2 * c > modulus else c for c in whole]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots are larger than ``point``, if all are real: the sign changes after a move to it."""
    c = polynomial.copy()
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += point * c[j + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, trace: int) -> list[int]:
    """The largest positive roots in falling order, each in units of 2^-ROOT_BITS and rounded down."""
    d = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (d - k) for k, c in enumerate(polynomial)]
    found = []
    for k in range(1, min(count, roots_above(scaled, 0)) + 1):
        low, high = 0, found[-1] + 1 if found else (trace << ROOT_BITS) + 1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= k else (low, middle)
        found.append(low)
    return found


def eigenvectors(matrix: list[list[int]], roots: list[int]) -> np.ndarray:
    """A unit eigenvector for each root, as rows; those of equal roots are at right angles."""
    d = len(matrix)
    bits = 2 * ROOT_BITS + max(abs(v) for row in matrix for v in row).bit_length()
    found: list[np.ndarray] = []
    for k, root in enumerate(roots):
        a = np.array([[v << bits for v in row] for row in matrix], object)
        a[range(d), range(d)] -= root << bits - ROOT_BITS
        v = np.array([(1 + (i * (k + 7)) % 11) << bits for i in range(d)], object)
        order, factors = [], []
        for c in range(d):
            pivot = c + int(np.argmax(np.abs(a[c:, c])))
            a[[c, pivot]] = a[[pivot, c]]
            a[c, c] = a[c, c] or 1
            factor = (a[c + 1:, c] << bits) // a[c, c]
            a[c + 1:, c:] -= factor[:, None] * a[c, c:] >> bits
            order.append(pivot)
            factors.append(factor)
        for _ in range(3):
            for c in range(d):
                v[[c, order[c]]] = v[[order[c], c]]
                v[c + 1:] -= factors[c] * v[c] >> bits
            for c in reversed(range(d)):
                v[c] = (v[c] << bits) // a[c, c]
                v[:c] -= a[:c, c] * v[c] >> bits
            for other in found:
                v = v - (other * ((other * v).sum() >> bits) >> bits)
            length = math.isqrt(int((v * v).sum()))
            v = (v << bits) // length
        found.append(v)
    return np.array([[float(x / 2 ** bits) for x in v] for v in found]).reshape(len(found), d)


def whiten(rows: DataFrame, vec_id: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per row and component.

    The components are those of largest variance, fitted on all rows; ones without variance
    are left out, as nothing can be scaled to unit variance there. ``deviation`` is the exact
    squared distance from the mean in integer steps, times n squared, and null if too large for a
    long. ``identity_error`` tells how far the covariance of all whitened rows is from the identity.

    Rows whose vector is null, empty or holds null or non-finite entries are dropped, as are
    those of another length than the most common one (the longest of equally common ones).
    Null or repeated ids stay as they are. An empty table gives an empty result.
    """
    v = F.col(vector)
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    kept = rows.where(v.isNotNull() & (F.size(v) > 0) & finite).select(F.col(vec_id).alias("vec_id"), v.alias("vector"))
    width = kept.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if width is None:
        return rows.sparkSession.createDataFrame([], result)
    kept = kept.where(F.size("vector") == width["width"])
    n, s, matrix = scatter(kept)
    trace = sum(matrix[i][i] for i in range(len(matrix)))
    roots = largest_roots(characteristic_polynomial(matrix), components, trace)
    if not roots:
        return rows.sparkSession.createDataFrame([], result)
    axes = eigenvectors(matrix, roots)
    values = np.array([root / 2 ** ROOT_BITS for root in roots])
    # A scatter root is n^2 times the variance, and deviations are n times too long.
    scaled = axes / np.sqrt(values)[:, None]
    means, low = np.array(s, object), np.array([v % 2 ** 64 for v in s], np.uint64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = integer_matrix(batch["vector"])
            away = n * x - means.astype(np.float64)
            # Unsigned numbers wrap around, so sums that fit a long come out exactly.
            exact = x.astype(np.int64).astype(np.uint64) * np.uint64(n) - low
            fits = (away * away).sum(axis=1) < 2.0 ** 62.9
            near = np.where(fits[:, None], exact.astype(np.int64), away)
            deviation = (exact * exact).sum(axis=1, dtype=np.uint64).astype(np.int64)
            white = np.einsum("ij,kj->ik", near, scaled)
            yield pa.record_batch([batch["vec_id"], pa.array(deviation, mask=~fits), pa.FixedSizeListArray.from_arrays(
                white.ravel(), len(values)).cast(pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    white = stored(kept.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(
        project, "vec_id long, deviation long, whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    spread = white.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(spread, pairs))
    explained = F.element_at(F.array(*[F.lit(root / (trace << ROOT_BITS)) for root in roots]), F.col("component"))
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("component", "whitened")).withColumn(
        "component", F.col("component") + 1).select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation",
                                                    "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored embeddings on their eight main axes, each scaled to unit variance."""
    return whiten(read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"]), "vec_id", "embedding")
