"""Embedding whitening from the exact characteristic polynomial of the scatter matrix.

Vectors are rounded down to whole steps of ``1 / SCALE``, so their scatter is a matrix of
integers. Its characteristic polynomial is found exactly: each task reduces the matrix to
Hessenberg form modulo one prime, and the remainders combine by the Chinese remainder
theorem. All roots of it are real, so sign changes after a shift count the roots above any
point; that isolates each eigenvalue, repeated ones included, to a hundred bits and more.
Each component then solves the shifted matrix in whole numbers of as many bits.

What reaches the driver depends on the vectors' length only: their moments, one polynomial
for each prime, the eigenvalues and the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import work_dir

SCALE = 64
COMPONENTS = 16
#: Entries this large don't fit the whole numbers used, and count as not finite.
TOO_LARGE = 2.0 ** 54

_LIMB = 20
_CHUNK = 1 << 12
_PRECISION = 128


@dataclass
class Whitening:
    """What the distinct vectors give: their number, sums and components."""

    n: int
    sums: list[int]
    #: One row per component, largest eigenvalue first; unit length.
    axes: np.ndarray
    #: Eigenvalues of the scatter ``n * sum(x x') - sum(x) sum(x)'``, which is n**2 times the covariance.
    spread: list[float]
    explained: list[float]


def steps(vector: Column | str) -> Column:
    """The entries as whole steps; null if one is missing, not finite or too large."""
    v = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= TOO_LARGE))
    return F.when(~bad & (F.size(v) > 0), F.transform(v, lambda c: F.floor(c.cast("double") * SCALE).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _moment_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of every two entries (a leading 1 included), by powers of 2**_LIMB."""
    total, chunks = {}, 0

    def flush() -> Iterator[pa.RecordBatch]:
        for power, part in total.items():
            yield pa.record_batch({"cell": np.arange(part.size), "power": np.full(part.size, power), "part": part.ravel()})

    for batch in batches:
        if not batch.num_rows:
            continue
        x = _matrix(batch.column(0))
        x = np.concatenate([np.ones((len(x), 1), np.int64), x], axis=1)
        for lo in range(0, len(x), _CHUNK):
            rest, limbs = x[lo:lo + _CHUNK], []
            while np.abs(rest).max() >= 1 << _LIMB:
                limbs.append((rest & ((1 << _LIMB) - 1)).astype(float))
                rest = rest >> _LIMB
            limbs.append(rest.astype(float))
            for i, a in enumerate(limbs):
                for j, b in enumerate(limbs):  # below 2**53, so exact as doubles
                    total[i + j] = total.get(i + j, 0) + (a.T @ b).astype(np.int64)
            chunks += 1
            if chunks % 128 == 0:
                yield from flush()
                total = {}
    yield from flush()


def moments(fit: DataFrame, column: str) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and scatter matrix (exact whole numbers) of the vectors in ``column``."""
    parts = fit.select(column).mapInArrow(_moment_parts, "cell long, power long, part long")
    found = parts.groupBy("cell", "power").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("s")).collect()
    if not found:
        return 0, [], np.zeros((0, 0), object)
    size = round((1 + max(r.cell for r in found)) ** 0.5)
    products = np.zeros(size * size, object)
    for r in found:
        products[r.cell] += int(r.s) << (_LIMB * r.power)
    products = products.reshape(size, size)
    n, sums = products[0, 0], products[0, 1:]
    return n, list(sums), n * products[1:, 1:] - np.outer(sums, sums)


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these bases are enough below 2**31."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def _primes(bound: int) -> list[int]:
    """Primes just below 2**31 whose product exceeds ``bound``."""
    found, product, p = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(p):
            found.append(p)
            product *= p
        p -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, lowest first, of ``det(t - matrix)`` modulo the prime ``p``."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        r = k + 1 + below[0]
        h[[k + 1, r]] = h[[r, k + 1]]
        h[:, [k + 1, r]] = h[:, [r, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        for f, column in zip(factor, h[:, k + 2:].T):
            h[:, k + 1] = (h[:, k + 1] + f * column % p) % p
    leading = [np.array([1] + [0] * d)]
    for k in range(d):
        now = (np.roll(leading[k], 1) - h[k, k] * leading[k] % p) % p
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            now = (now - int(h[i, k]) * below % p * leading[i] % p) % p
        leading.append(now)
    return leading[d]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Exact coefficients, lowest first. No minor of a scatter matrix exceeds the product of
    its diagonal, and coefficients alternate in sign, which bounds the primes needed."""
    d, bound = len(scatter), 1
    for i in range(d):
        bound *= 1 + scatter[i, i]
    primes = _primes(bound)

    def reduced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"p": frame.p, "rest": [polynomial_modulo(scatter, int(p)).tolist() for p in frame.p]})

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks, "p").mapInPandas(reduced, "p long, rest array<long>").collect()
    product, sizes = 1, [0] * (d + 1)
    for r in rows:
        inverse = pow(product, -1, r.p)
        for j in range(d + 1):
            rest = -r.rest[j] if (d - j) % 2 else r.rest[j]
            sizes[j] += product * ((rest - sizes[j]) * inverse % r.p)
        product *= r.p
    return [-c if (d - j) % 2 else c for j, c in enumerate(sizes)]


def _roots_above(poly: list[int], x: int) -> int:
    """How many roots lie above ``x``: the sign changes of the polynomial moved by ``x``."""
    c = list(poly)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += x * c[j + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(poly: list[int], x: int) -> int:
    y = 0
    for c in reversed(poly):
        y = y * x + c
    return y


def largest_roots(poly: list[int], wanted: int) -> tuple[list[tuple[int, int]], int]:
    """The largest positive roots with their multiplicity, and the number of fraction bits.

    ``poly`` has real roots only, none negative. Roots that agree in over a hundred bits
    count as one; together they number at least ``wanted``, if there are as many.
    """
    d = len(poly) - 1
    wanted = min(wanted, d - next(j for j, c in enumerate(poly) if c))
    bits = _PRECISION // 2
    while True:
        scaled = [c << (bits * (d - j)) for j, c in enumerate(poly)]
        found, open_ = [], [(0, (-scaled[d - 1] or 1), wanted and _roots_above(scaled, 0), 0)]
        while open_:
            lo, hi, above_lo, above_hi = open_.pop()
            if above_lo == above_hi or above_hi >= wanted:
                continue
            if hi - lo <= max(hi >> _PRECISION, 1):
                found.append((hi, above_lo - above_hi))
                continue
            middle = (lo + hi) // 2
            if above_lo - above_hi == 1:
                value = _value(scaled, middle)
                above = above_hi + ((value < 0) != (above_hi % 2 == 1) and value != 0)
            else:
                above = _roots_above(scaled, middle)
            open_ += [(lo, middle, above_lo, above), (middle, hi, above, above_hi)]
        if all(root >> _PRECISION for root, _ in found):
            return sorted(found, reverse=True), bits
        bits *= 2


def null_space(scatter: np.ndarray, root: int, fraction: int, size: int) -> np.ndarray:
    """Unit vectors that span the eigenspace of ``root``, by inverse iteration in fixed point."""
    d, bits = len(scatter), fraction + 2 * _PRECISION
    a = scatter * (1 << bits)
    a[np.diag_indices(d)] -= root << (bits - fraction)
    order = []
    for k in range(d):  # a = L U, both kept in place
        r = k + int(np.argmax(np.abs(a[k:, k])))
        order.append(r)
        a[[k, r]] = a[[r, k]]
        if a[k, k] == 0:
            a[k, k] = 1
        factor = a[k + 1:, k] * (1 << bits) // a[k, k]
        a[k + 1:, k + 1:] -= factor[:, None] * a[k, k + 1:] >> bits
        a[k + 1:, k] = factor
    start = np.random.default_rng(d).integers(1, 1 << 30, (size, d)).astype(object)
    vectors = [v * (1 << (bits - 30)) for v in start]
    for _ in range(3):
        for i, v in enumerate(vectors):
            for k in range(d):
                v[[k, order[k]]] = v[[order[k], k]]
                v[k + 1:] -= a[k + 1:, k] * v[k] >> bits
            for k in range(d - 1, -1, -1):
                v[k] = (v[k] << bits) // a[k, k]
                v[:k] -= a[:k, k] * v[k] >> bits
            v = v * (1 << bits) // max(np.abs(v).max(), 1)
            for w in vectors[:i]:
                v = v - w * (v @ w) // (w @ w)
            vectors[i] = v * (1 << bits) // max(np.abs(v).max(), 1)
    out = np.array([[x / (1 << bits) for x in v] for v in vectors])
    out /= np.linalg.norm(out, axis=1)[:, None]
    return out * np.sign(out[np.arange(size), np.abs(out).argmax(axis=1)])[:, None]


def fit_whitening(fit: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
    """Components of the vectors in ``column`` (whole numbers, all of one length)."""
    spark = fit.sparkSession
    n, sums, scatter = moments(fit, column)
    if not scatter.any():
        return Whitening(n, sums, np.zeros((0, len(sums))), [], [])
    roots, fraction = largest_roots(characteristic_polynomial(spark, scatter), components)

    def solved(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at, root, size in zip(frame["at"], frame["root"], frame["size"]):
                yield pd.DataFrame({"at": at, "axis": list(null_space(scatter, int(root), fraction, size))})

    tasks = spark.createDataFrame([(i, str(r), m) for i, (r, m) in enumerate(roots)], "at long, root string, size long")
    found = tasks.repartition(len(roots), "at").mapInPandas(solved, "at long, axis array<double>").collect()
    found = sorted(found, key=lambda r: r["at"])[:components]
    trace = int(np.trace(scatter)) << fraction
    return Whitening(n, sums, np.array([r.axis for r in found]), [roots[r["at"]][0] / (1 << fraction) for r in found],
                     [roots[r["at"]][0] / trace for r in found])


def _deviations(x: np.ndarray, model: Whitening) -> np.ndarray:
    """``n * x - sums``, exact."""
    fits = int(np.abs(x).max(initial=0)) * model.n + max(map(abs, model.sums)) < 1 << 63
    return (x if fits else x.astype(object)) * model.n - np.array(model.sums, np.int64 if fits else object)


def _whitened(deviations: np.ndarray, model: Whitening) -> np.ndarray:
    return deviations.astype(float) @ (model.axes / np.sqrt(model.spread)[:, None]).T


def apply_whitening(rows: DataFrame, column: str, model: Whitening) -> DataFrame:
    """``rows`` without ``column``, with ``deviation`` (the exact sum of squares of ``n * x - sums``,
    null above 38 digits) and ``whitened``, the vector's coordinate on each component."""
    others = [c for c in rows.columns if c != column]

    def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            by = _deviations(_matrix(batch.column(column)), model)
            if by.dtype == object or float(np.abs(by).max()) ** 2 * by.shape[1] >= 2.0 ** 62:
                squares = [s if s < 10 ** 38 else None for s in (by.astype(object) ** 2).sum(axis=1)]
                squares = pa.array(squares, pa.decimal128(38, 0))
            else:
                squares = pa.array((by ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
            w = _whitened(by, model)
            lists = pa.ListArray.from_arrays(np.arange(len(w) + 1, dtype=np.int32) * w.shape[1], w.ravel())
            yield pa.record_batch([*(batch.column(c) for c in others), squares, lists], [*others, "deviation", "whitened"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != column)
    return rows.mapInArrow(out, f"{kept}, deviation decimal(38,0), whitened array<double>")


def identity_error(fit: DataFrame, column: str, model: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity, at its worst entry."""
    size = len(model.axes)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                w = _whitened(_deviations(_matrix(batch.column(0)), model), model)
                total += w.T @ w
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel() / model.n})

    covariance = fit.select(column).mapInArrow(parts, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("v"))
    unit = F.when(F.col("cell") % (size + 1) == 0, 1.0).otherwise(0.0)
    return covariance.agg(F.max(F.abs(F.col("v") - unit))).first()[0]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: its coordinate ``whitened``, of variance 1, and the share of spread explained.

    Covariances are over the distinct vectors (in whole steps). Dropped are rows whose
    vector is null, empty, of another length than most, or has an entry that is null, not
    finite or at least ``TOO_LARGE``. Vectors without any spread have no components, and so
    no rows; nor has a component without spread.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", steps("embedding").alias("x")).filter("x is not null")
    common = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    rows = rows.filter(F.size("x") == (common.d if common else 0))
    path = work_dir(spark, "distinct-vectors")
    rows.select("x").distinct().write.parquet(path)
    fit = spark.read.schema("x array<long>").parquet(path)
    model = fit_whitening(fit, "x", components)
    if not len(model.axes):
        rows = rows.limit(0)
        model = Whitening(1, [0], np.ones((1, 1)), [1.0], [1.0])
        error = 0.0
    else:
        error = identity_error(fit, "x", model)
    each = apply_whitening(rows, "x", model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                       F.expr("try_cast(deviation as long)").alias("deviation"), "whitened",
                       F.array(*map(F.lit, model.explained))[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


def whiten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
