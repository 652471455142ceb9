"""Whitening of embeddings: uncorrelated components of equal variance, the strongest first.

Vectors are taken as fixed-point numbers. Sums of integers are exact in any order, so the covariance
has no rounding errors but its last, and every run gives the same components. Scale and offset of the
fixed-point form don't change what whitening returns.

The components are eigenvectors of the covariance, found by slicing its spectrum. A factorization
LDLᵀ of the covariance minus a shift has as many positive pivots as there are eigenvalues above the
shift. Such counts narrow an interval until it holds one eigenvalue; Rayleigh quotient iteration then
triples the number of right digits with each step. Counts on both sides of the result prove that it is
the eigenvalue of that number, none skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.sources.tables import read_table

COMPONENTS = 32
SCALE, OFFSET = 64, 1_000_000
# Fixed-point entries have no more bits than this, their offset aside.
ENTRY_BITS = 40
ROWS = 4096


def fixed_point(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """vec_id and x: each entry c as the integer floor(scale * c) + offset.

    Left out are null vectors, and those that lack entries: with null, NaN or infinite ones, with
    entries beyond 40 bits, or shorter than the longest. Rows that repeat others all count.
    """
    c = F.col(f"`{vector}`").cast("array<double>")
    limit = float(2 ** ENTRY_BITS) / scale
    usable = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < limit))
    whole = vectors.where(c.isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(f"`{vec_id}`").alias("vec_id"),
        F.transform(c, lambda v: F.floor(v * scale).cast("long") + offset).alias("x"))
    longest = whole.agg(F.max(F.size("x"))).first()[0] or 0
    return whole.where(F.size("x") == longest)


def _matrices(column: pa.Array) -> Iterator[np.ndarray]:
    """Lists of one length as matrices with a row per list, a few thousand at a time."""
    for start in range(0, len(column), ROWS):
        part = column.slice(start, ROWS)
        yield part.flatten().to_numpy().reshape(len(part), -1)


def _total(vectors: DataFrame, column: str, compute: Callable[[np.ndarray], np.ndarray],
           kind: str) -> dict[tuple[int, int], object]:
    """Sum of ``compute(rows)`` over all rows, by place; tasks add up their own rows first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for rows in _matrices(batch.column(0)):
                part = compute(rows)
                held = part if held is None else held + part
        if held is not None:
            i, j = (axis.ravel() for axis in np.indices(held.shape))
            values = (pa.array(held.ravel()) if kind == "double"
                      else pa.array([Decimal(int(v)) for v in held.ravel()], pa.decimal128(38, 0)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "value"])

    # As many rows as the vectors have pairs of dimensions, whatever their number.
    sums = vectors.select(column).mapInArrow(run, f"i int, j int, value {kind}").groupBy("i", "j").agg(
        F.sum("value")).collect()
    return {(i, j): v if kind == "double" else int(v) for i, j, v in sums}


def exact_products(rows: np.ndarray) -> np.ndarray:
    """Sums of products of every two columns of integers, as Python integers."""
    # Up to 20 bits an entry, the products of one block add up exactly in doubles.
    small = (np.abs(rows) <= 2 ** 20).all(axis=1)
    usual, large = rows[small].astype(np.float64), rows[~small].astype(object)
    return (usual.T @ usual).astype(np.int64).astype(object) + large.T @ large


def covariance(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sums by dimension, and their covariance (divisor n)."""
    def count_and_sums(x: np.ndarray) -> np.ndarray:
        return np.array([[len(x), *x.sum(axis=0).tolist()]], dtype=object)

    first = _total(vectors, "x", count_and_sums, "decimal(38,0)")
    if not first:
        return 0, [], np.zeros((0, 0))
    n, *sums = (first[0, j] for j in range(len(first)))
    # Centred at the nearest integers to the means; the small rest is made good afterwards.
    means = np.array([round(Fraction(s, n)) for s in sums], dtype=np.int64)
    products = _total(vectors, "x", lambda x: exact_products(x - means), "decimal(38,0)")
    rest = [s - n * int(m) for s, m in zip(sums, means, strict=True)]
    size = range(len(sums))
    return n, sums, np.array([[(n * products[i, j] - rest[i] * rest[j]) / n ** 2 for j in size]
                              for i in size], dtype=np.float64).reshape(len(sums), len(sums))


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix above ``shift``, from its factorization LDLᵀ.

    A pivot is one entry or, where that would be too small to divide by, a block of two by two, which
    then has one positive and one negative eigenvalue.
    """
    a = matrix - shift * np.eye(len(matrix))
    above, balance = 0, (1 + 17 ** 0.5) / 8
    while len(a):
        beside = np.abs(a[0])
        beside[0] = 0
        r = int(beside.argmax())
        pivot = [0]
        if abs(a[0, 0]) < balance * beside[r]:
            around = np.abs(a[r])
            around[r] = 0
            if abs(a[0, 0]) * around.max() < balance * beside[r] ** 2:
                pivot = [r] if abs(a[r, r]) >= balance * around.max() else [0, r]
        block = a[np.ix_(pivot, pivot)]
        above += 1 if len(pivot) == 2 else int(block[0, 0] > 0)
        links = np.delete(a[pivot], pivot, axis=1)
        a = np.delete(np.delete(a, pivot, axis=0), pivot, axis=1)
        if links.any():
            a -= links.T @ np.linalg.solve(block, links)
    return above


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, nudge: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, its vector orthogonal to those found before."""
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    value, best = shift, None
    for step in range(40):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            value += nudge
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        image = matrix @ vector
        quotient = float(vector @ image)
        error = np.linalg.norm(image - quotient * vector)
        if best is not None and error >= best[0]:
            if error <= 100 * nudge:
                break
        if best is None or error < best[0]:
            best = error, quotient, vector
        # The first steps keep to the shift, so that they settle on the eigenvalue nearest to it.
        if step >= 2:
            value = quotient
    return best[1], best[2]


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    There are fewer if the data vary in fewer directions. Of each vector, the largest entry is
    positive. Equal eigenvalues get some orthogonal vectors of their common space.
    """
    size = len(matrix)
    norm = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    nudge = np.finfo(np.float64).eps * norm
    unsure = 8 * max(size, 1) * nudge
    values, vectors = [], np.zeros((0, size))
    if norm == 0:
        return np.array(values), vectors
    counts = {unsure: count_above(matrix, unsure), norm + unsure: 0}
    for number in range(1, min(k, counts[unsure]) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number)
            middle = (low + high) / 2
            narrow = high - low <= unsure
            if narrow or counts[low] == number and counts[high] == number - 1:
                value, vector = _rayleigh(matrix, middle, vectors, nudge)
                if low - unsure <= value <= high + unsure:
                    break
                if narrow:
                    raise ArithmeticError(f"no eigenvector found for eigenvalue {number}")
            counts[middle] = count_above(matrix, middle)
        if not count_above(matrix, value + unsure) < number <= count_above(matrix, value - unsure):
            raise ArithmeticError(f"eigenvalue {number} is out of order")
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


def whiten(vectors: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """Whitened components of the vectors of ``fixed_point``, a row per vector and component.

    Columns: vec_id; component from 1; n vectors; deviation, the exact sum over dimensions of
    (n * x - sum of all x) squared; whitened, the vector's distance from the mean along the component in
    standard deviations; explained, the component's share of the variance; identity_error, the largest
    entry of the covariance of ``whitened`` minus the identity.

    Vectors that don't vary have no components, so one vector alone or no vectors give no rows.
    """
    n, sums, spread = covariance(vectors)
    values, directions = leading_components(spread, k)
    trace = float(np.trace(spread))
    means = np.array([s // n for s in sums], dtype=np.int64)
    rest = [s - n * int(m) for s, m in zip(sums, means, strict=True)]
    shares = np.array([r / n for r in rest])
    turn = (directions / np.sqrt(values)[:, None]).T

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - means) - shares) @ turn

    def products(x: np.ndarray) -> np.ndarray:
        whitened = np.hstack([np.ones((len(x), 1)), project(x)])
        return whitened.T @ whitened

    def deviations(x: np.ndarray) -> pa.Array:
        apart = x - means
        largest = (int(np.abs(apart).max(initial=0)) + 1) * n
        if largest ** 2 * max(1, apart.shape[1]) < 2 ** 63:
            exact = ((apart * n - np.array(rest, dtype=np.int64)) ** 2).sum(axis=1)
            return pa.array(exact, pa.int64()).cast(pa.decimal128(38, 0))
        exact = ((apart.astype(object) * n - np.array(rest, dtype=object)) ** 2).sum(axis=1)
        return pa.array([Decimal(d) for d in exact], pa.decimal128(38, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for x in _matrices(batch.column(1)):
                whitened = project(x)
                ends = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(x)), deviations(x),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))],
                    ["vec_id", "deviation", "whitened"])
                start += len(x)

    error = None
    if len(values):
        total = _total(vectors, "x", products, "double")
        size = range(1, len(values) + 1)
        error = max(abs(total[i, j] / n - total[0, i] / n * total[0, j] / n - (i == j))
                    for i in size for j in size)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.where(F.lit(len(values) > 0)).mapInArrow(
        run, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
    explained = F.array(*[F.lit(float(v / trace)) for v in values]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, for search that no single direction rules.

    ``deviation`` is null where it exceeds a 64-bit integer.
    """
    whitened = whiten(fixed_point(read_table(spark, root, "embeddings")))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
