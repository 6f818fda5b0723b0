"""Whitening of embeddings by the exact characteristic polynomial of their scatter.

Vectors of whole numbers have a scatter matrix of whole numbers, so its characteristic polynomial
is found without rounding: modulo many primes, each in a task of its own, by reduction to
Hessenberg form, and then joined by the Chinese remainder theorem. All roots are real, so the signs
of shifted polynomials count the roots above any number and isolate each of them. Inverse iteration
in long whole numbers gives the null space at every root: the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, isqrt, prod

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .texts import saved, slices, type_of

#: Binary places kept of eigenvalues of the scatter, and in inverse iteration.
_PLACES, _WORK = 40, 96


def whole_numbers(table: DataFrame, id_column: str, vector_column: str, scale: int = 1024,
                  offset: int = 100_000) -> DataFrame:
    """``table``'s ids with x: floor(scale * c) + offset of every component c.

    Rows whose vector is null, or holds a null or a component that is not finite or too large for
    a whole number, are dropped. Shorter vectors are filled up with zeros. Repeated rows stay.
    """
    vector, limit = F.col(vector_column), float(1 << 52)
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * scale) < limit))
    rows = table.select(id_column, vector.alias("x")).where(vector.isNotNull() & F.coalesce(usable, F.lit(False)))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.concat("x", F.array_repeat(F.lit(0).cast(rows.schema["x"].dataType.elementType), F.lit(width) - F.size("x")))
    return rows.select(id_column, F.transform(
        filled, lambda c: F.floor(c.cast("double") * scale).cast("long") + F.lit(offset)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_product(rows: np.ndarray) -> np.ndarray:
    """The sums of products of all pairs of columns, as Python's whole numbers."""
    peak = int(np.abs(rows).max(initial=0))
    if peak * peak * len(rows) < 2 ** 53:  # products of floats are exact, and much faster
        rows = rows.astype(np.float64)
        return (rows.T @ rows).astype(np.int64).astype(object)
    rows = rows.astype(object)
    return rows.T @ rows


def scatter(vectors: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """The number n of ``vectors`` (x, all of one length), their sums S, and n * sum(x x') - S S'.

    Tasks add up their own vectors, so only one number for each pair of dimensions and task is
    shuffled, and one for each pair comes to the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in slices(batches, "x"):
            rows = _matrix(batch.column(0))
            rows = np.column_stack([np.ones(len(rows), np.int64), rows])
            total = total + _exact_product(rows)
        if not isinstance(total, int):
            at, to = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(at, pa.int32()), pa.array(to, pa.int32()), pa.array([str(v) for v in total[at, to]])],
                ["at", "to", "value"])

    sums = (vectors.select("x").mapInArrow(add, "at int, to int, value string").groupBy("at", "to")
            .agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("string").alias("value")).collect())
    size = max((r["to"] for r in sums), default=0) + 1
    table = [[0] * size for _ in range(size)]
    for row in sums:
        table[row["at"]][row["to"]] = table[row["to"]][row["at"]] = int(row["value"])
    n, sums = table[0][0], table[0][1:]
    return n, sums, [[n * table[i + 1][j + 1] - sums[i] * sums[j] for j in range(size - 1)] for i in range(size - 1)]


def _is_prime(number: int) -> bool:
    """Miller and Rabin's test, which these bases decide for all numbers below 2**32."""
    odd = number - 1
    twos = (odd & -odd).bit_length() - 1
    for base in (2, 7, 61):
        power = pow(base, odd >> twos, number)
        if power not in (1, odd) and not any((power := power * power % number) == odd for _ in range(twos - 1)):
            return False
    return True


def primes_over(bound: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds ``bound``."""
    found, product, number = [], 1, 2 ** 31 - 1
    while product <= bound:
        if _is_prime(number):
            found.append(number)
            product *= number
        number -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """The characteristic polynomial's coefficients modulo a prime, the constant one first."""
    a, size = matrix % prime, len(matrix)
    for m in range(size - 2):  # to zeros below the subdiagonal, by similar matrices
        below = np.flatnonzero(a[m + 1:, m])
        if not len(below):
            continue
        pivot = m + 1 + below[0]
        if pivot != m + 1:
            a[[m + 1, pivot]] = a[[pivot, m + 1]]
            a[:, [m + 1, pivot]] = a[:, [pivot, m + 1]]
        times = a[m + 2:, m] * pow(int(a[m + 1, m]), -1, prime) % prime
        a[m + 2:] = (a[m + 2:] - times[:, None] * a[m + 1]) % prime
        a[:, m + 1] = (a[:, m + 1] + (a[:, m + 2:] * times % prime).sum(1)) % prime
    # The polynomial of each leading block follows from those of the smaller ones.
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    for m in range(size):
        path, factors = 1, np.zeros(m + 1, np.int64)
        for i in range(m, -1, -1):
            factors[i] = a[i, m] * path % prime
            path = path * int(a[i, i - 1]) % prime if i else 0
        blocks[m + 1, 1:] = blocks[m, :-1]
        blocks[m + 1] = (blocks[m + 1] - (factors[:, None] * blocks[:m + 1] % prime).sum(0)) % prime
    return blocks[size]


def characteristic_polynomial(spark, matrix: list[list[int]]) -> list[int]:
    """The exact coefficients, the constant one first, for a matrix without negative eigenvalues."""
    size = len(matrix)
    trace = sum(matrix[i][i] for i in range(size))
    # Sums of products of k eigenvalues are largest if all are equal.
    bound = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = primes_over(bound)
    # Entries can exceed 64 bits, so they travel as bytes.
    width = max(abs(v).bit_length() for row in matrix for v in row) // 8 + 1
    data = spark.sparkContext.broadcast(b"".join(v.to_bytes(width, "little", signed=True) for row in matrix for v in row))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = [int.from_bytes(data.value[i:i + width], "little", signed=True) for i in range(0, len(data.value), width)]
        for batch in batches:
            yield pd.DataFrame({"prime": batch["prime"], "coefficients": [
                polynomial_modulo(np.array([c % p for c in cells], np.int64).reshape(size, size), p).tolist()
                for p in batch["prime"].tolist()]})

    tasks = min(len(primes), max(1, size * size * len(primes) >> 16))
    rows = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
            .mapInPandas(reduce, "prime long, coefficients array<long>").collect())
    product = prod(primes)
    parts = [product // r["prime"] for r in rows]
    parts = [part * pow(part, -1, r["prime"]) for part, r in zip(parts, rows)]
    # Without negative eigenvalues the signs alternate, which fixes each remainder's value.
    values = []
    for k in range(size + 1):
        sign = -1 if (size - k) % 2 else 1
        values.append(sign * (sign * sum(r["coefficients"][k] * part for r, part in zip(rows, parts)) % product))
    return values


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``, repeated ones counted each time, if all roots are real:
    the changes of sign in the polynomial moved by it."""
    moved = list(polynomial)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += point * moved[j + 1]
    signs = [v > 0 for v in moved if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int, places: int = _PLACES) -> list[int]:
    """The ``most`` largest positive roots in falling order, times 2**places and rounded down, of a
    polynomial whose roots are all real and not negative."""
    size = len(polynomial) - 1
    scaled = [c << places * (size - k) for k, c in enumerate(polynomial)]
    top = -scaled[-2] + 1 if size else 1  # all roots together
    positive = roots_above(scaled, 0)

    def value_at(point: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * point + c
        return value

    found: list[int] = []
    for place in range(1, min(most, positive) + 1):
        low, high = 0, found[-1] + 1 if found else top
        above_low, above_high = positive, roots_above(scaled, high)
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high == 1:  # isolated: the sign alone tells the side
                value = value_at(middle)
                inside = value != 0 and (value > 0) == (above_high % 2 == 1)
                above = above_high + inside
            else:
                above = roots_above(scaled, middle)
            if above >= place:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append(low)
    return found


def null_vector(matrix: list[list[int]], root: int, others: list[np.ndarray], seed: int, places: int = _PLACES,
                work: int = _WORK) -> np.ndarray:
    """A unit vector that the matrix only stretches, by ``root`` / 2**places, at right angles to
    ``others``. Inverse iteration in whole numbers with ``work`` binary places."""
    size = len(matrix)
    rows = np.array([[(v << work) for v in row] for row in matrix], object)
    rows[np.arange(size), np.arange(size)] -= root << (work - places)
    factors = []
    for k in range(size):  # triangular form; a last pivot close to zero is what singles out the vector
        pivot = k + max(range(size - k), key=lambda i: abs(rows[k + i, k]))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        times = (rows[k + 1:, k] << work) // rows[k, k]
        rows[k + 1:, k:] -= (times[:, None] * rows[k, k:]) >> work
        factors.append((pivot, times))
    vector = np.array([int(v) for v in np.random.default_rng(seed).integers(1 << 30, 1 << 31, size)], object) << (work - 31)
    for _ in range(3):
        vector = _unit(_apart(vector, others, work), work)
        for k, (pivot, times) in enumerate(factors):
            vector[[k, pivot]] = vector[[pivot, k]]
            vector[k + 1:] -= (times * vector[k]) >> work
        vector = vector << 2 * work  # a solution can be far smaller than what it solves
        for k in range(size - 1, -1, -1):
            vector[k] = (vector[k] - (rows[k, k + 1:] * vector[k + 1:]).sum()) // rows[k, k]
        vector = _unit(vector, work)
    return _unit(_apart(vector, others, work), work)


def _unit(vector: np.ndarray, work: int) -> np.ndarray:
    length = isqrt(int((vector * vector).sum())) or 1
    return (vector << work) // length


def _apart(vector: np.ndarray, others: list[np.ndarray], work: int) -> np.ndarray:
    for other in others:
        vector = vector - ((((vector * other).sum() >> work) * other) >> work)
    return vector


def components(spark, matrix: list[list[int]], most: int = 8) -> tuple[list[float], np.ndarray]:
    """The ``most`` largest positive eigenvalues of a scatter matrix, and a row for each: its
    component divided by the eigenvalue's root."""
    if not matrix or not any(matrix[i][i] for i in range(len(matrix))):
        return [], np.zeros((0, len(matrix)))
    roots = largest_roots(characteristic_polynomial(spark, matrix), most)
    vectors: list[np.ndarray] = []
    for place, root in enumerate(roots):
        vectors.append(null_vector(matrix, root, vectors, place))
    values = [root / 2 ** _PLACES for root in roots]
    return values, np.array([[v / 2 ** _WORK / value ** 0.5 for v in vector] for vector, value in zip(vectors, values)])


def whiten(vectors: DataFrame, most: int = 8) -> DataFrame:
    """The first column of ``vectors`` (an id, and x: whole numbers, all of one length) with
    component, n, deviation, whitened, explained and identity_error, for each row and component.

    Components go by falling variance, from 1 to ``most``; those without variance are left out, so
    equal vectors, a single one or none give no rows. ``deviation`` is the exact squared distance of
    n * x from the sums of all vectors, ``whitened`` the row's place on a component in standard
    deviations, ``explained`` the component's share of the variance, and ``identity_error`` how far
    the covariance of all whitened rows is from the identity at most, measured on the rows.
    """
    vectors = saved(vectors)
    spark, name = vectors.sparkSession, vectors.columns[0]
    n, sums, matrix = scatter(vectors)
    values, axes = components(spark, matrix, most)
    trace = sum(matrix[i][i] for i in range(len(matrix)))
    explained = [value / trace for value in values]
    largest = max((abs(s) for s in sums), default=0)

    def centred(column: pa.Array) -> np.ndarray:
        rows = _matrix(column)
        if n * int(np.abs(rows).max(initial=0)) + largest >= 2 ** 63:
            rows = rows.astype(object)
        return rows * n - np.array(sums, rows.dtype)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(axes) + 1, len(axes) + 1))
        for batch in slices(batches, "x"):
            placed = np.column_stack([np.ones(batch.num_rows), centred(batch.column(0)).astype(np.float64) @ axes.T])
            total += placed.T @ placed
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    error = 0.0
    if len(axes):
        cells = (vectors.select("x").mapInArrow(measure, "cell int, value double").groupBy("cell")
                 .agg(F.sum("value").alias("value")).orderBy("cell").collect())
        total = np.array([r["value"] for r in cells]).reshape(len(axes) + 1, -1) / n
        error = float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(axes))).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "x"):
            if not len(axes):
                continue
            rows = centred(batch.column(1))
            if int(np.abs(rows).max(initial=0)) ** 2 * rows.shape[1] >= 2 ** 63:
                squares = [int(v) for v in (rows.astype(object) ** 2).sum(1)]
            else:
                squares = (rows * rows).sum(1).tolist()
            count = len(axes)
            each = pa.array(np.repeat(np.arange(len(rows)), count))
            tile = lambda values, kind: pa.array(np.tile(np.array(values), len(rows)), kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), tile(range(1, count + 1), pa.int32()), tile([n] * count, pa.int64()),
                 pa.array([str(s) for s in squares]).take(each),
                 pa.array((rows.astype(np.float64) @ axes.T).ravel()), tile(explained, pa.float64())],
                [name, "component", "n", "deviation", "whitened", "explained"])

    return (vectors.mapInArrow(place, f"`{name}` {type_of(vectors, name)}, component int, n long, deviation string, "
                                      "whitened double, explained double")
            .withColumn("deviation", F.col("deviation").cast("decimal(38,0)")).withColumn("identity_error", F.lit(error)))
