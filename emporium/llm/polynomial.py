"""Exact characteristic polynomials of integer matrices, and their largest roots."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

#: Primes lie below this bound, so that products of two residues fit in 64 bits.
PRIME_BOUND = 1 << 31
#: Binary digits of a root that are settled beyond its first.
ROOT_BITS = 200


def primes_below(bound: int) -> Iterator[int]:
    """Odd primes under ``bound``, largest first (Miller-Rabin with bases that are exact below 2**32)."""
    for n in range(bound - 1 - bound % 2, 2, -2):
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in (2, 7, 61):
            x = pow(base, odd, n)
            if base % n and x != 1 and all(pow(x, 1 << t, n) != n - 1 for t in range(twos)):
                break
        else:
            yield n


def polynomial_mod(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients modulo ``p`` of det(xI - matrix), constant first, for residues ``matrix``.

    The matrix is brought to Hessenberg form by similar row and column steps; the polynomials of its
    leading blocks follow from one another.
    """
    h, n = matrix.copy(), len(matrix)
    for k in range(n - 2):
        pivots = np.flatnonzero(h[k + 1 :, k])
        if not len(pivots):
            continue
        pivot = k + 1 + int(pivots[0])
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        for part in range(0, len(factors), 1024):
            columns = h[:, k + 2 + part : k + 2 + part + 1024] * factors[part : part + 1024] % p
            h[:, k + 1] = (h[:, k + 1] + columns.sum(axis=1)) % p
    blocks = np.zeros((n + 1, n + 1), np.int64)
    blocks[0, 0] = 1
    for m in range(1, n + 1):
        blocks[m, 1:] = blocks[m - 1, :-1]
        blocks[m] = (blocks[m] - int(h[m - 1, m - 1]) * blocks[m - 1]) % p
        below = 1
        for i in range(m - 1, 0, -1):
            below = below * int(h[i, i - 1]) % p
            if not below:
                break
            blocks[m] = (blocks[m] - int(h[i - 1, m - 1]) * below % p * blocks[i - 1]) % p
    return blocks[n].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(xI - matrix), constant first, of a positive semidefinite integer matrix.

    Executors work out the polynomial modulo one prime each.  No coefficient exceeds
    (1 + trace / n)**n, so enough primes for that bound determine them all.
    """
    n = len(matrix)
    bound = 2 * (2 + sum(matrix[i][i] for i in range(n)) // max(n, 1)) ** n
    primes, product = [], 1
    for p in primes_below(PRIME_BOUND):
        if product > bound:
            break
        primes.append(p)
        product *= p

    def reduced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for p in frame["p"].tolist():
                residues = np.array([[x % p for x in row] for row in matrix], np.int64).reshape(n, n)
                yield pd.DataFrame({"p": [p], "residues": [polynomial_mod(residues, p)]})

    tasks = max(1, min(len(primes) * n**3 >> 24, len(primes), 10_000))
    frame = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    rows = frame.mapInPandas(reduced, "p long, residues array<long>").collect()
    found = [0] * (n + 1)
    for row in rows:
        others = product // row["p"]
        weight = others * pow(others, -1, row["p"])
        found = [(f + weight * r) % product for f, r in zip(found, row["residues"])]
    return [f - product if f > product // 2 else f for f in found]


@dataclass
class Root:
    """``count`` equal roots, just above ``low`` / 2**``bits``."""

    low: int
    bits: int
    count: int


def largest_roots(polynomial: list[int], wanted: int) -> list[Root]:
    """The largest ``wanted`` positive roots, falling, of a monic integer polynomial with real roots, none negative.

    With real roots only, as many of them lie above a point as the coefficients around that point
    change sign (Descartes), so halving finds cells with one root each.  Cells then shrink to
    ``ROOT_BITS`` more binary digits than their root has before the point; roots that still share a
    cell are equal.
    """
    n = len(polynomial) - 1
    bits = ROOT_BITS
    scaled = [c << bits * (n - i) for i, c in enumerate(polynomial)]  # roots times 2**bits

    def above(point: int) -> int:
        shifted = list(scaled)
        for i in range(n):
            for j in range(n - 1, i - 1, -1):
                shifted[j] += point * shifted[j + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def positive(point: int) -> bool:
        value = 0
        for c in reversed(scaled):
            value = value * point + c
        return value > 0

    total = -polynomial[n - 1] if n else 0  # of all roots
    cells, found = [(0, (total << bits) + 1, above(0), 0)], []
    while cells and sum(r.count for r in found) < wanted:
        low, high, over_low, over_high = cells.pop()  # the rightmost cell
        inside = over_low - over_high
        if not inside:
            continue
        enough = lambda: high - low <= max(1, low >> ROOT_BITS // 2)
        if inside == 1 and low:
            sign = over_high % 2 == 0  # of the polynomial right of the root
            while not enough():
                middle = (low + high) // 2
                low, high = (low, middle) if positive(middle) == sign else (middle, high)
        if enough():
            found.append(Root(low, bits, inside))
            continue
        middle = (low + high) // 2
        over = above(middle)
        cells += [(low, middle, over_low, over), (middle, high, over, over_high)]
    return found


def null_vectors(matrix: list[list[int]], root: Root, digits: int = 100) -> list[np.ndarray]:
    """Orthonormal vectors, ``root.count`` of them, that ``matrix`` multiplies by ``root``.

    Inverse iteration: solving with the nearly singular matrix - root magnifies what lies in its
    null space.  ``digits`` decimal digits carry the elimination.
    """
    n = len(matrix)
    with localcontext() as context:
        context.prec = digits
        shift = Decimal(root.low) / Decimal(1 << root.bits)
        upper = np.array([[Decimal(x) for x in row] for row in matrix], object).reshape(n, n)
        upper[np.arange(n), np.arange(n)] -= shift
        start = [np.array([Decimal((i * 7919 + k * 104729) % 1009 - 504) for i in range(n)], object) for k in range(root.count)]
        right = np.column_stack(start)
        least = Decimal(10) ** (shift.adjusted() - digits)
        steps = []
        for k in range(n):
            pivot = k + int(np.argmax(np.abs(upper[k:, k])))
            upper[[k, pivot]] = upper[[pivot, k]]
            if abs(upper[k, k]) < least:
                upper[k, k] = least
            factors = upper[k + 1 :, k] / upper[k, k]
            upper[k + 1 :] -= factors[:, None] * upper[k]
            steps.append((pivot, factors))
        vectors = right
        for _ in range(3):
            for k, (pivot, factors) in enumerate(steps):
                vectors[[k, pivot]] = vectors[[pivot, k]]
                vectors[k + 1 :] -= factors[:, None] * vectors[k]
            for k in range(n - 1, -1, -1):
                vectors[k] = (vectors[k] - (upper[k, k + 1 :, None] * vectors[k + 1 :]).sum(axis=0)) / upper[k, k]
            for c in range(root.count):
                for b in range(c):
                    vectors[:, c] -= (vectors[:, b] * vectors[:, c]).sum() * vectors[:, b]
                vectors[:, c] /= (vectors[:, c] * vectors[:, c]).sum().sqrt()
        return [vectors[:, c].astype(float) for c in range(root.count)]
