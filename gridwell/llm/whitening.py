"""Whitening of embeddings by the singular values and directions of the centred vectors.

Tasks reduce their centred rows to triangles by QR; triangles are stacked and reduced again until one
is left, which has the covariance of all rows. Householder reflections make it bidiagonal. The
differential quotient-difference algorithm with shifts finds its singular values to high relative
accuracy, and twisted factorisations give the direction of each.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.llm.common import staged
from gridwell.sources.tables import read_table

COMPONENTS = 32
#: Triangles that one task, or at last the driver, stacks at once.
STACK = 32
_EPS, _TINY = np.finfo(float).eps, np.finfo(float).tiny


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and the orthogonal V, with ``matrix = U B V'``."""
    a, n = matrix.copy(), len(matrix)
    right = np.eye(n)

    def reflect(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        return v / (np.linalg.norm(v) or 1.0)

    for k in range(n):
        v = reflect(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflect(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first, by dqds.

    Every shift is one over the trace of the inverse, which never exceeds the smallest eigenvalue
    left, so no quotient turns negative.
    """
    least = _TINY / _EPS**2 + (_EPS * np.abs(diagonal).max(initial=0)) ** 2 * _EPS
    found, todo = [], [(np.maximum(diagonal**2, least).tolist(), (upper**2).tolist(), 0.0)]
    while todo:
        q, e, shifted = todo.pop()
        while len(q) > 1:
            small = [_EPS / 16 * (shifted + min(q[i], q[i + 1])) for i in range(len(e))]
            if e[-1] <= small[-1]:
                found.append(shifted + q.pop())
                e.pop()
                continue
            if (split := next((i for i, s in enumerate(small) if e[i] <= s), None)) is not None:
                todo.append((q[: split + 1], e[:split], shifted))
                q, e = q[split + 1 :], e[split + 1 :]
                continue
            part = trace = 1 / q[-1]
            for i in range(len(e) - 1, -1, -1):
                part = (1 + e[i] * part) / q[i]
                trace += part
            shift = (1 - 8 * len(q) * _EPS) / trace
            rest = q[0] - shift
            for i in range(len(e)):
                q[i] = rest + e[i]
                turn = q[i + 1] / q[i]
                e[i] *= turn
                rest = max(rest * turn - shift, 0.0)
            q[-1] = max(rest, _TINY)
            shifted += shift
        found += [shifted + value for value in q]
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """Unit eigenvector of B'B for an eigenvalue, from factorisations that meet where the pivot is least."""
    n, pivots, ratio = len(diagonal), diagonal**2, upper / diagonal[:-1]
    safe = lambda x: x if abs(x) > _TINY else _TINY
    down, up = np.full(n, -value), np.full(n, pivots[-1] - value)
    below, above = np.zeros(n - 1), np.zeros(n - 1)
    for i in range(n - 1):
        below[i] = ratio[i] * pivots[i] / safe(down[i] + pivots[i])
        down[i + 1] = below[i] * ratio[i] * down[i] - value
    for i in range(n - 2, -1, -1):
        turn = pivots[i] / safe(pivots[i] * ratio[i] ** 2 + up[i + 1])
        above[i] = ratio[i] * turn
        up[i] = up[i + 1] * turn - value
    twist = int(np.abs(down + up + value).argmin())
    vector = np.ones(n)
    for i in range(twist - 1, -1, -1):
        vector[i] = -below[i] * vector[i + 1]
    for i in range(twist, n - 1):
        vector[i + 1] = -above[i] * vector[i]
    return vector / np.linalg.norm(vector)


def principal_directions(triangle: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest squared singular values, and the unit right singular vectors as columns.

    Values that are zero to working precision have no direction and are left out.
    """
    diagonal, upper, right = bidiagonal(triangle)
    floor = _EPS * np.hypot(np.abs(diagonal).max(), np.abs(upper).max(initial=0))
    if not floor:
        return np.empty(0), np.empty((len(diagonal), 0))
    # Where the upper diagonal vanishes the matrix falls into blocks with directions of their own.
    cuts = [0, *(np.flatnonzero(np.abs(upper) <= floor) + 1).tolist(), len(diagonal)]
    pairs = []
    for start, stop in zip(cuts, cuts[1:], strict=False):
        d, u = diagonal[start:stop], upper[start : stop - 1]
        d = np.where(np.abs(d) > floor, d, floor)
        pairs += [(value, start, d, u) for value in squared_singular_values(d, u)[:components]]
    pairs = sorted(pairs, key=lambda p: -p[0])[:components]
    values = [p[0] for p in pairs if p[0] > (8 * len(diagonal) * floor) ** 2]
    vectors = np.zeros((len(diagonal), len(values)))
    for i, (value, start, d, u) in enumerate(pairs[: len(values)]):
        vectors[start : start + len(d), i] = _twisted(d, u, value)
        # Directions of nearly equal values are kept at right angles to each other.
        known = vectors[:, [j for j in range(i) if values[j] - value <= 1e-3 * value]]
        own = vectors[:, i] - known @ (known.T @ vectors[:, i])
        if np.linalg.norm(own) < 0.1:  # equal values: the factorisations gave a direction again
            own[start : start + len(d)] = np.random.default_rng(i).normal(size=len(d))
            block = np.diag(d) + np.diag(u, 1)
            shifted = block.T @ block - value * (1 + 8 * _EPS) * np.eye(len(d))
            for _ in range(3):
                own -= known @ (known.T @ own)
                own[start : start + len(d)] = np.linalg.solve(shifted, own[start : start + len(d)])
                own /= np.linalg.norm(own)
        own -= known @ (known.T @ own)
        vectors[:, i] = own / np.linalg.norm(own)
    return np.array(values), right @ vectors


def _deviations(column: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times each row less the sum of all rows, exactly."""
    return n * column.flatten().to_numpy().reshape(len(column), -1) - sums


def _triangle(rows: DataFrame, n: int, sums: np.ndarray, project: np.ndarray | None = None) -> np.ndarray:
    """The triangle R of the centred rows, which may be projected first: R'R is their scatter."""
    width = len(sums) if project is None else project.shape[1]
    matrix = lambda held: np.frombuffer(held.as_buffer()).reshape(-1, width)
    packed = lambda r: pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["triangle"])

    def reduce_rows(batches):
        left = np.empty((0, width))
        for batch in batches:
            for start in range(0, len(batch), 4096):
                centred = _deviations(batch["x"].slice(start, 4096), n, sums) / n
                left = np.linalg.qr(np.vstack([left, centred if project is None else centred @ project]), "r")
        yield packed(left)

    def stack(batches):
        left = np.empty((0, width))
        for batch in batches:
            for held in batch["triangle"]:
                left = np.linalg.qr(np.vstack([left, matrix(held)]), "r")
        yield packed(left)

    parts = staged(rows.select("x").mapInArrow(reduce_rows, "triangle binary"), "triangles")
    while (count := parts.count()) > STACK:
        parts = staged(parts.repartition(-(-count // STACK)).mapInArrow(stack, "triangle binary"), "triangles")
    found = np.linalg.qr(np.vstack([matrix(held) for held in parts.toArrow()["triangle"]]), "r")
    return np.vstack([found, np.zeros((width - len(found), width))])


def _squares(deviations: np.ndarray) -> pa.Array:
    """Sums of squares of each row, exactly, however large."""
    if len(deviations) and float(np.abs(deviations).max()) ** 2 * deviations.shape[1] >= 2.0**62:
        deviations = deviations.astype(object)
    return pa.array([int(s) for s in (deviations * deviations).sum(1)], pa.decimal128(38, 0))


def _whiten_alike(rows: DataFrame, components: int, kind: str) -> DataFrame:
    """``whiten`` for vectors of one length."""
    totals = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("*")).orderBy("pos").collect()
    sums, n = np.array([t[1] for t in totals]), totals[0][2]
    triangle = _triangle(rows, n, sums)
    values, directions = principal_directions(triangle, components)
    project = directions / np.sqrt(values / n)
    error = 0.0
    if len(values):
        check = _triangle(rows, n, sums, project)
        error = float(np.abs(check.T @ check / n - np.eye(len(values))).max())

    def whiten_rows(batches):
        for batch in batches:
            deviations = _deviations(batch["x"], n, sums)
            white = deviations / n @ project
            offsets = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], _squares(deviations), lists], ["vec_id", "deviation", "whitened"])

    found = rows.mapInArrow(whiten_rows, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
    explained = (values / max((triangle**2).sum(), _TINY)).tolist()
    constants = [F.lit(n).cast("long").alias("n"), F.array(*map(F.lit, explained)).cast("array<double>").alias("explained")]
    return found.select("vec_id", *constants, "deviation", "whitened", F.lit(error).alias("identity_error"))


WHITENED = "n long, explained array<double>, deviation decimal(38,0), whitened array<double>, identity_error double"


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Vectors of whole numbers (``vec_id``, ``x`` array<long>) turned into uncorrelated components
    of variance one.

    Returns for each vector ``n``, the number of vectors; ``explained``, the share of all variance
    of each component; ``deviation``, the exact sum of ``(n x - sum of all x)**2``; ``whitened``,
    the components, largest variance first; and ``identity_error``, the largest deviation of their
    covariance from the identity. Components without variance are left out. Null and empty vectors,
    and those that hold a null, take no part; vectors of different lengths are whitened apart.
    Repeated rows each count; other columns are not looked at; an empty table gives an empty result.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    usable = vectors.select("vec_id", "x").where((F.size("x") > 0) & F.forall("x", lambda v: v.isNotNull()))
    lengths = [r[0] for r in usable.select(F.size("x").alias("n")).distinct().orderBy("n").collect()]
    parts = [_whiten_alike(usable.where(F.size("x") == length), components, kind) for length in lengths]
    empty = vectors.sparkSession.createDataFrame([], f"vec_id {kind}, {WHITENED}")
    return reduce(DataFrame.unionByName, parts, empty)


def in_whole_steps(embedding: str, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Entries as whole numbers of steps; null where one is null or not finite."""
    entries = F.col(embedding).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * steps) + offset))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of every embedding, one row for each."""
    whitened = whiten(read_table(spark, folder, "embeddings").select("vec_id", in_whole_steps("embedding").alias("x")))
    rows = whitened.select("*", F.posexplode("whitened").alias("at", "value"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", F.col("at")).alias("explained"), "identity_error",
    )
