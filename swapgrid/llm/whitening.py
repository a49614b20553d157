"""Whitening of embedding vectors: uncorrelated components of unit variance.

The principal components come from an incremental eigendecomposition.  Every
partition condenses its centred vectors and adds them to its spectrum as rank-one
updates, each solved by the secular equation with deflation.  The partitions'
spectra are combined the same way, in a tree of Spark stages, and a Rayleigh-Ritz
step over all vectors removes what rounding is left.

Vectors are put on a grid of 1/64 first, so that sums and means are exact integers,
and repeated vectors count once in the fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid.session import Scratch

GRID = 64
#: Keeps grid values positive; it has no part in centred values.
OFFSET = 1_000_000
COMPONENTS = 16
#: Entries from here on would leave the exact integer range and count as not finite.
MAX_ENTRY = float(2 ** 40)
#: So many partial results are combined by one task.
FAN_IN = 16

ROW = "position int, entries array<double>"
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def grid_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, x)``: each usable vector on the integer grid.

    A vector that is NULL or empty, or holds a NULL, NaN, infinite or unmanageably
    large entry, is left out.
    """
    entries = F.transform(F.col(vector), lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < MAX_ENTRY, F.lit(False)))
    return (vectors.select(F.col(key).alias("vec_id"), entries.alias("entries"))
            .where(usable & (F.size("entries") > 0))
            .select("vec_id", F.transform("entries", lambda c: F.floor(c * GRID) + OFFSET).alias("x")))


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``vectors diag(values) vectors' + row row'``.

    Directions that the row doesn't touch, and all but one of equal eigenvalues, are
    deflated: they stay as they are.  The others are the roots of the secular equation
    1 + sum(z_i^2 / (values_i - root)) = 0, one between each two old eigenvalues.
    """
    z = vectors.T @ row
    weight = float(z @ z)
    if weight == 0.0:
        return values, vectors
    tiny = 4 * np.finfo(float).eps * max(abs(values[-1]), weight)
    z, vectors = z.copy(), vectors.copy()
    last = -1
    for i in np.flatnonzero(np.abs(z) * np.sqrt(weight) > tiny):
        if last >= 0 and values[i] - values[last] <= tiny:      # rotate the earlier one's share into this one
            length = np.hypot(z[i], z[last])
            c, s = z[i] / length, z[last] / length
            vectors[:, [last, i]] = vectors[:, [last, i]] @ np.array([[c, s], [-s, c]])
            z[i], z[last] = length, 0.0
        last = i
    active = np.flatnonzero(np.abs(z) * np.sqrt(weight) > tiny)
    if not len(active):
        return values, vectors
    d, z = values[active], z[active]
    pole, shift = _secular_roots(d, z * z)
    gaps = (d[:, None] - d[pole][None, :]) - shift[None, :]          # d_i - root_j, without cancellation
    # The z for which the computed roots are exact: keeps the eigenvectors orthogonal.
    others = d[:, None] - d[None, :]
    np.fill_diagonal(others, 1.0)
    ratio = gaps / np.where(np.eye(len(d), dtype=bool), -1.0, others)
    exact = np.sqrt(np.abs(np.prod(ratio, axis=1))) * np.sign(z)
    turned = exact[:, None] / gaps
    turned /= np.linalg.norm(turned, axis=0)
    values = values.copy()
    values[active] = d[pole] + shift
    vectors[:, active] = vectors[:, active] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _secular_roots(d: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each root as the index of its nearest old eigenvalue and the distance from it."""
    k = len(d)
    width = np.append(np.diff(d), weights.sum())
    index = np.arange(k)
    away = d[:, None] - d[None, :]
    middle = 1 + (weights[:, None] / (away - width[None, :] / 2)).sum(axis=0)
    upper = (middle < 0) & (index < k - 1)                           # root in the upper half: nearer to the next pole
    pole = index + upper
    low = np.where(upper, -width / 2, np.where(middle < 0, width / 2, 0.0))
    high = np.where(upper, 0.0, np.where(middle < 0, width, width / 2))
    away = d[:, None] - d[pole][None, :]
    own = weights[pole]
    at = (low + high) / 2
    for _ in range(80):
        with np.errstate(divide="ignore", invalid="ignore"):
            terms = weights[:, None] / (away - at[None, :])
            f = 1 + terms.sum(axis=0)
            rest = f + own / at                                      # all terms but the nearest pole's
            slope = (terms / (away - at[None, :])).sum(axis=0) - own / (at * at)
            # Next guess: the pole's own term exact, the others as a line.
            b = rest - slope * at
            root = np.sqrt(np.maximum(b * b + 4 * slope * own, 0.0))
            guess = np.where(upper, -2 * own / np.where(b - root == 0, np.nan, root - b),
                             2 * own / np.where(b + root == 0, np.nan, b + root))
        low, high = np.where(f < 0, at, low), np.where(f < 0, high, at)
        inside = (guess > low) & (guess < high)
        new = np.where(inside, guess, (low + high) / 2)
        done = np.abs(new - at) <= 4e-16 * np.abs(new)
        at = new
        if done.all():
            break
    return pole, np.where(at == 0, np.finfo(float).tiny, at)


def _spectrum(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Rows whose products sum to those of all rows: eigenvectors times the roots of their eigenvalues.

    A batch is condensed by QR to as many rows as it has columns; each of them is one
    rank-one update.
    """
    values = vectors = None
    for rows in batches:
        if not len(rows):
            continue
        if values is None:
            values, vectors = np.zeros(rows.shape[1]), np.eye(rows.shape[1])
        for row in np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows:
            values, vectors = rank_one_update(values, vectors, row)
    if values is not None:
        yield (vectors * np.sqrt(np.maximum(values, 0.0))).T


def _products(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The sum of the products of all rows, as a square matrix."""
    total = None
    for rows in batches:
        total = rows.T @ rows + (0 if total is None else total)
    if total is not None:
        yield total


def _matrices(column: str, prepare: Callable[[np.ndarray], np.ndarray] = lambda rows: rows):
    """Reads the array column of Arrow batches as matrices."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            if len(batch):
                yield prepare(batch.column(column).flatten().to_numpy().reshape(len(batch), -1))
    return read


def _combine(partial: DataFrame, parts: int, combine: Callable[[Iterator[pa.RecordBatch]], Iterator]) -> DataFrame:
    """Combine partial results in a tree, so that no task sees more than ``FAN_IN`` of them."""
    while parts > 1:
        parts = -(-parts // FAN_IN)
        partial = partial.repartition(parts, F.expr(f"part % {parts}")).mapInArrow(combine, f"part long, {ROW}")
    return partial


def _emitter(read, reduce):
    """An Arrow function: reduce all matrices of a partition to one, sent on as numbered rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        for matrix in reduce(read(batches)):
            n = len(matrix)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, TaskContext.get().partitionId())), pa.array(np.arange(n, dtype=np.int32)),
                 pa.array(list(matrix), pa.list_(pa.float64()))], ["part", "position", "entries"])
    return run


def _sum_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up matrices that arrive as numbered rows."""
    from pyspark import TaskContext
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        rows = batch.column("entries").flatten().to_numpy().reshape(len(batch), -1)
        for position, row in zip(batch.column("position").to_pylist(), rows):
            total[position] = total.get(position, 0) + row
    if total:
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()] * len(total), pa.int64()), pa.array(list(total), pa.int32()),
             pa.array(list(total.values()), pa.list_(pa.float64()))], ["part", "position", "entries"])


def _matrix(rows: DataFrame) -> np.ndarray:
    """A square matrix, as wide as one vector, from its numbered rows."""
    return np.array([r.entries for r in sorted(rows.collect(), key=lambda r: r.position)])


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, numbered from the strongest.

    ``whitened`` is the centred vector's share in the component over the component's
    standard deviation, ``explained`` the component's part of all variance, ``deviation``
    the squared distance from the mean times n squared (exact; NULL beyond the range of a
    long), and ``identity_error`` how far the whitened vectors' covariance is from the
    identity at most.  Components without variance are left out, so a table with a single
    distinct vector, or with no usable one, gives no rows.  If vectors differ in length,
    those of the most frequent length are used.  Rows with equal keys are all returned.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    grid = grid_vectors(vectors, key, vector)
    fit = scratch.save(grid.select("x").distinct(), "fit")
    lengths = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    empty = vectors.sparkSession.createDataFrame([], WHITENED)
    if lengths is None or lengths["count"] < 2:
        return empty
    n, width = lengths["count"], lengths["length"]
    fit = fit.where(F.size("x") == width)
    sums = np.array([r.total for r in fit.select(F.posexplode("x").alias("position", "entry"))
                     .groupBy("position").agg(F.sum("entry").alias("total")).orderBy("position").collect()])

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    parts = fit.rdd.getNumPartitions()
    spectrum = fit.mapInArrow(_emitter(_matrices("x", centred), _spectrum), f"part long, {ROW}")
    spectrum = _matrix(_combine(spectrum, parts, _emitter(_matrices("entries"), _spectrum)))
    basis = np.linalg.qr(spectrum[::-1].T)[0]

    def covariance(projection: np.ndarray) -> np.ndarray:
        products = fit.mapInArrow(
            _emitter(_matrices("x", lambda x: centred(x) @ projection), _products), f"part long, {ROW}")
        return _matrix(_combine(products, parts, _sum_matrices)) / n

    values, turned = np.linalg.eigh(covariance(basis))                # Rayleigh-Ritz over all vectors
    values, directions = values[::-1], (basis @ turned)[:, ::-1]
    variance = values.sum()
    kept = min(components, int((values > variance * 1e-12).sum()))
    if not kept:
        return empty
    projection = directions[:, :kept] / np.sqrt(values[:kept])
    error = float(np.abs(covariance(projection) - np.eye(kept)).max())
    explained = values[:kept] / variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            away = n * batch.column("x").flatten().to_numpy().reshape(len(batch), -1) - sums
            exact = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
            deviation = pa.array((away * away).sum(axis=1), mask=~exact)
            rows = np.repeat(np.arange(len(batch)), kept)
            size = len(rows)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(size, n)), deviation.take(pa.array(rows)),
                pa.array(((away / n) @ projection).ravel()),
                pa.array(np.tile(explained, len(batch))), pa.array(np.full(size, error)),
            ], [field.split()[0] for field in WHITENED.split(", ")])

    return grid.where(F.size("x") == width).mapInArrow(project, WHITENED)
