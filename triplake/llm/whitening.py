"""Whiten vectors: turn them into components of variance one that are not correlated.

Components are counted in steps of 1/1024, so that every sum is a sum of integers and
exact, in whatever order tasks finish. The covariance comes from variances alone
(polarisation): var(a + b) - var(a) - var(b) is twice the covariance of a and b. So tasks
add up squares of single dimensions and of sums of two, each centred before it is
squared, and only these totals, whose number depends on the dimension alone, reach the driver.

Vectors that are null or hold null or non-finite components take no part. Vectors of
different lengths are whitened apart. A direction without variance has no whitened value
(null), as when all vectors are equal. An empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.frames import stored
from triplake.llm.vector_links import matrix

SCALE = 1024
SHIFT = 100_000
ROWS = 4096
#: Beyond this size of a centred component, sums of squares may not fit 64 bits, so they are summed as Python integers.
SMALL = 1 << 22
#: Larger components count as this, so that totals fit a decimal of 38 digits.
LARGEST = 1 << 31
TOTALS = "size int, place int, total decimal(38,0)"


def finite(vector: Column) -> Column:
    """Whether a vector and all its components are present and finite."""
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(real & (F.size(vector) > 0), F.lit(False))


def steps(vectors: np.ndarray) -> np.ndarray:
    """Components as whole steps."""
    return np.clip(np.floor(SCALE * vectors), -LARGEST, LARGEST).astype(np.int64) + SHIFT


def _by_size(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and steps of the vectors of each length, a bounded number at a time."""
    for start in range(0, len(column), ROWS):
        part = column.slice(start, ROWS)
        lengths = part.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            yield start + rows, steps(matrix(part.take(pa.array(rows))))


def _totals(vectors: DataFrame, summed) -> dict[int, list[int]]:
    """For each length of vectors, the sums over all of them of the numbers that ``summed`` gives for some."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _by_size(batch.column(0)):
                held[x.shape[1]] = held.get(x.shape[1], 0) + summed(x).astype(object)
        for size, totals in held.items():
            columns = [pa.array([size] * len(totals), pa.int32()), pa.array(range(len(totals)), pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(list(totals), pa.decimal128(38, 0))], ["size", "place", "total"])

    rows = vectors.select("embedding").mapInArrow(partial, TOTALS).groupBy("size", "place").agg(F.sum("total").alias("total"))
    out: dict[int, list[int]] = {}
    for size, _, total in rows.orderBy("size", "place").collect():
        out.setdefault(size, []).append(int(total))
    return out


@dataclass
class Fit:
    """How vectors of one length are whitened: ``rows`` vectors, their component sums, and the leading directions."""

    rows: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        """The means, rounded down: what is subtracted stays an integer."""
        return np.array([s // self.rows for s in self.sums], np.int64)

    @property
    def shifts(self) -> np.ndarray:
        """What is left of the sums after centring, less than ``rows`` in each dimension."""
        return np.array([s % self.rows for s in self.sums], object)


def _covariance(rows: int, shifts: np.ndarray, squares: list[int]) -> np.ndarray:
    """Exact covariances from the squares of dimensions and of their sums; ``shifts`` is what is left of the centred sums."""
    size, at = len(shifts), iter(squares)
    # rows**2 times the variance of a dimension (on the diagonal) or of the sum of two.
    spread = {(i, j): rows * next(at) - (shifts[i] + (shifts[j] if i != j else 0)) ** 2 for i in range(size) for j in range(i, size)}
    out = np.zeros((size, size))
    for (i, j), s in spread.items():
        twice = 2 * s if i == j else s - spread[i, i] - spread[j, j]
        out[i, j] = out[j, i] = twice / (2 * rows * rows)
    return out


def fit(vectors: DataFrame, components: int) -> dict[int, Fit]:
    """The whitening of each length of vectors in ``vectors`` (column ``embedding``, all finite)."""
    sums = _totals(vectors, lambda x: np.append(x.sum(axis=0), len(x)))
    fits = {size: Fit(rows, own, *[np.zeros(0)] * 3) for size, (*own, rows) in sums.items()}
    centres = {size: f.centre for size, f in fits.items()}

    def squares(x: np.ndarray) -> np.ndarray:
        x = x - centres[x.shape[1]]
        if np.abs(x).max() > SMALL:
            x = x.astype(object)
        pairs = [(np.column_stack([x[:, i], x[:, i : i + 1] + x[:, i + 1 :]]) ** 2).sum(axis=0) for i in range(x.shape[1])]
        return np.concatenate(pairs)

    for size, totals in _totals(vectors, squares).items():
        f = fits[size]
        covariance = _covariance(f.rows, f.shifts, totals)
        values, turned = np.linalg.eigh(covariance)
        first = np.argsort(-values, kind="stable")[:components]
        trace = np.trace(covariance)
        # What rounding leaves of a variance of zero is no variance.
        f.variances = np.where(values[first] > 1e-13 * size * max(trace, 1e-300), values[first], 0.0)
        f.directions, f.explained = turned[:, first], f.variances / trace if trace else np.zeros(len(first))
    return fits


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per vector with its places on the ``components`` directions of largest variance.

    ``n`` is the number of vectors fitted and ``deviation`` the exact sum over the dimensions of
    (n * x - sum of x) squared. ``whitened`` holds the places in units of the direction's deviation, and
    ``explained`` each direction's share of all variance.
    """
    good = vectors.where(finite(F.col("embedding"))).select("vec_id", "embedding")
    fits = fit(good, components)
    lists = pa.list_(pa.float64())
    kinds = {"vec_id": pa.int64(), "size": pa.int32(), "n": pa.int64(), "deviation": pa.decimal128(38, 0), "whitened": lists, "explained": lists}

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _by_size(batch.column("embedding")):
                f = fits[x.shape[1]]
                centred, rest = x - f.centre, f.shifts
                # n * x - sum = n * centred - rest, multiplied out: only the last steps need more than 64 bits.
                if np.abs(centred).max() > SMALL or f.rows > 1 << 34:
                    centred = centred.astype(object)
                inner = (centred * rest.astype(centred.dtype)).sum(axis=1).astype(object)
                deviation = f.rows**2 * (centred**2).sum(axis=1).astype(object) - 2 * f.rows * inner + (rest**2).sum()
                with np.errstate(divide="ignore", invalid="ignore"):
                    places = (centred - rest / f.rows).astype(float) @ f.directions / np.sqrt(f.variances)
                flat = pa.array(places.ravel(), mask=np.tile(f.variances == 0, len(rows)))
                ends = np.arange(len(rows) + 1, dtype=np.int32) * len(f.variances)
                columns = {
                    "vec_id": batch.column("vec_id").take(pa.array(rows)),
                    "size": [x.shape[1]] * len(rows),
                    "n": [f.rows] * len(rows),
                    "deviation": deviation.tolist(),
                    "whitened": pa.ListArray.from_arrays(pa.array(ends), flat),
                    "explained": [f.explained.tolist()] * len(rows),
                }
                yield pa.RecordBatch.from_pydict({n: c if isinstance(c, pa.Array) else pa.array(c, kinds[n]) for n, c in columns.items()})

    return good.mapInArrow(turned, "vec_id long, size int, n long, deviation decimal(38,0), whitened array<double>, explained array<double>")


def identity_errors(whitened: DataFrame, components: int = 8) -> dict[int, float | None]:
    """For each length of vectors, how far the covariance of the whitened values is from the identity.

    Measured on the values themselves. Directions without variance are left out.
    """
    value = [F.get("whitened", F.lit(k)) for k in range(components)]
    far = [F.abs(F.covar_pop(a, b) - float(i == j)) for i, a in enumerate(value) for j, b in enumerate(value) if i <= j]
    return {r["size"]: r["error"] for r in whitened.groupBy("size").agg(F.array_max(F.array(*far)).alias("error")).collect()}


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The result of :func:`whiten` with one row per vector and component, and the identity error of its length."""
    rows = stored(whiten(vectors, components), "whitened-vectors")
    errors = [F.lit(x) for pair in identity_errors(rows, components).items() for x in pair]
    error = F.create_map(*errors)[F.col("size")] if errors else F.lit(None)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return rows.select("vec_id", "n", "deviation", error.cast("double").alias("identity_error"), each).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error"
    )
