"""Nearest centroids of whole Arrow batches of points.

The arithmetic is that of :mod:`sparkmeans.functions.distance`: float32
differences, squared and summed left to right in float64, the square root
last, and equal distances go to the lower cluster id. Array operations work
through a batch at once, which keeps passes over many points by many or
changing centroids fast: nothing is compiled or interpreted for each point.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distances held at once, so that they stay in a processor's cache.
BLOCK = 1 << 16


def coordinates_of(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """(which vectors have ``dims`` values, their coordinates with one row per dimension); null values are NaN."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), dims), False)
    values = vectors.filter(fits).flatten().to_numpy(zero_copy_only=False)
    return fits.to_numpy(zero_copy_only=False), np.ascontiguousarray(values.reshape(-1, dims).T)


def nearest_of(coordinates: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(least distance, nearest centroid) of every point; infinity and k for points without a finite distance."""
    k, n = len(centroids), coordinates.shape[1]
    least, owner = np.empty(n), np.zeros(n, dtype=np.intp)
    step = max(256, BLOCK // k)
    for start in range(0, n, step):
        part = slice(start, start + step)
        total = np.zeros((k, len(least[part])))
        square = np.empty_like(total)
        with np.errstate(over="ignore", invalid="ignore"):
            for i, values in enumerate(coordinates[:, part]):
                square[...] = centroids[:, i, None] - values
                square *= square
                total += square
            distances = np.sqrt(total, out=total)
        nearest = np.fmin.reduce(distances, axis=0, out=least[part])
        # The nearest centroid's number is how many centroids in a row, from the first on, are farther away.
        farther = np.ones(len(nearest), dtype=bool)
        for distance in distances:
            farther &= distance != nearest
            owner[part] += farther
    nowhere = ~np.isfinite(least)
    least[nowhere], owner[nowhere] = np.inf, k
    return least, owner


def cluster_sums(
    batches: Iterable[pa.RecordBatch], models: Sequence[Sequence[Sequence[float]]]
) -> Iterator[pa.RecordBatch]:
    """(m, cid, n, cost, sums) for every model and each of its clusters with points among the batches.

    These are the number of points, their squared distances and their coordinates added up.
    """
    sets = [np.array(m, dtype=np.float32) for m in models]
    dims = sets[0].shape[1]
    totals = [np.zeros((dims + 2, len(s))) for s in sets]
    for batch in batches:
        _, coordinates = coordinates_of(batch.column(0), dims)
        summands = coordinates.astype(np.float64)
        for centroids, total in zip(sets, totals):
            k = len(centroids)
            least, owner = nearest_of(coordinates, centroids)
            total += [np.bincount(owner, w, k + 1)[:k] for w in (None, least * least, *summands)]
    rows = [
        {"m": m, "cid": j, "n": int(t[0, j]), "cost": t[1, j], "sums": t[2:, j]}
        for m, t in enumerate(totals)
        for j in np.flatnonzero(t[0])
    ]
    yield pa.RecordBatch.from_pylist(rows, SUMS)


SUMS = pa.schema(
    [("m", pa.int32()), ("cid", pa.int32()), ("n", pa.int64()), ("cost", pa.float64()), ("sums", pa.list_(pa.float64()))]
)
SUMS_DDL = "m int, cid int, n long, cost double, sums array<double>"


def with_least_distance(
    batches: Iterable[pa.RecordBatch], features: str, centroids: Sequence[Sequence[float]], name: str
) -> Iterator[pa.RecordBatch]:
    """The batches plus the distance of each point to its nearest centroid, null if none is finite."""
    known = np.array(centroids, dtype=np.float32)
    for batch in batches:
        fits, coordinates = coordinates_of(batch.column(features), known.shape[1])
        distance = np.full(len(batch), np.inf)
        distance[fits], _ = nearest_of(coordinates, known)
        column = pa.array(distance, mask=~np.isfinite(distance))
        yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])
