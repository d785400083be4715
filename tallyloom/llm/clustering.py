"""Centroid clustering of vectors with a progressive search in the Walsh-Hadamard domain.

The transform keeps squared distances, but for a constant factor, and gathers
what sets vectors apart in few coefficients.  Summing coefficient by
coefficient, most centroids are soon farther away than one whose distance is
already known in full, and need not be followed to the end.  All figures are
whole numbers, so results do not depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.text import settle


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """Transform each row, whose length is a power of two; twice gives the rows times that length."""
    rows, width = vectors.shape
    half = 1
    while half < width:
        pairs = vectors.reshape(rows, width // (2 * half), 2, half)
        vectors = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(rows, width)
        half *= 2
    return vectors


def coarse_to_fine(width: int) -> np.ndarray:
    """Places of the coefficients by how often their pattern changes sign."""
    patterns = walsh_hadamard(np.eye(width, dtype=np.int64))
    return np.argsort((np.diff(patterns, axis=1) != 0).sum(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller) and the sum of squared differences.

    Both hold coefficients from coarse to fine.  After the first few, the
    centroid that leads is summed up in full for each vector; from then on,
    centroids whose sum is already larger drop out.  The rest are summed over all
    coefficients.
    """
    (rows, width), k = vectors.shape, len(centroids)
    row, number = np.repeat(np.arange(rows), k), np.tile(np.arange(k), rows)
    sums, start, end = np.zeros(rows * k, np.int64), 0, max(1, width // 16)
    while start < width:
        step = vectors[row, start:end] - centroids[number, start:end]
        sums += np.einsum("ij,ij->i", step, step)
        if not start:
            leader = sums.reshape(rows, k).argmin(axis=1)
            rest = vectors - centroids[leader]
            known = np.einsum("ij,ij->i", rest, rest)
        near = sums <= known[row]
        row, number, sums = row[near], number[near], sums[near]
        start, end = end, 2 * end
    first = np.searchsorted(row, np.arange(rows))
    least = np.minimum.reduceat(sums, first) if rows else sums
    best = np.flatnonzero(sums == least[row])
    best = best[np.searchsorted(row[best], np.arange(rows))]
    return number[best], sums[best]


def _coefficients(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def cluster_vectors(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    width: int = 64,
    seed: int = 3,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Assign every vector to the nearest of ``k`` centroids moved for ``rounds`` rounds.

    Takes vectors with exactly ``width`` components (a power of two), none null or
    non-finite, as whole numbers ``floor(scale * x)``; these must stay below 2**20.
    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``.  A round assigns all vectors and moves each centroid that has
    any to the floor of their mean.  With fewer than ``k`` vectors there are fewer
    centroids.  Repeated rows count each; a null id counts as empty text.

    The transformed vectors are written once.  Each round reads them and returns
    one row of sums per centroid and component.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia, inertia``
    (distances summed over the cluster and over all) and ``centroid_sha256``.
    """
    order = coarse_to_fine(width)
    id_type = dict(vectors.dtypes)[vec_id]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch["vector"]), width))
            numbers = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)  # null: NaN
            sound = np.isfinite(numbers).all(axis=1)
            found = walsh_hadamard(np.floor(numbers[sound] * scale).astype(np.int64))[:, order]
            lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, width, dtype=np.int32), found.ravel())
            yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(sound)), lists], ["vec_id", "vector"])

    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = settle(rows.mapInArrow(transform, f"vec_id {id_type}, vector array<long>"))

    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(by_hash, "vector").limit(k).select("vector").toArrow()["vector"].combine_chunks()
    centroids = _coefficients(first, width)

    def sums(moved: np.ndarray) -> np.ndarray:
        """Per centroid: the sum of its vectors, their number and their summed distance."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(moved), width + 2), np.int64)
            for batch in batches:
                found = _coefficients(batch["vector"], width)
                number, distance = nearest(found, moved)
                whole = np.column_stack((found, np.ones_like(distance), distance // width))
                for cluster in np.unique(number):
                    total[cluster] += whole[number == cluster].sum(axis=0)
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

        out = np.zeros(len(moved) * (width + 2), np.int64)
        cells = rows.select("vector").mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total"))
        for cell, total in cells.collect():
            out[cell] = total
        return out.reshape(-1, width + 2)

    def back(coefficients: np.ndarray) -> np.ndarray:
        return walsh_hadamard(coefficients[:, np.argsort(order)]) // width

    for _ in range(rounds):
        total = sums(centroids)
        means = back(total[:, :width]) // np.maximum(total[:, width : width + 1], 1)
        moved = np.where(total[:, width : width + 1] > 0, walsh_hadamard(means)[:, order], centroids)
        if (moved == centroids).all():
            break  # later rounds would not move them either
        centroids = moved

    inertia = [int(x) for x in sums(centroids)[:, width + 1]]
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in back(centroids).tolist()]
    about = vectors.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia), digests[c]) for c in range(len(digests))],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(_coefficients(batch["vector"], width), centroids)
            columns = [batch["vec_id"], pa.array(number.astype(np.int32)), pa.array(distance // width)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = rows.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])
