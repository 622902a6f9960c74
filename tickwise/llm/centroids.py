"""k-means clusters of embeddings, read in blocks that a Hilbert curve keeps compact.

Vectors are sorted along a Hilbert curve through their most spread dimensions and cut
into blocks.  Each block keeps its sums and the smallest and largest value of each
dimension.  If this box as a whole lies nearer to one centroid than to another, no
vector in it can belong to the other.  Vectors are only compared with the centroids
left; a block with one left adds its stored sums without being looked at.

All arithmetic is on whole numbers, so a lost and repeated task changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.vectors import exact, whole_numbers
from tickwise.plans.locations import saved

BLOCK = 1024
#: The curve runs through this many dimensions, each cut into 2 ** BITS ranges.
AXES, BITS = 12, 4
#: Vectors looked at to choose dimensions and ranges, which decide speed but no result.
SAMPLE = 4096


def hilbert_keys(x: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row along a Hilbert curve; ``x`` holds numbers below ``2 ** bits``."""
    x = x.astype(np.int64).T.copy()
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:
            turned = (axis & q) > 0
            swap = np.where(turned, 0, (x[0] ^ axis) & (q - 1))
            x[0] ^= np.where(turned, q - 1, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & q, q - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> b & 1)
    return key


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of int arrays of equal length."""
    return column.flatten().to_numpy().reshape(-1, width)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a point between ``low`` and ``high``."""
    low, high, centroids = exact(low[None], high[None], centroids)
    middle = ((2 * centroids - low - high) ** 2).sum(axis=1).argmin()
    away = centroids - centroids[middle]
    # how much nearer the other centroid can be at the corner that suits it best
    nearer = 2 * np.maximum(low * away, high * away).sum(axis=1) - (centroids**2).sum(axis=1) + (centroids[middle] ** 2).sum()
    return np.flatnonzero(nearer >= 0)


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid, the smallest of equals, and the squared distance."""
    x, centroids = exact(x, centroids)
    d = (x**2).sum(axis=1)[:, None] - 2 * (x @ centroids.T) + (centroids**2).sum(axis=1)
    return d.argmin(axis=1), d.min(axis=1).astype(np.int64)


def hilbert_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Blocks of neighbouring vectors: their ids, numbers, sums and box."""
    sample = vectors.orderBy(F.xxhash64("x"), "vec_id").limit(SAMPLE).select("x").toArrow().column("x").combine_chunks()
    sample = matrix(sample, width)
    axes = np.argsort(-sample.std(axis=0), kind="stable")[:AXES] if len(sample) else np.arange(min(AXES, width))
    cuts = [np.quantile(sample[:, a], np.arange(1, 2**BITS) / 2**BITS) if len(sample) else np.zeros(1) for a in axes]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), width)
            ranges = np.stack([np.searchsorted(c, x[:, a]) for a, c in zip(axes, cuts)], axis=1)
            yield batch.append_column("key", pa.array(hilbert_keys(ranges, BITS)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                own = batch.slice(start, BLOCK)
                x = matrix(own.column("x"), width)
                row = {"ids": own.column("vec_id").to_pylist(), "x": x.astype("<i4").tobytes(), "sums": x.sum(axis=0, dtype=np.int64).tolist()}
                yield pa.RecordBatch.from_pylist([row | {"low": x.min(axis=0).tolist(), "high": x.max(axis=0).tolist()}], schema=shape)

    shape = pa.schema({
        "ids": pa.list_(pa.int64()), "x": pa.binary(), "sums": pa.list_(pa.int64()), "low": pa.list_(pa.int32()), "high": pa.list_(pa.int32())
    })
    keyed = saved(vectors.mapInArrow(place, "vec_id bigint, x array<int>, key bigint"), "hilbert-keys")
    # ids split what shares a key, such as copies of one vector
    ordered = keyed.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id").select("vec_id", "x")
    blocks = ordered.mapInArrow(cut, "ids array<bigint>, x binary, sums array<bigint>, low array<int>, high array<int>")
    return saved(blocks, "vector-blocks")


def cluster_embeddings(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, width: int = 64, scale: int = 1024
) -> DataFrame:
    """Assign each embedding to one of ``k`` clusters.

    ``vectors`` needs vec_id and embedding; other columns are ignored.  Vectors
    that are null, have another length than ``width`` or hold null, non-finite or
    huge numbers are left out.  The rest is multiplied by ``scale`` and rounded
    down.  Centroids start as the vectors whose ``seed`` and vec_id have the
    smallest SHA-256 and move to the rounded-down mean of their vectors in each
    round; those without vectors stay.  Returns vec_id, cluster, distance (squared),
    cluster_inertia and inertia (distances summed over the cluster and over all)
    and centroid_sha256.  Repeated rows count as different vectors; with fewer than
    ``k`` vectors there are as many clusters.
    """
    points = vectors.where(F.size("embedding") == width)
    points = saved(whole_numbers(points, scale, F.col("vec_id").cast("bigint").alias("vec_id")), "whole-vectors")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = points.orderBy(F.sha2(name, 256), "x").limit(k).collect()
    centroids = np.array([r["x"] for r in first], dtype=np.int64).reshape(-1, width)
    blocks = hilbert_blocks(points, width)

    def totals(centroids: np.ndarray):
        """Count (under place -1) and sums of each cluster over a task's blocks."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), width + 1), dtype=np.int64)
            for batch in batches:
                for ids, x, total, low, high in zip(*batch.columns):
                    left = candidates(np.array(low.as_py()), np.array(high.as_py()), centroids)
                    if len(left) == 1:
                        sums[left[0]] += [len(ids), *total.as_py()]
                        continue
                    x = np.frombuffer(x.as_py(), dtype="<i4").reshape(-1, width)
                    own = left[nearest(x, centroids[left])[0]]
                    for c in np.unique(own):
                        sums[c] += np.append((own == c).sum(), x[own == c].sum(axis=0, dtype=np.int64))
            cluster, place = np.indices(sums.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.ravel(), pa.int64()) for a in (cluster, place - 1, sums)], names=["cluster", "place", "total"]
            )

        return add

    for _ in range(rounds if len(centroids) else 0):
        found = blocks.mapInArrow(totals(centroids), "cluster bigint, place bigint, total bigint")
        sums = np.zeros((len(centroids), width + 1), dtype=np.int64)
        for cluster, place, total in found.groupBy("cluster", "place").agg(F.sum("total")).collect():
            sums[cluster, place + 1] = total
        some = sums[:, 0] > 0
        centroids = centroids.copy()  # the last round's tasks hold the old ones
        centroids[some] = sums[some, 1:] // sums[some, :1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x, _, low, high in zip(*batch.columns):
                left = candidates(np.array(low.as_py()), np.array(high.as_py()), centroids)
                own, distance = nearest(np.frombuffer(x.as_py(), dtype="<i4").reshape(-1, width), centroids[left])
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(left[own], pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"]
                )

    assigned = saved(blocks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "assigned-vectors")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = [
        (c, inertia.get(c), sum(inertia.values()), hashlib.sha256(",".join(map(str, x)).encode()).hexdigest())
        for c, x in enumerate(centroids.tolist())
    ]
    described = vectors.sparkSession.createDataFrame(
        clusters, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    )
    # one row for each cluster
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", *described.columns[1:])
