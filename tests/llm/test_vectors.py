"""Clusters and hard negatives of embeddings against plain loops over all rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import centroids, hard_negatives

ODD = [None, [], [1.0] * 3, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7]


def made_up_vectors(seed: int) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(6, 8))
    x = [(m + 0.3 * rng.normal(size=8)).tolist() for m in middles for _ in range(40)]
    return x + [x[0]] * 30 + [[0.0] * 8] * 2 + [[5000.0] + [0.0] * 7]


@pytest.mark.parametrize("block", [7, 1024])
def test_clusters_equal_a_plain_loop(spark, monkeypatch, block):
    monkeypatch.setattr(centroids, "BLOCK", block)
    x = made_up_vectors(block)
    rows = [(i, v, 1) for i, v in enumerate(x + ODD)]
    points = {i: [math.floor(1024 * a) for a in v] for i, v in enumerate(x)}
    first = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:5]
    middles = [points[i] for i in first]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, m)), c) for c, m in enumerate(middles))

    for _ in range(4):
        own = {i: nearest(p)[1] for i, p in points.items()}
        for c in range(5):
            members = [points[i] for i in points if own[i] == c]
            if members:
                middles[c] = [sum(a) // len(members) for a in zip(*members)]
    found = {i: nearest(p) for i, p in points.items()}
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cluster int")
    got = {r["vec_id"]: r for r in centroids.cluster_embeddings(docs, k=5, rounds=4, width=8).collect()}
    assert set(got) == set(points)
    for i, (distance, c) in found.items():
        name = hashlib.sha256(",".join(map(str, middles[c])).encode()).hexdigest()
        inertia = [sum(d for d, o in found.values() if o == c), sum(d for d, _ in found.values())]
        assert tuple(got[i]) == (i, c, distance, *inertia, name)


def test_boxes_rule_out_only_what_is_farther():
    rng = np.random.default_rng(5)
    for _ in range(50):
        x, middles = rng.integers(-9, 9, (20, 3)), rng.integers(-9, 9, (12, 3))
        left = centroids.candidates(x.min(axis=0), x.max(axis=0), middles)
        assert set(centroids.nearest(x, middles)[0]) <= set(left)


def test_hilbert_neighbours_touch():
    x = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = centroids.hilbert_keys(x, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(x[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("sizes", [(3, 50), (512, 4096)])
def test_hard_negatives_equal_a_scan_of_all_rows(spark, monkeypatch, sizes):
    monkeypatch.setattr(hard_negatives, "GROUP", sizes[0])
    monkeypatch.setattr(hard_negatives, "BLOCK", sizes[1])
    x = made_up_vectors(sizes[0])
    rows = [(i, v, i % 4, 1) for i, v in enumerate(x + ODD)]
    rows += [(900, x[3], None, 1), (901, x[3], 17, 1), (None, x[4], 1, 1)]
    points = [(i, [math.floor(256 * a) for a in v], label) for i, v, label, _ in rows if i is not None and label is not None and (i < len(x) or i == 901)]
    expected = []
    for anchor, a, label in points:
        if anchor % 20 and anchor != 901:
            continue
        scored = sorted((-sum(p * q for p, q in zip(a, b)), i, other == label) for i, b, other in points if i != anchor)
        for s, positive, _ in [r for r in scored if r[2]][:5]:
            near = [r for r in scored if not r[2] and 80 * -s <= 100 * -r[0] <= 100 * -s][:5]
            expected += [(anchor, positive, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(near)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, score int")
    found = hard_negatives.hard_negatives(vectors, (F.col("vec_id") % 20 == 0) | (F.col("vec_id") == 901))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert centroids.cluster_embeddings(none).collect() == []
    assert hard_negatives.hard_negatives(none, F.col("vec_id") > 0).collect() == []
