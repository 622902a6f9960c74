"""Embedding links against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tickwise.llm import embeddings
from tests.llm.test_near_duplicates import smallest_reachable


@pytest.mark.parametrize("block", [40, 4096])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    monkeypatch.setattr(embeddings, "LEAF", 8)
    rng = np.random.default_rng(block)
    centres = rng.normal(size=(12, 16))
    x = [c + 0.12 * rng.normal(size=16) for c in centres for _ in range(20)] + [rng.normal(size=16) for _ in range(40)]
    x += [x[0]] * 5 + [3 * x[1]] + [1e200 * x[2]]
    unit = np.array([v / np.abs(v).max() for v in x])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, [float(a) for a in v] if i < len(x) else v, 1) for i, v in enumerate([*x, *odd])]
    found = embeddings.similar_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, id int"))
    found = {r["vec_id"]: tuple(r)[1:] for r in found.collect()}
    at = smallest_reachable(range(len(rows)), np.argwhere(linked).tolist())
    for i in range(len(rows)):
        n = int(linked[i].sum()) if i < len(x) else 0
        assert found[i] == (n, at[i], at[i] == i)


def test_no_vectors(spark):
    assert embeddings.similar_embeddings(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).collect() == []
