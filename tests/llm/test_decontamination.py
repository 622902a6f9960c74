"""Benchmark passages found by the index against a scan of every window."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tickwise.llm import decontamination
from tickwise.llm.decontamination import remove_benchmark
from tickwise.llm.fm_index import FMIndex, suffix_array


@pytest.mark.parametrize("seed", range(6))
def test_index_finds_every_occurrence(seed):
    rng = np.random.default_rng(seed)
    s = rng.integers(1, [2, 3, 4, 20, 900, 2][seed] + 1, 400)
    s[200:300] = s[50:150]
    whole = np.append(s, 0)
    assert suffix_array(whole).tolist() == sorted(range(len(whole)), key=lambda i: whole[i:].tolist())
    phrases = np.array([s[i : i + 3] for i in range(0, 390, 7)] + [[1, 2000, 1], [7, 7, 7]])
    which, place = FMIndex(s).find(phrases)
    found = sorted(zip(which.tolist(), place.tolist()))
    assert found == [(p, i) for p in range(len(phrases)) for i in range(len(s) - 2) if (s[i : i + 3] == phrases[p]).all()]


def by_hand(texts, items, window):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for item, t in items:
            b = words(t)
            size = min(window, len(b))
            for k in range(len(b) - size + 1 if size else 0):
                for i in range(len(w) - size + 1):
                    if w[i : i + size] == b[k : k + size]:
                        hit.update(range(i, i + size))
                        found.add(item)
        out.append((len(w), sorted(hit), sorted(str(i) for i in found - {None})))
    return out


@pytest.mark.parametrize(("shard", "part"), [(1_000_000, 16_000_000), (40, 16_000_000), (300, 300)])
def test_hits_equal_a_full_scan(spark, monkeypatch, shard, part):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard)
    monkeypatch.setattr(decontamination, "PART_CHARS", part)
    rng = random.Random(shard + part)
    vocabulary = ["The", "the", "é1", "漢字", "a", "B2", "cc", "dd", "x"]

    def make(n):  # made-up text
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_", "-"]) for _ in range(n))

    items = [(i, make(rng.randrange(3, 14))) for i in range(12)]
    items += [(3, make(6)), (None, "only here without a name"), (40, "Rare"), (41, None), (42, "..."), (5, items[5][1])]
    texts = [None, "", "?!", "a rare word", "Only here, without a NAME!", items[0][1] * 30, "a " * 500]
    texts += [make(rng.randrange(30)) + rng.choice(items[:12])[1] + make(rng.randrange(30)) for _ in range(40)]
    texts.append(texts[-1])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r["doc_id"]: r for r in remove_benchmark(docs, benchmark, 5).collect()}
    for i, (n, hit, names) in enumerate(by_hand(texts, items, 5)):
        covered = [w for a, b in found[i]["runs"] for w in range(a, b)]
        assert (found[i]["n_words"], covered, found[i]["items"]) == (n, hit, names)
        left = found[i]["text"]
        assert left == texts[i] if not hit else len(re.findall("[0-9A-Za-zé漢字]+", left)) <= n - len(hit)
    assert found[4]["text"] == "!"


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r) for r in remove_benchmark(docs, items).collect()] == [(1, "some words", 2, [], [])]
    assert remove_benchmark(docs.limit(0), items).collect() == []
