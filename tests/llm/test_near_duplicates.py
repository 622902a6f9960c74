"""Near duplicates and components against brute force over all pairs."""

from __future__ import annotations

import random
import re

from tickwise.operators.components import connected_components
from tickwise.llm.near_duplicates import near_duplicates


def smallest_reachable(nodes, links):
    at = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(at[a], at[b])
            changed |= at[a] != low or at[b] != low
            at[a] = at[b] = low
    return at


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200), (200, 300), (300, 250)]
    nodes = {x for pair in links for x in pair}
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["id"]: r["component"] for r in found} == smallest_reachable(nodes, links)
    assert len(found) == len(nodes)


def test_documents_are_grouped_as_by_comparing_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \t", "a b", "A B", "a b c"]
    for _ in range(30):  # made-up texts and copies of them with a few words changed
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(5, 200))]
        for _ in range(rng.randrange(1, 6)):
            words = words.copy()
            for _ in range(rng.randrange(0, 4)):
                words[rng.randrange(len(words))] = f"v{rng.randrange(500)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} - {()})
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    expected = smallest_reachable(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, id int")
    found = near_duplicates(docs, 4).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in found} == {
        i: (expected[i], len(sets[i])) for i in expected
    }
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found) and len(found) == len(texts)
    assert near_duplicates(docs.limit(0)).collect() == []
