"""Removed repeats against a scan of every string of the wanted length."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from tickwise.llm import quality
from tickwise.llm.repeats import remove_repeats


def by_hand(texts: list[str | None], length: int, keep_first: bool) -> list[tuple]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    first: dict[bytes, tuple[int, int]] = {}
    out = []
    for n, r in enumerate(raw):
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            doc, at = first.setdefault(r[i : i + length], (n, i))
            if (doc < n or at + length <= i) if keep_first else seen[r[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        left = bytes(b for b, g in zip(r, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(r), sum(gone), runs, hashlib.sha256(left).hexdigest()))
    return out


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("length", [40, 400])
def test_removed_bytes_equal_a_full_scan(spark, length, keep_first):
    rng = random.Random(length)

    def make(n: int) -> str:  # made-up text from a small and a wide alphabet
        return "".join(rng.choices("ab é" if rng.random() < 0.3 else "abcdefghijklmnop é漢", k=n))

    passages = [make(int(length * f)) for f in (0.5, 0.9, 1, 1.1, 1.5, 3)]
    texts = [None, "", "a" * (3 * length), "a" * (length + 1), "xyz" * length, passages[4], passages[4]]
    for _ in range(40):
        parts = [make(rng.randrange(0, 2 * length)) for _ in range(3)]
        picked = rng.choice(passages)
        cut = rng.randrange(0, max(1, len(picked) // 4))
        texts.append(parts[0] + picked[cut:] + parts[1] + rng.choice([picked, "", make(9)]) + parts[2])
    texts.append(texts[-1])
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, mark int")
    found = {r["doc_id"]: tuple(r)[1:5] for r in remove_repeats(docs, length, keep_first).collect()}
    assert [found[i] for i in range(len(texts))] == by_hand(texts, length, keep_first)


def test_the_pipeline_keeps_the_earliest_occurrence_of_a_passage(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"first {passage} end"), (2, f"second {passage} text")], "doc_id bigint, text string")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.passage_dedup(spark, quality.with_length(docs), "").collect()}
    assert left[1] == f"first {passage} end" and "word30" not in left[2]


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string"), 50).collect() == []
