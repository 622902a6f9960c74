"""Token pieces, packing and token files against direct encoding and exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickwise.llm import packing, queries, token_files, tokens

# Made-up texts: odd spacing, control strings, scripts, emptiness and length.
TEXTS = [
    None, "", " ", "one  two\n\n three\t", "a<|endoftext|>b", "é ü 漢字  x  y\x1cz", "it's 12 o'clock!  ",
    "word " * 3000, "x" * 5000, "same", "same", "\r\n \r\nend",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, length int")


def direct_ids() -> dict[int, bytes]:
    t = Tokenizer.from_file(queries.tokenizer_file())
    t.encode_special_tokens = True
    return {i: np.array([*t.encode(x or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for i, x in enumerate(TEXTS)}


def test_pieces_are_the_tokenizers_ids_and_sequences_have_no_gap(spark, docs):
    ids = direct_ids()
    raw = tokens.token_pieces(docs, queries.tokenizer_file(), 2, 1024).collect()
    for i, whole in ids.items():
        own = sorted((r for r in raw if r["doc_id"] == i), key=lambda r: r["piece"])
        assert b"".join(bytes(r["ids"]) for r in own) == whole
        assert all(r["length"] == 1024 for r in own[1:]) and [r["piece"] for r in own] == list(range(len(own)))
    packed = queries.pack_documents(docs).collect()
    assert len(packed) == len(raw)
    places = defaultdict(list)
    for r in packed:
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][4 * r["start"] : 4 * (r["start"] + r["length"])])
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024


def test_packing_an_empty_table(spark, docs):
    assert queries.pack_documents(docs.limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_piece_and_few_sequences(seed):
    rng = random.Random(seed)
    counts = Counter(min(200, int(rng.expovariate(1 / 50)) + 1) for _ in range(3000))
    used, sequences = Counter(), 0
    for pattern, times in packing.plan_sequences(dict(counts), 200):
        assert sum(pattern) <= 200 and times > 0
        sequences += times
        for length in pattern:
            used[length] += times
    assert used == counts
    least = -(-sum(k * n for k, n in counts.items()) // 200)
    assert sequences <= least * 1.02 + 1


def test_exact_complements_are_found():
    assert packing.plan_sequences({6: 2, 4: 2}, 10) == [((6, 4), 2)]
    assert packing.plan_sequences({5: 1, 3: 1, 2: 1}, 10) == [((5, 3, 2), 1)]
    assert packing.plan_sequences({5: 1, 2: 2, 1: 1}, 10) == [((5, 2, 2, 1), 1)]


@pytest.mark.parametrize("top", [2, 60, 50_000, 2**32, 2**62])
def test_word_coding_round_trip(top):
    rng = np.random.default_rng(top % 97)
    for n in (0, 1, 239, 240, 241, 5000):
        ids = rng.integers(0, top, n, dtype=np.uint64)
        ids[n // 2 :] %= np.uint64(3)
        words, groups, exceptions = token_files.pack_words(ids)
        assert (token_files.unpack_words(words, groups, exceptions, n) == ids).all()


def test_token_files_give_back_all_documents(spark, docs, scratch_dir):
    ids = direct_ids()
    path = os.path.join(scratch_dir, "token-files")
    token_files.write_token_files(docs, path, queries.tokenizer_file(), 2)
    found = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    at = 0
    for r, (doc, whole) in zip(found, ids.items(), strict=True):
        assert (r["doc_id"], r["start"], r["n_tokens"], bytes(r["ids"])) == (doc, at, len(whole) // 4, whole)
        at += r["n_tokens"]
    token_files.write_token_files(docs.limit(0), path + "-none", queries.tokenizer_file(), 2)
    assert token_files.read_token_files(spark, path + "-none").count() == 0
