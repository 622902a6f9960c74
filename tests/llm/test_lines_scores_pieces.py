"""Line removal by brute force, scores on held-out labels, pieces against the SentencePiece library."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from tickwise.llm import pieces, queries, scoring
from tickwise.llm.lines import MIN_CHARS, remove_repeated_lines


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def by_hand(texts: list[str | None]) -> dict[int, str | None]:
    seen: dict[str, None] = {}
    out = {}
    for i, text in enumerate(texts):
        left = []
        for line in (text or "").split("\n"):
            near = len(line) >= MIN_CHARS and any(len(s) >= MIN_CHARS and abs(len(s) - len(line)) < 2 and one_edit(s, line) for s in seen)
            if not line.strip(" \t\r") or not (line in seen or near):
                left.append(line)
            if line.strip(" \t\r"):
                seen[line] = None
        out[i] = None if text is None else "\n".join(left)
    return out


def test_lines_are_removed_as_by_comparing_all_pairs(spark):
    rng = random.Random(3)
    base = ["".join(rng.choices("abc é漢", k=rng.randrange(18, 40))) + "." for _ in range(12)]
    texts = [None, "", "\n \n", "a\nb\na", "aaaaaaaaaaaaaaaaaaaaaaaa\naaaaaaaaaaaaaaaaaaaaaaaaa", "x" * 9000 + "\n" + "x" * 4000 + "y" + "x" * 4999]
    for _ in range(60):  # made-up lines with up to two edits
        made = []
        for line in rng.choices(base, k=3):
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(line))
                line = line[:at] + rng.choice(["", "z", line[at] + "q"]) + line[at + 1 :]
            made.append(line)
        texts.append("\n".join(made))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, line int")
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs).collect()} == by_hand(texts)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_long_lines_that_differ_in_one_word_are_near_copies(spark):
    words = [f"word{i}" for i in range(12)]
    texts = [" ".join(words)]
    for at in range(12):
        texts += [" ".join([*words[:at], *new, *words[at + 1 :]]) for new in (["another"], [], ["something", words[at]])]
    far = [" ".join(["another", *words[1:7], "thing", "more", "here", *words[10:]]), "one two three four five six seven", "one two three four five six other"]
    docs = spark.createDataFrame(list(enumerate(texts + far)), "doc_id bigint, text string")
    left = {r["doc_id"] for r in remove_repeated_lines(docs, 8).where("n_removed = 0").collect()}
    assert left == {0, *range(len(texts), len(texts + far))}


def test_scores_tell_good_from_bad_texts_that_were_not_counted_as_target(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # models of fewer texts know too few words
    docs = queries.load_documents(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scores = scoring.score_documents(docs, labels.where("quality = 1 and doc_id % 2 = 0"))
    held = scores.join(labels.where("doc_id % 2 = 1"), "doc_id").where("n_words >= 20").toPandas()
    good, bad = (held.loc[held["quality"] == q, "score"].to_numpy() for q in (1, 0))
    assert (good[:, None] < bad[None]).mean() > 0.85
    rows = [(1, None), (2, ""), (3, "a b")]
    few = {r["doc_id"]: r for r in scoring.score_documents(spark.createDataFrame(rows, "doc_id int, text string"), labels.limit(0)).collect()}
    assert few[1]["score"] is None and few[2]["n_words"] == 0 and few[3]["n_words"] == 2


@pytest.mark.parametrize("size", [50_000, 4_000_000])
def test_scores_use_the_counts_of_every_other_text(spark, monkeypatch, size):
    monkeypatch.setattr(scoring, "RANGE_GRAMS", size)
    rng = random.Random(5)
    # made-up words, more of them than a table of 2 ** 18 places could keep apart
    texts = [[f"w{int(600_000 * rng.random() ** 2)}" for _ in range(3_000)] for _ in range(300)]
    texts += [["one"], ["one", "two", "one", "two"]]
    models = []
    for part in (texts, texts[::3]):
        singles = Counter(w for t in part for w in t)
        models.append((singles, Counter(p for t in part for p in zip(t, t[1:])), sum(singles.values())))
    vocabulary = len(models[0][0])
    assert vocabulary > 1 << 18

    def loss(model: tuple, own: tuple, size: int, before: str | None, word: str) -> float:
        weight = size / (model[2] - own[2])  # makes both models as large as the target
        single, pair, history = (weight * (model[k][x] - own[k][x]) for k, x in ((0, word), (1, (before, word)), (0, before)))
        alone = (single + 1) / (size + vocabulary)
        return -math.log(alone + 0.6 * (pair - history * alone) / (history + 1))

    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(5)
    found = {r["doc_id"]: r["score"] for r in scoring.score_documents(docs, docs.where("doc_id % 3 = 0")).collect()}
    for i, text in enumerate(texts):
        own, none = (Counter(text), Counter(zip(text, text[1:])), len(text)), (Counter(), Counter(), 0)
        counted = none if i % 3 else own
        size = models[1][2] - counted[2]
        background, target = (
            sum(loss(m, o, size, b, w) for b, w in zip([None, *text], text)) for m, o in zip(models, (own, counted))
        )
        assert found[i] == pytest.approx((target - background) / len(text), abs=1e-9)


def test_good_texts_score_alike_whether_or_not_they_were_counted_as_target(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = queries.load_documents(spark, folder), spark.read.parquet(os.path.join(folder, "labels.parquet"))
    good = labels.where("quality = 1 and toxic = 0")
    scores = scoring.score_documents(docs, good.where("doc_id % 2 = 0")).join(good, "doc_id").where("n_words >= 20").toPandas()
    counted, held = (scores.loc[scores["doc_id"] % 2 == k, "score"].mean() for k in (0, 1))
    assert abs(counted - held) < 0.5


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    path = queries.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = [r["text"] for r in queries.load_documents(spark, folder).limit(150).collect()]
    # made-up texts: odd spacing, control strings, repeated characters, rare characters and long words
    texts += [None, "", " ", "    a  b\tc\n\n", "<s> </s> <0x41> <unk>", "a" * 700, "the" * 300, "😀 漢字漢 ﬁ", "=====----   ====", "\x00"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, ids int")
    for r in pieces.encode_pieces(docs, path).collect():
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode(text), text[:80]
        assert r["decoded"] == text and r["n_pieces"] == len(r["ids"]) // 4
    assert pieces.encode_pieces(docs.limit(0), path).count() == 0
