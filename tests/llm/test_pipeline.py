"""Every stage and the whole pipeline with repeated and missing ids, repeated rows and no rows."""

from __future__ import annotations

import os
import random
import re

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_text(seed: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randrange(2, 9))) for _ in range(120)]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, 120, 12))


TEXTS = [made_up_text(i) for i in range(6)]
ROWS = [
    (1, TEXTS[0]), (1, TEXTS[1]), (None, TEXTS[2]), (None, TEXTS[3]), (2, TEXTS[4]), (2, TEXTS[4]), (None, TEXTS[2]),
    (3, TEXTS[1].replace(" a", " b", 1)), (4, None), (None, None), (5, ""), (6, TEXTS[5]),
]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA)


def firsts(texts) -> list[str]:
    """The second words of texts, which no small edit of this test changes."""
    return sorted(t.split()[1] for t in texts)


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:4], ids=lambda s: s[0])
def test_stage_keeps_every_text_that_is_no_duplicate(spark, stage):
    left = stage[1](spark, table(spark, ROWS), "")
    assert left.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    left = left.collect()
    assert set(firsts(TEXTS)) <= set(firsts(r["text"] for r in left if r["text"]))
    assert {r["text"] for r in left if r["doc_id"] == 6} == {TEXTS[5]}
    assert all(r["n_chars"] == len(r["text"]) for r in left if r["text"])
    assert stage[1](spark, table(spark, []), "").collect() == []


def test_near_dedup_keeps_one_of_each(spark):
    left = corpus_pipeline.near_dedup(spark, table(spark, [r for r in ROWS if r[1]]), "").collect()
    assert firsts(r["text"] for r in left) == firsts(TEXTS)


@pytest.mark.parametrize("stage", [corpus_pipeline.STAGES[i] for i in (1, 3)], ids=lambda s: s[0])
def test_texts_are_not_joined_back_to_their_rows(spark, stage):
    """The other columns travel with the text, so no second shuffle of all texts brings them together again."""
    plan = stage[1](spark, table(spark, ROWS), "")._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"first\(\w*text", plan)
    # a column named like one that the stage works with stays what it is
    named = table(spark, ROWS).withColumnRenamed("lang", "gone").withColumnRenamed("source", "mark")
    left = stage[1](spark, named, "")
    assert left.columns == named.columns
    assert {(r["gone"], r["mark"]) for r in left.collect()} == {("en", "made up")}


def test_whole_pipeline_packs_every_document_that_is_left(spark, tmp_path):
    for name, rows in (("some", ROWS), ("none", [])):
        folder = os.path.join(tmp_path, name)
        table(spark, rows).write.parquet(os.path.join(folder, "documents.parquet"))
        packed = corpus_pipeline.run(spark, folder).where("piece = 0").collect()
        assert sorted(str(r["doc_id"]) for r in packed) == (["1", "1", "2", "6", "None", "None"] if rows else [])
