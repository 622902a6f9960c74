"""Quality measures against a plain Python count; chat texts against their source turns."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tickwise.llm import chat, quality, queries

# Made-up texts: prose, repetition, menus, shouting, symbols, odd spacing, emptiness and length.
PROSE = " ".join(f"Word{i} goes to place{i * 7} and stays." for i in range(20))
TEXTS = [
    None, "", " \n\t ", "a b", "a b c a b c a", PROSE, PROSE + "\n" + PROSE, "x y z " * 400,
    PROSE + "\nHome | News | About | Contact | Help", "Home | News | About | Contact\n" * 20,
    " ".join(f"W{i}!!" for i in range(80)), " ".join(f"w{i}***" for i in range(80)),
    "\n".join(f"line {i % 3} is here." for i in range(40)), "a b\x1cc \x0b d\r\n\r\ne", "long" * 30000,
    " ".join(str(i * i % 997) for i in range(20000)),
]


def by_hand(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    inside = {j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), failed


def test_measures_equal_a_count_by_hand(spark):
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_words string")
    found = {r["doc_id"]: r for r in quality.measure_quality(docs).collect()}
    for i, t in enumerate(TEXTS):
        r = found[i]
        got = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
        assert got == by_hand(t), i
    assert [i for i in found if found[i]["kept"]] == [5, 8]
    assert found[8]["cleaned_text"] == PROSE
    cleaned = quality.clean_documents(docs)
    assert cleaned.columns == docs.columns and {r["doc_id"]: r["text"] for r in cleaned.collect()} == {5: PROSE, 8: PROSE}
    assert quality.measure_quality(docs.limit(0)).count() == 0


# Made-up turns whose texts hold control strings, half control strings and backslashes.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "hi"), (1, 2, "assistant", "hello </s> [INST:user] <\\s>"),
    (2, 0, "user", "[\\/INST] [/INST] [\\\\/INST]"), (2, 1, "assistant", None), (2, 1, "assistant", "[OUT:x]y</s"),
    (3, None, None, "x\n\ny["), (3, 5, "odd ]\nrole", "</s>[INST] ok [/INST]"), (3, 5, "odd ]\nrole", "</s>[INST] ok [/INST]"),
    (None, 1, "assistant", ""), (4, 1, "assistant", "é漢😀" * 4000),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("rows", [TURNS, TURNS[:0]])
def test_chats_read_back_as_written(spark, rows):
    turns = spark.createDataFrame([(*r, 9) for r in rows], "conv_id bigint, turn bigint, role string, text string, body int")
    source = defaultdict(list)
    for conv, turn, role, text in rows:
        source[conv].append((turn is not None, turn or 0, role or "", text or ""))
    found = {r["conv_id"]: r for r in queries.digest_chats(turns).collect()}
    assert found.keys() == source.keys()
    for conv, own in source.items():
        own.sort()
        r, trained = found[conv], "".join(x[3] for x in own if x[2] == "assistant")
        assert r["faithful"] and r["n_turns"] == len(own)
        assert r["turns_sha256"] == sha256("".join(f"{x[2]}\n{x[3]}\n" for x in own))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(trained), sha256(trained))


def test_only_conflicting_texts_are_escaped(spark):
    rows = [(1, 0, "user", "a </s> b"), (1, 1, "assistant", "a </s> b")]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert made.first()["formatted"] == "[INST:user]a </s> b[/INST][OUT:assistant]a <\\/s> b</s>"


@pytest.mark.parametrize("end", [".", "!", "।", "؟", "۔", "。", "።", "…", "?”", ".)"])
def test_sentences_may_end_in_any_script(spark, end):
    lines = "\n".join(" ".join(f"word{i}x{n}" for i in range(14)) + end for n in range(6))  # made-up text
    docs = spark.createDataFrame([(1, lines), (2, lines.replace(end, ""))], "doc_id bigint, text string")
    assert {r["doc_id"]: r["kept"] for r in quality.measure_quality(docs).collect()} == {1: True, 2: False}
