"""Removal of benchmark passages from training documents, by an FM-index per shard.

Each task joins its documents to shards of bounded size and builds an FM-index of
their words.  Windows of benchmark words are looked up in it, and what they cover is
merged to runs of words, document by document.  Words that no benchmark item uses
can't be part of a match, so the index holds one symbol for each unbroken run of them.

The looked-up windows are sent to every executor.  A benchmark beyond ``PART_CHARS``
is split, and documents pass once for each part.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.fm_index import FMIndex

#: Words of a shard; a longer document is a shard of its own.
SHARD_WORDS = 1_000_000
PART_CHARS = 16_000_000
MAX_KEPT_WORDS = 700_000
#: Letters and digits as they are, A-Z in lower case, other ASCII as a blank.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
OTHER = 1


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


class Symbols(dict):
    """Numbers of benchmark words, from 2 on; all others are OTHER."""

    def __missing__(self, word: bytes) -> int:
        if len(self) < MAX_KEPT_WORDS:
            self[word] = OTHER
        return OTHER


class Phrases:
    """Windows of benchmark items as numbers, with the items that hold each."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.symbols: dict[bytes, int] = {}
        holders: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = [self.symbols.setdefault(w, len(self.symbols) + 2) for w in plain_words(text)]
            size = min(window, len(ids))
            for k in range(len(ids) - size + 1 if size else 0):
                holders[size][tuple(ids[k : k + size])].add(item)
        #: For each length: the windows, and the items of each window.
        self.by_size = [(np.array(list(found)), list(found.values())) for found in holders.values()]


def joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without(text: str, runs: list[tuple[int, int]]) -> str:
    """``text`` without the characters from the first to the last word of each run."""
    places = [m.span() for m in WORD.finditer(text)]
    edges = [0, *(e for a, b in runs for e in (places[a][0], places[b - 1][1])), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def search_shard(texts: list[list[bytes]], symbols: Symbols, phrases: Phrases) -> tuple[dict, dict]:
    """Covered runs of words and items found, by number of the document in the shard."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    ids = np.full(starts[-1], OTHER, dtype=np.int64)
    for start, words in zip(starts, texts):
        ids[start : start + len(words)] = np.fromiter(map(symbols.__getitem__, words), np.int64, len(words))
    kept = np.flatnonzero((ids != OTHER) | np.append(True, ids[:-1] != OTHER))
    runs, items = defaultdict(list), defaultdict(set)
    if len(kept) < 2:
        return runs, items
    index = FMIndex(ids[kept])
    for windows, holders in phrases.by_size:
        which, place = index.find(windows)
        place = kept[place]
        doc = np.searchsorted(starts, place, side="right") - 1
        for d, first in np.unique(np.stack([doc, place - starts[doc]]), axis=1).T.tolist():
            if runs[d] and first <= runs[d][-1][1] and first >= runs[d][-1][0]:
                runs[d][-1] = (runs[d][-1][0], max(runs[d][-1][1], first + windows.shape[1]))
            else:
                runs[d].append((first, first + windows.shape[1]))
        for d, w in np.unique(np.stack([doc, which]), axis=1).T.tolist():
            items[d] |= holders[w]
    return runs, items


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Documents without the passages they share with benchmark items.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  Words are runs of letters, digits and characters beyond ASCII;
    case doesn't count for A-Z.  A document word is hit if it lies in ``window``
    consecutive words of an item; an item with fewer words counts as a whole, one
    without words never.  Returns doc_id, text (from the first to the last word of
    each hit run removed; null stays null), n_words, runs (first word and the one
    after the last, from 0) and items (ids of items found, as sorted strings).  An
    item without item_id is removed like others but not listed.  Repeated rows stay.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null").distinct()
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS
    key = docs.schema["doc_id"].dataType.simpleString()
    none = "array<struct<first:bigint,end:bigint>>"
    found = docs.select(
        "doc_id", F.col("text").cast("string").alias("text"), F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast(none).alias("runs"), F.array().cast("array<string>").alias("items"),
    )
    schema = f"doc_id {key}, text string, n_words bigint, runs {none}, items array<string>"
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in own], window))
        found = found.mapInArrow(searcher(phrases, last=part == parts - 1), schema)
    return found


def searcher(phrases, last: bool):
    """A pass over documents that adds what one part of the benchmark covers; the last one removes it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = Symbols(phrases.value.symbols)

        def done(rows: list[pa.RecordBatch], texts: list[list[bytes]]) -> Iterator[pa.RecordBatch]:
            more_runs, more_items = search_shard(texts, symbols, phrases.value)
            batch = pa.Table.from_batches(rows).combine_chunks()
            columns = {name: batch.column(name).to_pylist() for name in ("text", "runs", "items")}
            for d in more_runs:
                earlier = [(r["first"], r["end"]) for r in columns["runs"][d]]
                runs = joined(earlier + more_runs[d])
                columns["runs"][d] = [{"first": a, "end": b} for a, b in runs]
                columns["items"][d] = sorted(set(columns["items"][d]) | (more_items[d] - {None}))
            if last:
                for d, runs in enumerate(columns["runs"]):
                    if runs:
                        columns["text"][d] = without(columns["text"][d], [(r["first"], r["end"]) for r in runs])
            columns["n_words"] = [len(t) for t in texts]
            for name, values in columns.items():
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
            yield from batch.to_batches()

        rows, texts, size = [], [], 0
        for batch in batches:
            start = 0
            for i, text in enumerate(batch.column("text")):
                texts.append(plain_words(text.as_py()))
                size += len(texts[-1])
                if size >= SHARD_WORDS:
                    yield from done([*rows, batch.slice(start, i + 1 - start)], texts)
                    rows, texts, size, start = [], [], 0, i + 1
            if start < batch.num_rows:
                rows.append(batch.slice(start))
        if texts:
            yield from done(rows, texts)

    return search
