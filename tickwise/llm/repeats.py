"""Removal of long passages that occur more than once, by a suffix array.

A suffix array of all bytes would be many times the corpus.  It is enough to
sort the suffixes that start at anchors: places whose next bytes hash to the
least value in some window.  The choice depends on the window's bytes alone, so
every string of the wanted length has an anchor, and equal strings have it at
the same place.

Spark sorts the suffixes of each anchor by the bytes from it onwards, which puts
suffixes with long common prefixes side by side.  One scan with a stack walks the
tree of common-prefix intervals.  Where two intervals meet, their suffixes share
a prefix of known length, and the bytes to the left, kept sorted, tell how far
each match extends the other way.  An anchor whose left and right extension
together reach the wanted length lies in a repeat.

Anchors with equal surroundings count as one suffix with a number of
occurrences, so a passage copied many times is compared once.

To keep the first occurrence of a passage, each suffix is compared with earlier ones
only.  The latest suffix leaves the sorted order first, so the neighbours that are
left always lie earlier in the corpus.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import ODD, mixed
from tickwise.plans.locations import saved


def sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` over each window of ``width`` values: what a block's end and the next block's start give."""
    n = len(x) - width + 1
    filler = np.full(-len(x) % width, x[-1], dtype=x.dtype)
    blocks = np.concatenate([x, filler]).reshape(-1, width)
    onward = best.accumulate(blocks, axis=1).ravel()
    backward = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(backward[:n], onward[width - 1 : width - 1 + n])


def string_hashes(text: bytes, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on."""
    if len(text) < size:
        return np.zeros(0, dtype=np.uint64)
    h, have, factor = np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + ODD, 1, ODD
    while have < size:
        step = min(have, size - have)
        h = h[:-step] * factor + h[step:]
        have, factor = have + step, factor * ODD
    return mixed(h)


def anchors(text: bytes, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of anchors and hashes of the ``size`` bytes there; every ``length`` bytes hold one."""
    if len(text) < length:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    h = string_hashes(text, size)
    width = length - size + 1
    least = sliding(np.minimum, h, width)
    # a value is the least of some window if the greatest least value of the windows around it is its own
    edge = np.zeros(width - 1, dtype=np.uint64)
    at = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), width) == h)
    return at, h[at]


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low + 1 < high:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class IntervalScan:
    """Walks the common-prefix intervals of one anchor's suffixes, given in order."""

    def __init__(self, length: int):
        self.length = length
        self.stack: list[tuple[int, list[tuple[bytes, int]]]] = []
        self.last = b""
        self.names: list[int] = []
        self.reach: list[tuple[int, int]] = []  # furthest left and right of each suffix's repeats

    def add(self, name: int, left: bytes, right: bytes, copies: int) -> None:
        """``left`` holds the bytes before the anchor, nearest first."""
        if self.stack:
            self.close(common(self.last, right))
        full = len(left) + len(right) >= self.length and copies > 1
        self.stack.append((len(right), [(left, len(self.names))]))
        self.names.append(name)
        self.reach.append((len(left), len(right)) if full else (0, 0))
        self.last = right

    def close(self, depth: int) -> None:
        """Merge the intervals that share more than the next suffix does."""
        while len(self.stack) > 1 and self.stack[-2][0] >= depth:
            _, top = self.stack.pop()
            shared, below = self.stack.pop()
            self.stack.append((shared, self.merge(below, top, shared)))
        if self.stack[-1][0] > depth:
            self.stack[-1] = (depth, self.stack[-1][1])

    def merge(self, a: list, b: list, shared: int) -> list:
        """Join two sets of suffixes that share ``shared`` bytes; new neighbours by left bytes are matched."""
        if len(a) < len(b):
            a, b = b, a
        for item in b:
            at = bisect_left(a, item)
            for other in a[max(0, at - 1) : at + 1]:
                left = common(item[0], other[0])
                if left + shared >= self.length:
                    for i in (item[1], other[1]):
                        self.reach[i] = (max(self.reach[i][0], left), max(self.reach[i][1], shared))
            a.insert(at, item)
        return a

    def finish(self) -> list[tuple[int, int, int]]:
        """Name, left and right reach of the suffixes that lie in a repeat."""
        if self.stack:
            self.close(0)
        return [(n, *r) for n, r in zip(self.names, self.reach) if r[1]]


def merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Spans in order, those that touch joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def neighbours(values: list[bytes]) -> tuple[list[int], list[int]]:
    """For each value the one before and after it in sorted order, -1 at the ends."""
    before, after = [-1] * len(values), [-1] * len(values)
    order = sorted(range(len(values)), key=values.__getitem__)
    for a, b in zip(order, order[1:]):
        before[b], after[a] = a, b
    return before, after


def earlier_repeats(rows: list[tuple], length: int) -> list[tuple[int, int, int, int]]:
    """How far the suffixes of one anchor repeat earlier ones, where that makes ``length`` bytes or more.

    ``rows`` has document, place, left bytes (nearest first), right bytes and
    number of copies, in the order of the corpus.  Places of one document closer
    than ``length`` belong to one occurrence.  Returns row, distance, left and
    right reach; it holds for copies of the row in other documents and for those
    that lie at least that distance behind it.
    """
    lefts, rights = [r[2] for r in rows], [r[3] for r in rows]
    by_left, by_right = neighbours(lefts), neighbours(rights)
    found = []
    for x in range(len(rows) - 1, -1, -1):
        document, at, _, _, copies = rows[x]
        if copies > 1 and len(lefts[x]) + len(rights[x]) >= length:
            found.append((x, length, len(lefts[x]), len(rights[x])))
        most = max((common(lefts[x], lefts[y[x]]) for y in by_left if y[x] >= 0), default=0)
        to_left = to_right = 0
        for step in by_right:  # the farther in sorted order, the less is shared to the right
            y = step[x]
            while y >= 0:
                right = common(rights[x], rights[y])
                if right + most < length or (right <= to_right and to_left == most):
                    break
                left = common(lefts[x], lefts[y])
                if left + right >= length:
                    missing = length - (at - rows[y][1]) if document == rows[y][0] else 0
                    if missing <= 0:
                        to_left, to_right = max(to_left, left), max(to_right, right)
                    elif copies > 1:
                        found.append((x, missing, left, right))
                y = step[y]
        if to_right:
            found.append((x, 0, to_left, to_right))
        for before, after in (by_left, by_right):
            if before[x] >= 0:
                after[before[x]] = after[x]
            if after[x] >= 0:
                before[after[x]] = before[x]
    return found


def repeated_spans(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Where each document has bytes of a ``length``-byte string that starts anywhere else too.

    ``docs`` needs doc_id and mark (both together name a row) and text.  With
    ``keep_first`` only strings count that also start earlier, by doc_id, mark
    and place.  Returns doc_id, mark and spans (start and end in bytes), unmerged,
    for documents with such bytes.
    """
    size = max(8, length // 128 * 32)
    before = length - size

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, where, keys, around = [], [], [], []
            for i, text in enumerate(batch.column(2)):
                raw = (text.as_py() or "").encode()
                at, h = anchors(raw, length, size)
                rows.append(np.full(len(at), i))
                where.append(at)
                keys.append(h)
                around += [xxhash.xxh3_64_intdigest(raw[max(0, p - before) : p + length], min(p, before)) for p in at.tolist()]
            if not around:
                continue
            rows = pa.array(np.concatenate(rows))
            signed = (np.concatenate(keys).view(np.int64), np.array(around, dtype=np.uint64).view(np.int64))
            columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(np.concatenate(where)), *map(pa.array, signed)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "mark", "at", "anchor", "around"])

    key = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "mark", "text")
    places = saved(docs.mapInArrow(find, f"doc_id {key}, mark bigint, at bigint, anchor bigint, around bigint"), "anchors")
    often = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    places = saved(places.join(often, "anchor"), "repeated-anchors")
    distinct = places.groupBy("anchor", "around").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "mark", "at")).alias("p")
    )
    wanted = distinct.groupBy("p.doc_id", "p.mark").agg(F.collect_list(F.struct("anchor", "around", "copies", "p.at")).alias("cuts"))
    wanted = saved(wanted, "wanted-suffixes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, cuts) in enumerate(zip(batch.column(2), batch.column(3))):
                raw = (text.as_py() or "").encode()
                cuts = cuts.as_py()
                row = pa.array(np.full(len(cuts), i))
                columns = [pa.array([c[k] for c in cuts], pa.int64()) for k in ("at", "anchor", "around", "copies")]
                left = pa.array([raw[max(0, c["at"] - before) : c["at"]][::-1] for c in cuts], pa.binary())
                right = pa.array([raw[c["at"] : c["at"] + length] for c in cuts], pa.binary())
                columns = [batch.column(0).take(row), batch.column(1).take(row), *columns, left, right]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "mark", "at", "anchor", "around", "copies", "left", "right"]
    sources = only(docs, wanted.select("doc_id", "mark")).alias("d").join(wanted.alias("w"), same_row("d", "w"))
    sources = sources.select("d.*", "w.cuts")
    suffixes = sources.mapInArrow(
        cut, f"doc_id {key}, mark bigint, at bigint, anchor bigint, around bigint, copies bigint, left binary, right binary"
    )
    order = ["doc_id", "mark", "at"] if keep_first else ["right"]
    suffixes = suffixes.repartition("anchor").sortWithinPartitions("anchor", *order)

    def reach(rows: list[tuple]) -> list[tuple]:
        """Suffixes of one anchor that lie in a repeat: their name, the distance from which it holds, and its reach."""
        if keep_first:
            found = earlier_repeats([((r[0], r[1]), r[2], r[6], r[7], r[5]) for r in rows], length)
            return [(rows[x][4], *rest) for x, *rest in found]
        state = IntervalScan(length)
        for r in rows:
            state.add(r[4], r[6], r[7], r[5])
        return [(name, 0, *rest) for name, *rest in state.finish()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, done = None, [], []

        def found() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * 5
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["anchor", "around", "distance", "to_left", "to_right"]
            )

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[3] != current:
                    done += [(current, *r) for r in reach(rows)]
                    current, rows = row[3], []
                rows.append(row)
            yield found()
            done = []
        done += [(current, *r) for r in reach(rows)]
        yield found()

    reached = suffixes.mapInArrow(scan, "anchor bigint, around bigint, distance bigint, to_left bigint, to_right bigint")
    reached = reached.groupBy("anchor", "around", "distance").agg(F.max("to_left").alias("to_left"), F.max("to_right").alias("to_right"))
    if keep_first:
        reached = reached.join(distinct.select("anchor", "around", "p"), ["anchor", "around"])
    spans = places.join(reached, ["anchor", "around"])
    if keep_first:
        other = ~F.col("doc_id").eqNullSafe(F.col("p.doc_id")) | (F.col("mark") != F.col("p.mark"))
        spans = spans.where(other | (F.col("at") - F.col("p.at") >= F.col("distance")))
    span = F.struct((F.col("at") - F.col("to_left")).alias("start"), (F.col("at") + F.col("to_right")).alias("end"))
    return spans.groupBy("doc_id", "mark").agg(F.collect_list(span).alias("spans"))


def same_row(a: str, b: str) -> list[Column]:
    return [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in ("doc_id", "mark")]


def only(docs: DataFrame, names: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` that ``names``, a stored table, has.

    While the names are few Spark sends them to all tasks, so that the texts of
    other documents never move.
    """
    return docs.alias("d").join(names.alias("n"), same_row("d", "n"), how)


def remove_repeats(docs: DataFrame, length: int, keep_first: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Documents without the bytes of strings of ``length`` bytes that occur more than once.

    ``docs`` needs doc_id and text; a null text is empty.  Texts are taken as
    UTF-8; matches never cross documents but may overlap within one.  All
    occurrences go, the first included, unless ``keep_first`` keeps the earliest
    by doc_id and place.  Returns doc_id, n_bytes, n_removed,
    n_spans (unbroken removed runs), kept_sha256 (of the bytes left),
    kept_text (the same as text, without parts of a character) and the columns
    of ``docs`` named in ``keep``.  Rows that are
    equal are copies of each other, so both lose what they share; with
    ``keep_first`` they count as one.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *keep)
    docs = docs.withColumn("mark", F.xxhash64("text"))
    spans = saved(repeated_spans(docs, length, keep_first), "repeated-spans")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
        for batch in batches:
            columns: list[list] = [[] for _ in names[1:]]
            for text, spans in zip(batch.column(1), batch.column(2)):
                raw = text.as_py().encode()
                gone = merged([(s["start"], s["end"]) for s in spans.as_py()])
                edges = [0, *(e for span in gone for e in span), len(raw)]
                left = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                row = (len(raw), len(raw) - len(left), len(gone), hashlib.sha256(left).hexdigest(), left.decode(errors="ignore"))
                for column, value in zip(columns, row):
                    column.append(value)
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            made = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made, *batch.columns[3:]], names=[*names, *keep])

    names = spans.select("doc_id", "mark")
    touched = only(docs, names).alias("d").join(spans.alias("s"), same_row("d", "s")).select(
        "d.doc_id", "d.text", "s.spans", *(f"d.{c}" for c in keep)
    )
    none = F.lit(0).cast("bigint")
    whole = only(docs, names, "left_anti").select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"), F.col("text").alias("kept_text"),
        *keep,
    )
    return whole.unionByName(touched.mapInArrow(strip, whole.schema))
