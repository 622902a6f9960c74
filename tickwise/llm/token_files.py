"""Token ids in compact binary blocks, written and read by Spark.

Ids are packed into 64-bit words: the top four bits select how many ids the
word holds and how wide they are, from 60 ids of one bit to one id of 60 bits.
Selector 15 is the escape: its word holds the place of an id of more than 60
bits in the block's table of exceptions.  Ids are coded in groups of
``GROUP`` that start on a word of their own, and the offset of every group is
kept, so all groups of a block are coded and decoded side by side with numpy.

A stored table has a row for each block: the file part and the ids before it in
that part, the words, group offsets and exceptions, and the ids and lengths of
its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.tokens import slices, worker_encoder

#: Ids in a word and bits of each, by selector.
SELECTORS = (
    (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7),
    (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60),
)
ESCAPE = 15
GROUP = 240
BLOCK = (
    "part int, start bigint, doc_ids array<bigint>, lengths array<bigint>, words binary, groups binary, exceptions binary"
)


def pack_words(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each group, and exceptions of unsigned 64-bit ids."""
    n = len(ids)
    if not n:
        return np.zeros(0, "<u8"), np.zeros(0, "<u4"), np.zeros(0, "<u8")
    large = ids >= 1 << 60
    bits = np.zeros(n + 64, dtype=np.uint8)
    # a float may round up to the next power of two, which only costs a bit
    bits[:n] = np.where(large, 61, np.maximum(np.frexp(ids.astype(np.float64))[1], 1))
    bits[:n][(bits[:n] == 61) & ~large] = 60
    left = np.minimum(GROUP - np.arange(n) % GROUP, n - np.arange(n))  # ids up to the group's end
    choice = np.full(n, ESCAPE, dtype=np.uint8)
    widest, reach = bits.copy(), 1
    for selector in range(len(SELECTORS) - 1, -1, -1):
        count, width = SELECTORS[selector]
        while reach < count:
            step = min(reach, count - reach)
            widest[: len(widest) - step] = np.maximum(widest[: len(widest) - step], widest[step:])
            reach += step
        choice[(widest[:n] <= width) & (left >= count)] = selector
    taken = np.array([c for c, _ in SELECTORS] + [0, 1])[choice]
    at = np.arange(0, n, GROUP)
    ends = np.minimum(at + GROUP, n)
    starts = []
    while len(at):
        starts.append(at)
        at = at + taken[at]
        going = at < ends
        at, ends = at[going], ends[going]
    start = np.sort(np.concatenate(starts))
    selected = choice[start]
    words = selected.astype(np.uint64) << np.uint64(60)
    for selector, (count, width) in enumerate(SELECTORS):
        rows = np.flatnonzero(selected == selector)
        for k in range(count if len(rows) else 0):
            words[rows] |= ids[start[rows] + k] << np.uint64(k * width)
    rows = np.flatnonzero(selected == ESCAPE)
    words[rows] |= np.arange(len(rows), dtype=np.uint64)
    groups = np.searchsorted(start, np.arange(0, n, GROUP))
    return words.astype("<u8"), groups.astype("<u4"), ids[start[rows]].astype("<u8")


def unpack_words(words: np.ndarray, groups: np.ndarray, exceptions: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of a block, as unsigned 64-bit numbers."""
    out = np.zeros(n, dtype=np.uint64)
    selected = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in SELECTORS] + [0, 1])[selected]
    before = np.cumsum(counts) - counts
    # each group starts at a known id, so places are counted from the group's first word
    group = np.searchsorted(groups, np.arange(len(words)), side="right") - 1
    start = group * GROUP + before - before[groups[group]] if len(words) else before
    for selector, (count, width) in enumerate(SELECTORS):
        rows = np.flatnonzero(selected == selector)
        for k in range(count if len(rows) else 0):
            out[start[rows] + k] = (words[rows] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    rows = np.flatnonzero(selected == ESCAPE)
    out[start[rows]] = exceptions[(words[rows] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode whole documents and write them in ascending doc_id order.

    ``docs`` needs doc_id and text; other columns are ignored.  Each document
    is its ids and then ``end_id``, so a null or empty text has one id.  Rows
    with the same doc_id are all written, in the order of their texts.
    Documents are never cut; a block holds as many as fit into some megabytes,
    one at least.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").alias("text"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = worker_encoder(model.value), 0
        for batch in batches:
            parts = batch.column(2)
            for keys, texts in slices(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                coded = [ids + end for ids in encoder.encode(texts)]
                ids = np.frombuffer(b"".join(coded), dtype="<u4").astype(np.uint64)
                packed = [a.tobytes() for a in pack_words(ids)]
                row = [parts[0].as_py(), start, keys, [len(c) // 4 for c in coded], *packed]
                kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
                start += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], type=k) for v, k in zip(row, kinds)],
                    names=["part", "start", "doc_ids", "lengths", "words", "groups", "exceptions"],
                )

    # only doc_id sets the ranges, so no text is sampled for them
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered = ordered.withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(encode, BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of stored token files.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids
    (little-endian unsigned 32-bit).
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    tokens = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.sum(tokens).alias("n"))  # one row for each task that wrote
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], dtype=np.int64)
                arrays = [np.frombuffer(row[c], dtype=t) for c, t in (("words", "<u8"), ("groups", "<u4"), ("exceptions", "<u8"))]
                ids = unpack_words(*arrays, int(lengths.sum())).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                texts = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), row["lengths"])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["part_start"] + row["start"] + ends - lengths, pa.int64()),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array(texts, pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    placed = blocks.join(F.broadcast(parts), "part")
    return placed.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
