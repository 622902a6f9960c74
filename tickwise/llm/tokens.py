"""Token ids of whole documents, encoded inside Spark tasks.

Byte-level BPE splits a text into words before it merges anything.  So a text's ids
are the joined ids of its chunks, each being white space and a word or what follows
a word.  Natural text repeats most chunks: every worker encodes a chunk once and
keeps its ids in a table of bounded size.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A word ends before white space or ASCII punctuation, but an apostrophe may go on with it.
CHUNK = re.compile(r"\s*[^\W_]+(?![^\s!-&(-/:-@\[-`{-~])|\s*\S+|\s+")
MAX_KEPT_CHUNKS = 500_000
MAX_KEPT_CHARS = 64
#: Characters encoded before their ids are handed on.
SLICE_CHARS = 2_000_000

_workers: dict[int, ChunkEncoder] = {}


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    New chunks are encoded as one text, which is faster than one by one.  Every
    id stands for a known number of bytes, so the ids of each chunk are found by
    where it starts and ends.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True  # a control string inside a text is ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.id_bytes[i] = len(token)  # one character of a token stands for one byte
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, chunks: list[str]) -> None:
        """Add the ids of new chunks to the table."""
        if not chunks:
            return
        # a line end keeps a chunk apart from the one before it, unless white space does already
        apart = ["" if c[0].isspace() else "\n" for c in chunks]
        size = np.array([len(c) if c.isascii() else len(c.encode()) for c in chunks])
        end = np.cumsum(size + np.array([len(a) for a in apart]))
        ids = self.ids(["".join([part for pair in zip(apart, chunks) for part in pair])])[0]
        border = np.append(0, np.cumsum(self.id_bytes[ids]))
        first, last = np.searchsorted(border, end - size), np.searchsorted(border, end)
        whole = (border[first] == end - size) & (border[last] == end)
        raw = ids.tobytes()
        for chunk, a, b, fits in zip(chunks, (4 * first).tolist(), (4 * last).tolist(), whole.tolist()):
            # white space alone merges with what follows it
            self.known[chunk] = raw[a:b] if fits and not chunk.isspace() else self.ids([chunk])[0].tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        chunks = [CHUNK.findall(t) for t in texts]
        if len(self.known) > MAX_KEPT_CHUNKS:
            self.known.clear()
        new = list(set().union(*chunks).difference(self.known))
        self.learn(new)
        out = [b"".join(map(self.known.__getitem__, parts)) for parts in chunks]
        for c in new:
            if len(c) > MAX_KEPT_CHARS:
                del self.known[c]
        return out


def worker_encoder(model: str) -> ChunkEncoder:
    """The worker process's encoder for a tokenizer definition, kept between tasks."""
    key = hash(model)
    if key not in _workers:
        _workers.clear()
        _workers[key] = ChunkEncoder(model)
    return _workers[key]


def slices(ids: list, texts: list[str | None]) -> Iterator[tuple[list, list[str]]]:
    """Runs of documents of about SLICE_CHARS characters; a null text is empty."""
    start = size = 0
    clean = [t or "" for t in texts]
    for i, text in enumerate(clean):
        size += len(text)
        if size >= SLICE_CHARS:
            yield ids[start : i + 1], clean[start : i + 1]
            start, size = i + 1, 0
    if start < len(clean):
        yield ids[start:], clean[start:]


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int) -> DataFrame:
    """Documents as token ids, cut only where longer than ``max_tokens``.

    ``docs`` needs doc_id and text; other columns are ignored.  Each document
    is its ids and then ``end_id``.  A longer one becomes pieces of exactly
    ``max_tokens`` ids, except that the first may be shorter.  Returns doc_id,
    piece (from 0), start (the document's ids before the piece), length and
    ids (little-endian unsigned 32-bit).  A null or empty text gives one piece
    that holds the end id; repeated rows stay.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    key = source.schema["doc_id"].dataType
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model.value)
        for batch in batches:
            kind = batch.schema.field(0).type
            for keys, texts in slices(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows: tuple[list, ...] = ([], [], [], [], [])
                for doc, ids in zip(keys, encoder.encode(texts)):
                    ids += end
                    n = len(ids) // 4
                    edges = [0, *range((n - 1) % max_tokens + 1, n + 1, max_tokens)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        for column, value in zip(rows, (doc, k, a, b - a, ids[4 * a : 4 * b])):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(rows, (kind, pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return source.mapInArrow(cut, f"doc_id {key.simpleString()}, piece int, start bigint, length bigint, ids binary")
