"""SentencePiece encoding and decoding of whole texts.

A text becomes marked words: blanks turn into marks, and no piece runs from a
character into a mark, so words are encoded by themselves.  New words are sorted,
which lines them up like the paths of a trie, and are walked depth-first.  The
forward state of a prefix says where its last piece starts; words with a common
prefix share it, and only the characters after it are worked out.

The vocabulary's scores rank merges of neighbouring pieces.  Adding them up would
not give the model's own segmentation.  A prefix's last piece is instead the one
that stays apart from the piece before it when both are merged together, and
there is exactly one.  The result equals merging the whole word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tokens import slices

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
MAX_KEPT_WORDS = 600_000
MAX_KEPT_PAIRS = 2_000_000

_workers: dict[int, PieceCoder] = {}


class PieceCoder:
    """Encodes and decodes with a merge vocabulary that has pieces for all bytes."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        self.ids: dict[str, bytes] = {}
        self.scores: dict[str, float] = {}
        self.bytes: list[bytes] = []
        self.byte_ids = {}
        for i in ids:
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = np.array([i], "<u4").tobytes()
                self.bytes.append(bytes([int(piece[1:-1], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i):
                self.bytes.append(b"")
            else:
                self.ids[piece], self.scores[piece] = np.array([i], "<u4").tobytes(), vocabulary.get_score(i)
                self.bytes.append(piece.encode())
        if len(self.byte_ids) != 256 or any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("the model needs pieces for all bytes and none with a mark after other characters")
        self.longest = max(map(len, self.ids))
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short string: again and again the neighbours with the best score are merged."""
        parts = list(text)
        while True:
            best = max(
                ((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores),
                default=None,
            )
            if best is None:
                return parts
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def stays_apart(self, left: str, right: str) -> bool:
        pair = (left, right)
        if pair not in self.apart:
            self.apart[pair] = self.merge(left + right) == ([left, right] if left else [right])
        return self.apart[pair]

    def learn(self, words: list[str]) -> None:
        """Add the ids of new words, given in order, to the table."""
        if len(self.apart) > MAX_KEPT_PAIRS:
            self.apart.clear()
        before, last = "", [""]  # for each prefix of the word before, its last piece
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - self.longest), end):
                    piece = word[start:end]
                    if (piece in self.ids or end - start == 1) and self.stays_apart(last[start], piece):
                        last.append(piece)
                        break
            found, end = [], len(word)
            while end:
                piece = last[end]
                found.append(self.ids.get(piece) or b"".join(self.byte_ids[b] for b in piece.encode()))
                end -= len(piece)
            self.known[word] = b"".join(reversed(found))
            before = word

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        words = [WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if len(self.known) > MAX_KEPT_WORDS:
            self.known.clear()
        self.learn(sorted(set().union(*words).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def decode(self, ids: bytes) -> str:
        raw = b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return raw.decode(errors="replace").replace(MARK, " ")[1:]


def worker_coder(model: bytes) -> PieceCoder:
    """The worker process's coder for a model, kept between tasks."""
    key = hash(model)
    if key not in _workers:
        _workers.clear()
        _workers[key] = PieceCoder(model)
    return _workers[key]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Ids of whole documents, and the text that decoding them gives.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns
    doc_id, n_pieces, ids (little-endian unsigned 32-bit) and decoded.  A null
    or empty text has no ids.  Decoding gives back every text, except that the
    mark itself (U+2581) becomes a blank.  Repeated rows stay.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    key = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_coder(model.value)
        for batch in batches:
            kind = batch.schema.field(0).type
            for keys, texts in slices(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = coder.encode(texts)
                columns = [pa.array(keys, kind), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
                decoded = pa.array([coder.decode(i) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*columns, decoded], names=["doc_id", "n_pieces", "ids", "decoded"])

    return docs.mapInArrow(encode, f"doc_id {key}, n_pieces bigint, ids binary, decoded string")
