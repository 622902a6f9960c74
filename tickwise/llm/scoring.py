"""Cross-entropy difference of documents under two n-gram models.

A target model is counted on texts of the wanted kind, a background model on the
whole corpus.  Both share one vocabulary.  A word that the target model predicts
better than the background model lowers its document's score.

A document is never scored by its own words: its counts are taken out of both models
first, so that it does not matter whether it was among the wanted texts.

Words and pairs of words are counted under 64-bit hashes, as many as the corpus has.
Documents are taken in chunks.  A chunk sends each of its n-grams once, in a sorted
array for each range of hashes, and gets back what other chunks add to its counts.
So a task holds the n-grams of one chunk or one range and never those of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import ODD, mixed, worker_words
from tickwise.plans.locations import saved

#: A chunk is closed after the document that brings it to so many words.
CHUNK_WORDS = 1_000_000
#: N-grams that a range of hashes holds at most, until there are 2 ** MOST_RANGE_BITS ranges.
RANGE_GRAMS = 2_000_000
MOST_RANGE_BITS = 14
MOST_SENT_IDS = 1_000_000
#: Weight of the pair model; the rest goes to single words.
PAIR_WEIGHT = 0.6


def packed(numbers: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on, compressed: small numbers then take little room."""
    raw = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(raw).to_bytes(8, "little") + (pa.compress(raw, codec="zstd", asbytes=True) if raw else b"")


def unpacked(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    raw = pa.decompress(packed[8:], decompressed_size=size, codec="zstd", asbytes=True) if size else b""
    return np.frombuffer(raw, dtype=np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def packed_hashes(hashes: np.ndarray) -> bytes:
    """Hashes in ascending order, as the steps between them."""
    return packed(np.diff(hashes, prepend=np.uint64(0)))


def unpacked_hashes(packed: bytes) -> np.ndarray:
    return np.cumsum(unpacked(packed)).view(np.uint64)


class Chunk:
    """N-grams of some documents: words by their number in the chunk, then distinct pairs in order.

    ``counts`` has two rows, all documents and those with ``target``.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, target: np.ndarray):
        self.words = words.astype(np.int64)
        self.n_words = int(self.words.max(initial=-1)) + 1
        inner = np.ones(len(words), dtype=bool)
        inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
        #: Places of words that have another before them in their document.
        self.later = np.flatnonzero(inner)
        pairs = self.words[self.later - 1] * self.n_words + self.words[self.later]
        self.pairs, at = np.unique(pairs, return_inverse=True)
        self.pair_at = at + self.n_words
        wanted = np.repeat(target, lengths)
        size = self.n_words + len(self.pairs)
        every = np.concatenate([self.words, self.pair_at])
        marked = every[np.concatenate([wanted, wanted[self.later]])]
        self.counts = np.stack([np.bincount(every, minlength=size), np.bincount(marked, minlength=size)])

    def hashes(self, words: np.ndarray) -> np.ndarray:
        """Hashes of all n-grams from those of the words."""
        before, after = np.divmod(self.pairs, max(self.n_words, 1))
        return np.concatenate([words, mixed(words[before] * ODD + words[after])])


def chunk_documents(docs: DataFrame) -> DataFrame:
    """One row for each chunk of documents, with their words as numbers into its distinct ``hashes``.

    ``docs`` has doc_id, text and target, in this order.
    """

    def close(number: int, held: list[tuple]) -> pa.RecordBatch:
        texts = [words for _, own, _ in held for words in own]
        hashes, words = np.unique(np.concatenate(texts), return_inverse=True)
        ids = pa.concat_arrays([ids for ids, _, _ in held])
        lengths = pa.array([len(w) for w in texts], pa.int64())
        targets = pa.concat_arrays([target for _, _, target in held])
        lists = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), column) for column in (ids, lengths, targets)]
        coded = [pa.array([column], pa.binary()) for column in (packed(words), packed_hashes(hashes))]
        names = ["chunk", "doc_ids", "lengths", "targets", "words", "hashes"]
        return pa.RecordBatch.from_arrays([pa.array([number]), *lists, *coded], names=names)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            if not len(batch):
                continue
            texts, start = [], 0
            for i, text in enumerate(batch.column(1)):
                texts.append(worker_words.of(text.as_py()))
                size += len(texts[-1])
                if size >= CHUNK_WORDS or i == len(batch) - 1:
                    own = batch.slice(start, i + 1 - start)
                    held.append((own.column(0), texts, own.column(2)))
                    texts, start = [], i + 1
                if size >= CHUNK_WORDS:
                    yield close(number, held)
                    number, held, size = number + 1, [], 0
        if held:
            yield close(number, held)

    key = docs.schema["doc_id"].dataType.simpleString()
    lists = f"doc_ids array<{key}>, lengths array<bigint>, targets array<boolean>"
    return docs.mapInArrow(gather, f"chunk bigint, {lists}, words binary, hashes binary")


def chunk_of(row: dict) -> Chunk:
    """The n-grams of a row of ``chunk_documents``, whose lists are arrays."""
    return Chunk(unpacked(row["words"]), np.array(row["lengths"], dtype=np.int64), np.array(row["targets"], dtype=bool))


def word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each chunk."""
    for batch in batches:
        for hashes in batch.column(0):
            yield pa.RecordBatch.from_arrays([pa.array(unpacked_hashes(hashes.as_py()).view(np.int64))], names=["word"])


def in_ranges(grams: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of n-grams by hash, and where each of the ``2 ** bits`` ranges starts and ends in it."""
    order = np.argsort(grams)
    firsts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return order, np.concatenate([[0], np.searchsorted(grams[order], firsts), [len(grams)]])


def chunk_ngrams(bits: int):
    """Distinct n-grams of each chunk and their counts, one row for each range of hashes."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                chunk = chunk_of(row)
                grams = chunk.hashes(unpacked_hashes(row["hashes"]))
                order, borders = in_ranges(grams, bits)
                for k, (start, end) in enumerate(zip(borders, borders[1:])):
                    own = order[start:end]
                    values = [packed_hashes(grams[own]), *(packed(c[own]) for c in chunk.counts)]
                    yield pa.RecordBatch.from_pylist([dict(zip(("range", "chunk", "grams", "n", "n_target"), (k, row["chunk"], *values)))])

    return send


def add_counts(rows: pa.Table) -> pa.Table:
    """For the n-grams that each chunk has in one range, what all other chunks add to their counts."""
    grams = [unpacked_hashes(raw) for raw in rows["grams"].to_pylist()]
    _, at = np.unique(np.concatenate(grams), return_inverse=True)
    ends, found = np.cumsum([len(g) for g in grams])[:-1], {"chunk": rows["chunk"], "range": rows["range"]}
    for name in ("n", "n_target"):
        own = np.concatenate([unpacked(raw) for raw in rows[name].to_pylist()])
        more = np.bincount(at, weights=own).astype(np.int64)[at] - own if len(at) else own
        found[f"more_{name}"] = pa.array([packed(part) for part in np.split(more, ends)], pa.binary())
    return pa.table(found)


def repeats_inside(document: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """For each n-gram of a chunk's text, how often its document has it."""
    keys = document * (int(grams.max(initial=0)) + 1) + grams
    _, at, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[at]


def score_documents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Mean loss per word under the target model less that under the background model.

    ``docs`` needs doc_id and text, ``wanted`` the doc_id of target texts;
    other columns are ignored.  Lower scores are closer to the target.  Returns
    doc_id, n_words and score; a document without words has a null score, and
    without target texts all scores are 0.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    marks = saved(wanted.select("doc_id").distinct().withColumn("target", F.lit(True)), "wanted-texts")
    # up to so many ids go to every task, so that no text moves for them
    marks = F.broadcast(marks) if marks.count() <= MOST_SENT_IDS else marks
    marked = docs.join(marks, "doc_id", "left").select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    chunks = saved(chunk_documents(marked), "ngram-chunks")
    words = chunks.select("hashes").mapInArrow(word_hashes, "word bigint")
    vocabulary = words.distinct().count()
    sizes = chunks.select(F.inline(F.arrays_zip("lengths", "targets")))
    sums = sizes.agg(F.sum("lengths"), F.sum(F.when(F.col("targets"), F.col("lengths")))).first()
    totals = [n or 0 for n in sums]
    bits = min(MOST_RANGE_BITS, (2 * totals[0] // RANGE_GRAMS).bit_length())
    sent = chunks.drop("doc_ids").mapInArrow(chunk_ngrams(bits), "range bigint, chunk bigint, grams binary, n binary, n_target binary")
    more = sent.groupBy("range").applyInArrow(add_counts, "chunk bigint, range bigint, more_n binary, more_n_target binary")

    def score(rows: pa.Table, more: pa.Table) -> pa.Table:
        row = rows.drop_columns("doc_ids").to_pylist()[0]
        chunk, lengths = chunk_of(row), np.array(row["lengths"], dtype=np.int64)
        order, _ = in_ranges(chunk.hashes(unpacked_hashes(row["hashes"])), 0)
        more = more.sort_by("range")
        document = np.repeat(np.arange(len(lengths)), lengths)
        own_words, own_pairs = repeats_inside(document, chunk.words), repeats_inside(document[chunk.later], chunk.pair_at)
        counted = np.array([np.ones(len(lengths)), row["targets"]], dtype=np.int64)  # 1 where a model has counted the document
        left = np.array(totals)[:, None] - counted * lengths
        matched = np.stack([left[1] / np.maximum(left[0], 1), np.ones(len(lengths))])  # both models weigh as much as the target
        losses = []
        for counts, name, inside, weight in zip(chunk.counts, ("more_n", "more_n_target"), counted[:, document], matched[:, document]):
            counts[order] += np.concatenate([unpacked(raw) for raw in more[name].to_pylist()])
            singles = weight * (counts[chunk.words] - inside * own_words)
            chance = (singles + 1) / (left[1][document] + vocabulary)
            history, pairs = singles[chunk.later - 1], weight[chunk.later] * (counts[chunk.pair_at] - inside[chunk.later] * own_pairs)
            # pairs count for as much as their first word is known: PAIR_WEIGHT at most
            chance[chunk.later] += PAIR_WEIGHT * (pairs - history * chance[chunk.later]) / (history + 1)
            losses.append(-np.log(chance))
        background, target = losses
        sums = np.bincount(document, weights=target - background, minlength=len(lengths))
        scores = pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)
        return pa.table({"doc_id": pc.list_flatten(rows["doc_ids"]), "n_words": lengths, "score": scores})

    key = docs.schema["doc_id"].dataType.simpleString()
    both = chunks.groupBy("chunk").cogroup(more.groupBy("chunk"))
    return both.applyInArrow(score, f"doc_id {key}, n_words bigint, score double")
