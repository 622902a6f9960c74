"""Near-duplicate documents from MinHash signatures, verified step by step.

Documents are sets of word shingles.  Those with the same set form a class, and
one of each class goes on.  Signatures are cut into bands; documents that agree
in a band are candidates.  A candidate pair is compared one batch of its
signature after another and given up as soon as the posterior probability that
it reaches the wanted similarity falls below ``MISS``.  Survivors are compared
on their full sets.

A band can hold very many near copies.  So documents are first compared only
with one leader of each of their bands, and the links found are joined to
components.  Bands that still hold several components are compared in full, in
blocks of bounded size: a task gets each document of two blocks once and returns
only links that join components, so no table of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.components import connected_components
from tickwise.llm.words import runs, worker_words
from tickwise.plans.locations import saved

#: 36 bands of 6 values miss a pair of similarity 0.8 with probability 0.00002.
BANDS, ROWS = 36, 6
MISS = 1e-6
BATCH = 24
#: Documents of a band that a task compares with each other, or with as many others.
BLOCK = 2000
_rng = np.random.default_rng(20240229)
FACTORS = _rng.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def signature(shingles: np.ndarray) -> bytes:
    """Low 16 bits of the least hash under each hash function."""
    least = np.full(BANDS * ROWS, 2**64 - 1, dtype=np.uint64)
    for i in range(0, len(shingles), 512):
        hashed = FACTORS[:, None] * shingles[None, i : i + 512]
        hashed += OFFSETS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return (least >> np.uint64(40)).astype("<u2").tobytes()


def fewest_matches(similarity: float) -> list[tuple[int, int]]:
    """For each number of compared values, the matches below which a pair is given up.

    With a uniform prior, the chance that the similarity is ``similarity`` or
    more after m matches in n is that of at most m successes in n + 1 trials.
    """
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        total, m = 0.0, 0
        while m <= n:
            total += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
            if total >= MISS:
                break
            m += 1
        out.append((n, m))
    return out


def shingle_table(docs: DataFrame, size: int, full: bool) -> DataFrame:
    """doc_id, number of shingles, a digest of the set, and the set itself or its signature."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                s = np.unique(runs(worker_words.of(text.as_py()), size))
                digest = [int(np.bitwise_xor.reduce(s * f)) if len(s) else 0 for f in FACTORS[:2]]
                value = s.astype("<u8").tobytes() if full else signature(s)
                rows.append((len(s), np.array(digest, dtype="<u8").tobytes(), value))
            n, digests, values = zip(*rows) if rows else ((), (), ())
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(values, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "digest", "value"])

    source = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(hashed, "id bigint, n_shingles bigint, digest binary, value binary")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of each document under links of ``percent`` Jaccard similarity or more.

    ``docs`` needs doc_id and text; other columns are ignored.  A document
    with fewer than ``shingle_words`` words has its whole word sequence as its
    only shingle; one without words has none and is linked with nothing.
    Returns doc_id, n_shingles, component_id (the smallest doc_id that can be
    reached) and kept (the document is that smallest one).  Rows that share a
    doc_id each give a row; a row without doc_id has no component and is kept.
    """
    table = saved(shingle_table(docs, shingle_words, full=False), "signatures")
    some = table.where("n_shingles > 0 and id is not null")
    classes = some.groupBy("digest", "n_shingles").agg(F.min_by("value", "id").alias("value"), F.min("id").alias("id"))
    classes = saved(classes, "shingle-classes")
    width = 2 * ROWS
    keys = [F.xxhash64(F.lit(b), F.expr(f"substring(value, {b * width + 1}, {width})")) for b in range(BANDS)]
    members = classes.select("id", F.posexplode(F.array(*keys)).alias("place", "band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = saved(members.join(shared, "band"), "bands")

    wanted = saved(members.select("id").distinct(), "wanted-sets")
    sources = docs.join(wanted.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = saved(shingle_table(sources, shingle_words, full=True).select("id", F.col("value").alias("shingles")), "sets")
    marks = classes.select("id", "value")
    steps = fewest_matches(percent / 100)

    def alike(p: bytes, q: bytes) -> bool:
        x, y = np.frombuffer(p, dtype="<u8"), np.frombuffer(q, dtype="<u8")
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= percent * (len(x) + len(y) - both)

    def survivors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Rows of two tables of signatures that no batch gives up."""
        alive, matches, done = np.arange(len(y)), np.zeros(len(y), dtype=np.int64), 0
        for n, fewest in steps:
            matches[alive] += (x[alive, done:n] == y[alive, done:n]).sum(axis=1)
            alive, done = alive[matches[alive] >= fewest], n
        return alive

    @F.pandas_udf("boolean")
    def plausible(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(v), dtype="<u2").reshape(len(v), -1) for v in (a, b))
        out = np.zeros(len(a), dtype=bool)
        out[survivors(x, y)] = True
        return pd.Series(out)

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([alike(p, q) for p, q in zip(a, b)], dtype=bool)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between components among the documents of one or two blocks of a band."""
        x = np.frombuffer(b"".join(rows["value"]), dtype="<u2").reshape(len(rows), -1)
        place, blocks = int(rows["place"].iloc[0]), rows["block"].to_numpy()
        two = blocks.min() != blocks.max()
        ids, component, sets = rows["id"].to_numpy(), rows["component"].to_numpy().copy(), rows["shingles"].tolist()
        bands = x.reshape(len(x), BANDS, ROWS)[:, :place]
        links = []
        for i in range(len(rows) - 1):
            other = i + 1 + np.flatnonzero(component[i + 1 :] != component[i])
            other = other[blocks[other] != blocks[i]] if two else other
            other = other[survivors(np.broadcast_to(x[i], (len(other), x.shape[1])), x[other])]
            # a pair that shares an earlier band is compared there
            for j in other[~(bands[other] == bands[i]).all(axis=2).any(axis=1)]:
                if component[i] != component[j] and alike(sets[i], sets[j]):
                    links.append((ids[i], ids[j]))
                    component[component == component[j]] = component[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    def with_both(pairs: DataFrame, of: DataFrame, value: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(of.select(F.col("id").alias(side), F.col(value).alias(f"{side}_{value}")), side)
        return pairs

    first = members.join(members.groupBy("band").agg(F.min("id").alias("leader")), "band").where("id <> leader")
    first = with_both(first.select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct(), marks, "value")
    first = first.where(plausible("a_value", "b_value")).groupBy("a").agg(F.min("b").alias("b"))
    links = with_both(first, sets, "shingles").where(similar("a_shingles", "b_shingles")).select("a", "b")
    links = saved(links, "first-links")
    found = connected_components(links)

    placed = members.join(found, "id", "left").select("band", "place", "id", F.coalesce("component", "id").alias("component"))
    placed = saved(placed, "placed-bands")
    sizes = placed.groupBy("band").agg(F.count("*").alias("n"), (F.min("component") != F.max("component")).alias("open"))
    open_ = placed.join(sizes.where("open").select("band", F.ceil(F.col("n") / BLOCK).alias("blocks")), "band")
    open_ = open_.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    open_ = open_.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    open_ = open_.withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
    open_ = open_.join(marks, "id").join(sets, "id")
    more = open_.groupBy("band", "low", "high").applyInPandas(compare, "a bigint, b bigint")
    links = links.union(saved(more, "more-links"))
    found = connected_components(links)

    groups = classes.join(found, "id", "left").select(
        "digest", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
    out = table.select(F.col("id").alias("doc_id"), "n_shingles", "digest").join(groups, ["digest", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    kept = F.coalesce(component == F.col("doc_id"), F.lit(True))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))
