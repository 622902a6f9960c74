"""Hard negatives for training embeddings: rows of another label that score almost like a positive.

Anchors are compared with all rows in blocks: a task gets one group of anchors and one
block of rows.  It links its anchors by a minimum spanning tree that starts at the
origin, where every score is 0.  A score changes along an edge by at most the edge's
length times the row's norm.  So what is known at the parent bounds all scores at the
child, and only rows whose bounds reach into a wanted range are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.vectors import exact, whole_numbers
from tickwise.plans.locations import saved

GROUP, BLOCK = 512, 4096
#: Bounds are widened by this share of themselves, so that rounding drops no row.
SLACK = 1e-9


def spanning_tree(anchors: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Each anchor after its parent, with the distance between them; parent -1 is the origin."""
    square = (anchors.astype(np.float64) ** 2).sum(axis=1)
    near, parent, left = square.copy(), np.full(len(anchors), -1), np.ones(len(anchors), dtype=bool)
    for _ in anchors:
        i = int(np.where(left, near, np.inf).argmin())
        yield i, int(parent[i]), float(np.sqrt(max(0.0, near[i])))
        left[i] = False
        apart = np.maximum(0.0, square + square[i] - 2 * (anchors @ anchors[i]))
        closer = left & (apart < near)
        near[closer], parent[closer] = apart[closer], i


def best_in_ranges(
    anchors: np.ndarray, rows: np.ndarray, fits: np.ndarray, ids: np.ndarray, ranges: list[list[tuple]], n: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The ``n`` best rows for each anchor and range of scores: anchor, range, rows and their scores.

    ``fits`` tells which rows an anchor may take; equal scores go by ``ids``.
    """
    anchors, rows = exact(anchors, rows)
    norms = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1)) * (1 + SLACK)
    tree = list(spanning_tree(anchors))
    children = np.bincount([p + 1 for _, p, _ in tree], minlength=len(anchors) + 1)
    bounds = {-1: (np.zeros(len(rows)), np.zeros(len(rows)))}
    for i, parent, edge in tree:
        low, high = bounds[parent][0] - edge * norms - SLACK, bounds[parent][1] + edge * norms + SLACK
        children[parent + 1] -= 1
        if not children[parent + 1]:
            del bounds[parent]
        for r, (least, most) in enumerate(ranges[i]):
            open_ = fits[i] & (high >= least) & (low <= most)
            sure = low[open_ & (low >= least) & (high <= most)]
            if len(sure) > n:  # rows that can't reach the n-th best
                open_ &= high >= np.partition(sure, -n)[-n]
            at = np.flatnonzero(open_)
            unknown = at[low[at] < high[at]]
            low[unknown] = high[unknown] = rows[unknown] @ anchors[i]
            at = at[(low[at] >= least) & (low[at] <= most)]
            at = at[np.lexsort((ids[at], -low[at]))[:n]]
            if len(at):
                yield i, r, at, low[at].astype(np.int64)
        if children[i + 1]:
            bounds[i] = low, high


def best_rows(anchors: DataFrame, rows: DataFrame, same_label: bool, n: int, percent: tuple[int, int]) -> DataFrame:
    """The best ``n`` rows for each anchor, or for each of its targets, from all rows.

    ``anchors`` has row, id, label, x and targets; a target's range is ``percent``
    of it, and a null one takes every score.  Returns row, target, rank, id and score.
    """
    sizes = [df.groupBy(F.size("x").alias("width")).count().agg(F.max("count")).first()[0] or 0 for df in (anchors, rows)]
    groups, blocks = -(-sizes[0] // GROUP), -(-sizes[1] // BLOCK)

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        numbers = F.sequence(F.lit(0), F.lit(max(0, n_other - 1)))
        return df.withColumns({
            own: F.pmod(F.xxhash64("row"), F.lit(max(1, n_own))).cast("int"), other: F.explode(numbers), "width": F.size("x")
        })

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            a, b = (np.array(t.column("x").to_pylist(), dtype=np.int64).reshape(t.num_rows, -1) for t in (left, right))
            (row, label), (other, labels, ids) = (
                [t.column(c).to_numpy() for c in names] for t, names in ((left, ("row", "label")), (right, ("row", "label", "id")))
            )
            fits = ((label[:, None] == labels) == same_label) & (row[:, None] != other)
            targets = left.column("targets").to_pylist()
            ranges = [
                [(-np.inf, np.inf) if t is None else (-(-percent[0] * t // 100), percent[1] * t // 100) for t in own] for own in targets
            ]
            for i, r, at, scores in best_in_ranges(a, b, fits, ids, ranges, n):
                out += [(row[i], targets[i][r], ids[j], s) for j, s in zip(at, scores)]
        columns = list(zip(*out)) or [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["row", "target", "id", "score"])

    key = ["width", "group", "block"]
    left = dealt(anchors, "group", groups, "block", blocks).groupBy(*key)
    right = dealt(rows, "block", blocks, "group", groups).groupBy(*key)
    found = left.cogroup(right).applyInArrow(compare, "row bigint, target bigint, id bigint, score bigint")
    order = Window.partitionBy("row", "target").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """For each anchor and positive, the best rows of another label with almost the positive's score.

    ``vectors`` needs vec_id, embedding and label; ``anchors`` is a condition that
    picks anchors.  Embeddings are multiplied by ``scale`` and rounded down; a score
    is the inner product with the anchor.  An anchor's positives are its best rows of
    the same label, itself left out; a negative scores between ``percent`` of the
    positive.  Equal scores go by vec_id.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.  Rows without vec_id or label, or
    with null, non-finite or huge numbers, take no part; vectors meet only others of
    their length; repeated rows count as different ones.
    """
    used = vectors.where("vec_id is not null and label is not null")
    others = [F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"), anchors.alias("anchor")]
    rows = whole_numbers(used, scale, *others).withColumn("row", F.monotonically_increasing_id())
    rows = saved(rows, "labelled-vectors")
    chosen = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")
    everything = F.array(F.lit(None).cast("bigint"))
    found = saved(best_rows(chosen.withColumn("targets", everything), rows, True, positives, percent), "positives")
    targets = found.groupBy("row").agg(F.collect_set("score").alias("targets"))
    near = best_rows(saved(chosen.join(targets, "row"), "anchors"), rows, False, negatives, percent)
    near = near.select("row", F.col("target").alias("score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = found.select("row", F.col("id").alias("positive_id"), "score").join(chosen.select("row", F.col("id").alias("anchor_id")), "row")
    return named.join(near, ["row", "score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("score").alias("positive_score"), "negative_score"
    )
