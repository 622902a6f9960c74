"""All pairs of embeddings above a cosine, by traversing two cover trees at once.

On unit vectors a cosine is a distance, so the triangle inequality holds.  Equal
vectors are collapsed first.  A few centres picked from a bounded sample are the
top of the tree; every vector belongs to the nearest, and cells with many vectors
are cut into blocks.  A vector meets only those blocks whose cell can hold a
partner: its distance to the centre is at most the cell's radius plus the wanted
distance.

For each pair of blocks a task builds a cover tree of either side, in levels whose
radii halve, and walks both together.  A pair of nodes is left out when the
distance of its centres exceeds both covering radii and the wanted distance;
leaves are compared in double precision.  A task returns a number of links and
one link to the smallest member for each vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.components import connected_components
from tickwise.plans.locations import saved

BLOCK = 4096
LEAF = 256
CHILDREN = 32
MAX_CENTRES = 512
#: Distances are compared with this much to spare, so that rounding drops no pair.
SLACK = 1e-7


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between unit vectors."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def cover_tree(x: np.ndarray, rows: np.ndarray, centre: np.ndarray, radius: float) -> Node:
    """A node over ``rows``; its children cover at most half its radius where CHILDREN of them suffice."""
    node = Node(centre, radius, rows)
    if len(rows) <= LEAF or radius < SLACK:
        return node
    near = np.full(len(rows), np.inf)
    owner = np.zeros(len(rows), dtype=np.int64)
    picked: list[int] = []
    while len(picked) < CHILDREN and near.max() > radius / 2:
        picked.append(int(near.argmax()))
        d = distances(x[rows], x[rows[picked[-1]]][None])[:, 0]
        owner[d < near] = len(picked) - 1
        near = np.minimum(near, d)
    for k, p in enumerate(picked):
        own = owner == k
        if own.all():  # one child would be the node again: compare its rows as a leaf
            return node
        if own.any():
            node.children.append(cover_tree(x, rows[own], x[rows[p]], float(near[own].max())))
    return node


class Links:
    """Counts links between two blocks and joins what is linked."""

    def __init__(self, x: np.ndarray, copies: np.ndarray, cosine: float):
        self.x, self.copies, self.cosine = x, copies, cosine
        self.reach = float(np.sqrt(2 - 2 * cosine)) + SLACK
        self.count = np.zeros(len(x), dtype=np.int64)
        self.group = np.arange(len(x))

    def walk(self, a: Node, b: Node) -> None:
        if not a.children and not b.children:
            self.compare(a, b)
            return
        left, right = a.children or [a], b.children or [b]
        apart = distances(np.array([n.centre for n in left]), np.array([n.centre for n in right]))
        limit = np.add.outer([n.radius for n in left], [n.radius for n in right]) + self.reach
        for i, j in np.argwhere(apart <= limit):
            if a is not b or i <= j:
                self.walk(left[i], right[j])

    def compare(self, a: Node, b: Node) -> None:
        linked = self.x[a.rows] @ self.x[b.rows].T >= self.cosine
        if a is b:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return
        self.count[a.rows] += linked @ self.copies[b.rows]
        if a is not b:
            self.count[b.rows] += linked.T @ self.copies[a.rows]
        i, j = np.nonzero(linked)
        i, j = a.rows[i], b.rows[j]
        while len(i):
            open_ = self.group[i] != self.group[j]
            i, j = i[open_], j[open_]
            if len(i):
                low, high = sorted((self.group[i[0]], self.group[j[0]]))
                self.group[self.group == high] = low


def unit_vectors(values: pd.Series) -> np.ndarray:
    x = np.array(values.tolist(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small numbers would overflow or vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def pick_centres(sample: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows of a sample, each the farthest from those before it."""
    picked, near = [0], distances(sample, sample[:1])[:, 0]
    while len(picked) < min(n, len(sample)):
        picked.append(int(near.argmax()))
        near = np.minimum(near, distances(sample, sample[picked[-1]][None])[:, 0])
    return sample[picked]


def similar_embeddings(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links and component of each vector under ``cosine`` or more.

    ``vectors`` needs vec_id and embedding; other columns are ignored.
    Vectors that are null, empty, zero or hold a null or non-finite number link
    with nothing, and neither do vectors of different length.  Returns vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id that
    can be reached) and kept (the vector is that smallest one).  Rows that share
    a vec_id count as different vectors.
    """
    e = F.col("embedding")
    table = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists(e, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(~bad & F.exists(e, lambda v: v != 0), F.lit(False))
    keys = [F.when(usable, F.xxhash64(F.lit(k), e)).alias(f"k{k}") for k in (0, 1)]
    table = table.select("vec_id", F.when(usable, e).alias("embedding"), *keys)
    classes = table.where("embedding is not null and vec_id is not null").groupBy("k0", "k1").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )
    classes = saved(classes.withColumn("width", F.size("embedding")), "vector-classes")

    # the top level: a bounded number of centres for each vector length
    centres: dict[int, np.ndarray] = {}
    for row in classes.groupBy("width").agg(F.count("*").alias("n")).collect():
        wanted = min(MAX_CENTRES, -(-row["n"] // BLOCK))
        sample = classes.where(F.col("width") == row["width"]).orderBy(F.xxhash64("id"), "id").limit(8 * wanted)
        centres[row["width"]] = pick_centres(unit_vectors(sample.select("embedding").toPandas()["embedding"]), wanted)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, own in batch.groupby("width"):
                x = unit_vectors(own["embedding"])
                d = distances(x, centres[width])
                yield pd.DataFrame({
                    "id": own["id"], "copies": own["copies"], "width": width, "cell": d.argmin(axis=1),
                    "near": d.min(axis=1), "to_centres": list(d), "unit": [v.tobytes() for v in x],
                })

    placed = saved(
        classes.select("id", "copies", "width", "embedding").mapInPandas(
            place,
            "id bigint, copies bigint, width int, cell int, near double, to_centres array<double>, unit binary",
        ),
        "vector-cells",
    )
    cells = placed.groupBy("width", "cell").agg(F.count("*").alias("n"), F.max("near").alias("radius")).collect()
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK
    shape = {(c["width"], c["cell"]): (-(-c["n"] // BLOCK), c["radius"]) for c in cells}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                own = (r.cell, r.spread % shape[r.width, r.cell][0])
                for cell, distance in enumerate(r.to_centres):
                    blocks, radius = shape.get((r.width, cell), (0, 0.0))
                    if cell != r.cell and distance > radius + reach:
                        continue
                    for block in range(blocks):
                        low, high = sorted((own, (cell, block)))
                        out.append((f"{r.width}.{low[0]}.{low[1]}.{high[0]}.{high[1]}", own != low, r.id, r.copies, r.unit))
                if len(out) > 20_000:
                    yield pd.DataFrame(out, columns=["task", "second", "id", "copies", "unit"])
                    out = []
            yield pd.DataFrame(out, columns=["task", "second", "id", "copies", "unit"])

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.frombuffer(b"".join(rows["unit"]), dtype=np.float64).reshape(len(rows), -1)
        ids, second = rows["id"].to_numpy(), rows["second"].to_numpy(dtype=bool)
        found = Links(x, rows["copies"].to_numpy(), cosine)
        width, *ends = rows["task"].iloc[0].split(".")
        trees = [cover_tree(x, np.flatnonzero(s), x[s][0], 2.0) for s in (~second, second) if s.any()]
        if ends[:2] == ends[2:]:
            found.walk(trees[0], trees[0])
        elif len(trees) == 2:
            found.walk(*trees)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, found.group, ids)
        some = found.count > 0
        return pd.DataFrame({"id": ids[some], "links": found.count[some], "root": least[found.group][some]})

    dealt = placed.withColumn("spread", F.abs(F.hash("id").cast("bigint"))).drop("near")
    tasks = dealt.mapInPandas(deal, "task string, second boolean, id bigint, copies bigint, unit binary")
    links = saved(tasks.groupBy("task").applyInPandas(link, "id bigint, links bigint, root bigint"), "vector-links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = classes.select("k0", "k1", "id", "copies").join(counts, "id", "left").join(groups, "id", "left")
    classes = classes.select(
        "k0", "k1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("c")
    )
    component = F.coalesce("c", "vec_id")
    return table.join(classes, ["k0", "k1"], "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
