"""Global ranks and top-k reports that stay distributed.

A window without a partition key sends every row to one task.  Ranks over a
table that grows with the data (one row per ticker, say) are instead taken
from Spark's distributed sort: the sort range-partitions rows on the full
order key, each row gets its index inside its sorted partition, and a
per-partition offset -- one row per partition, so its size is bounded by the
partition count -- turns indexes into ranks 1..n.

The sorted, indexed rows are written once before sizes are taken.  A sort
chooses its partition bounds from a sample, so two runs of one plan may split
rows differently, and sizes from one run would not fit indexes of the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.plans.locations import saved

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(
    df: DataFrame, order: list[Column], name: str = "rank", start: int = 1, running: dict[str, str] | None = None
) -> DataFrame:
    """Add ``name``, numbering rows from ``start`` in ``order`` without gaps.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be reproducible.  ``running`` maps a numeric column to the
    name of a column with its sum over all earlier rows.
    """
    sums = running or {}
    ordered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    ordered = saved(ordered.withColumn("_part", F.shiftright("_id", _INDEX_BITS)), "sorted")
    sizes = ordered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *(F.sum(c).alias(f"_sum_{c}") for c in sums)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *(F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in sums),
    )
    numbered = ordered.join(F.broadcast(offsets), "_part")
    numbered = numbered.withColumn(
        name, F.col("_offset") + F.col("_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)) + F.lit(start)
    )
    inside = Window.partitionBy("_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    for column, total in sums.items():
        numbered = numbered.withColumn(
            total, F.col(f"_before_{column}") + F.coalesce(F.sum(column).over(inside), F.lit(0))
        )
    return numbered.drop("_id", "_part", "_offset", *(f"_before_{c}" for c in sums))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k.

    Planned as a distributed take-ordered: each task keeps its own best k
    rows and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)))
