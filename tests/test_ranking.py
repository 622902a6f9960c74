"""Global numbering stays gapless whatever way the sort splits the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickwise.operators.ranking import number_rows


def test_two_hundred_thousand_rows_are_numbered_without_gaps(spark):
    rows = spark.range(200_000).select("id", F.rand(3).alias("score"), F.lit("x").alias("note"))
    ranked = number_rows(rows, [F.col("score").desc(), F.col("id")])
    seen = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.countDistinct("id")).first()
    assert tuple(seen) == (200_000, 200_000, 1, 200_000, 200_000)


def test_running_sum_covers_all_earlier_rows(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 7).alias("n"))
    found = number_rows(rows, [F.col("id")], "at", start=0, running={"n": "before"}).orderBy("id").collect()
    total = 0
    for i, row in enumerate(found):
        assert (row["at"], row["before"]) == (i, total)
        total += row["n"]


def test_no_rows(spark):
    assert number_rows(spark.range(0), [F.col("id")]).collect() == []
