"""Quantiles of returns for any period, from one small stored summary a month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a summary; ranks are off by about 0.3 % of the returns at most.
SKETCH_SIZE = 1000
PERCENTILES = (5, 25, 50, 75, 95)


def month_summaries(returns: DataFrame) -> DataFrame:
    """One row a month: number of returns, first date and a sketch of their distribution.

    Sketches are built where the rows are and merged, so no month is gathered.
    """
    return returns.where("daily_return is not null").groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("returns"),
        F.min("date").alias("first_date"),
        F.kll_sketch_agg_double("daily_return", F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def return_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles of every month, quarter and year and of the whole span, from stored summaries alone."""
    periods = F.array(
        *(F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("start")) for p in ("month", "quarter", "year")),
        F.struct(F.lit("all").alias("period"), F.lit(None).cast("date").alias("start")),
    )
    merged = summaries.withColumn("_p", F.explode(periods)).groupBy("_p.period", "_p.start").agg(
        F.min("first_date").alias("_first"), F.sum("returns").alias("returns"), F.kll_merge_agg_double("sketch").alias("_sketch")
    )
    found = merged.withColumn("_q", F.kll_sketch_get_quantile_double("_sketch", F.array(*(F.lit(p / 100) for p in PERCENTILES))))
    return found.select(
        "period", F.coalesce("start", "_first").alias("start_date"), "returns", *(F.col("_q")[i].alias(f"p{p:02}") for i, p in enumerate(PERCENTILES))
    )
