"""The daily price job: raw lines in, four published tables and reports out.

Steps:

1. count rejected lines (one aggregate pass) and log the count;
2. clean, fill and compute every per-row measure in one plan: daily
   return, traded value and the one-row period return;
3. write that frame once as a staging table under the job's own folder.
   This cuts the lineage, so the four results never recompute the fill
   and a lost executor only re-reads staged files;
4. derive and publish the four result tables from the staged rows,
   replacing earlier content in full, register them and sync partitions;
5. compute the short reports from the published tables, log them and return them.

A rerun over any earlier state -- a complete run, a run stopped while
writing, results of older input -- leaves exactly the tables of one clean
run, so rerunning is also how late or restated lines are taken in.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import cleaning, metrics, returns, series
from tickwise.operators.ranking import top_k
from tickwise.plans import publish as pub
from tickwise.plans.locations import saved

log = logging.getLogger(__name__)


@dataclass
class DailyJobResult:
    """What one run produced."""

    tables: DataFrame
    rejected: DataFrame
    reports: list[Row] = field(default_factory=list)


def per_row_measures(lines: DataFrame) -> DataFrame:
    """Filled rows with daily_return, traded_value and the one-row period_return."""
    filled = series.fill_close(cleaning.clean_prices(lines), previous_row_close=True)
    measured = returns.traded_value(returns.daily_return(filled))
    return returns.period_return_previous_row(measured)


def result_frames(rows: DataFrame) -> dict[str, DataFrame]:
    """The four result tables, with partition columns, from per-row measures."""
    averages = pub.with_year(metrics.average_daily_return(rows))
    traded = pub.with_ticker_initial(
        rows.groupBy("ticker").agg(F.avg("traded_value").alias("average_traded_value"))
    )
    deviation = pub.with_ticker_initial(metrics.return_deviation(rows, ["ticker"]))
    periods = pub.with_date_parts(rows.select("ticker", "date", "period_return"))
    return {
        pub.AVERAGE_DAILY_RETURN.name: averages,
        pub.AVERAGE_TRADED_VALUE.name: traded,
        pub.VOLATILITY.name: deviation,
        pub.PERIOD_RETURN.name: periods,
    }


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging), through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def stage(spark: SparkSession, df: DataFrame, root: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh staging folder under ``root`` and read it back."""
    path = posixpath.join(root, "_staging", uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), path


def table_counts(spark: SparkSession, database: str) -> DataFrame:
    """(table_name, row_count) of the four published tables, read back from the catalog."""
    parts = [
        spark.table(pub.qualified(database, t.name)).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t.name).alias("table_name"), "row_count")
        for t in pub.RESULT_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_lines(
    rejected: DataFrame, averages: DataFrame, traded: DataFrame, deviation: DataFrame, periods: DataFrame
) -> DataFrame:
    """The short reports of the job as lines: report, position, ticker, date and value.

    They tell the rejected lines, the 20 latest average returns, the most traded
    and the most volatile ticker and the three highest period returns.
    """

    def lines(df: DataFrame, report: str, value: str, position="rank") -> DataFrame:
        columns = [F.col(c) if c in df.columns else F.lit(None).cast(t) for c, t in (("ticker", "string"), ("date", "date"))]
        place = F.col(position) if position in df.columns else F.lit(1)
        named = [c.alias(n) for c, n in zip(columns, ("ticker", "date"))]
        return df.select(F.lit(report).alias("report"), place.cast("int").alias("position"), *named, F.col(value).cast("double").alias("value"))

    highest = {c: [F.col(c).desc_nulls_last(), F.col("ticker").asc()] for c in ("average_traded_value", "annualized_std")}
    parts = [
        lines(rejected, "rejected_rows", "rejected"),
        lines(metrics.latest_average_returns(averages, 20), "latest_average_returns", "average_return"),
        lines(top_k(traded, highest["average_traded_value"], 1), "most_traded", "average_traded_value"),
        lines(top_k(deviation, highest["annualized_std"], 1), "most_volatile", "annualized_std"),
        lines(metrics.top_period_returns(periods, 3), "top_period_returns", "period_return"),
    ]
    return reduce(DataFrame.unionByName, parts)


def price_reports(lines: DataFrame) -> DataFrame:
    """The short reports straight from price lines, without publishing any table."""
    frames = result_frames(saved(per_row_measures(lines), "row-measures"))
    return report_lines(cleaning.rejected_row_count(lines), *(frames[t.name] for t in pub.RESULT_TABLES))


def run_daily_price_job(spark: SparkSession, lines: DataFrame, root: str, database: str) -> DailyJobResult:
    """Run the whole job over raw price lines; publish below ``root`` into ``database``."""
    rejected = cleaning.rejected_row_count(lines)
    counts = rejected.first()
    log.info("price lines: %s read, %s rejected for a missing date or ticker, %s kept",
             counts["lines"], counts["rejected"], counts["clean"])
    staged, staging_path = stage(spark, per_row_measures(lines), root)
    try:
        for table in pub.RESULT_TABLES:
            frame = result_frames(staged)[table.name]
            pub.publish(spark, frame, root, database, table)
    finally:
        remove_own_folder(spark, staging_path)
    published = (spark.table(pub.qualified(database, t.name)) for t in pub.RESULT_TABLES)
    found = report_lines(spark.createDataFrame([counts], rejected.schema), *published).collect()
    for r in found:
        log.info("%s %s: %s %s %s", r["report"], r["position"], r["ticker"] or "", r["date"] or "", r["value"])
    return DailyJobResult(tables=table_counts(spark, database), rejected=rejected, reports=found)
