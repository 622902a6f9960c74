"""Structured Streaming jobs over delivered price lines.

Price lines arrive as files; a late or restated line can change the fill,
the returns and the averages of rows after it.  The stateful jobs here use
``foreachBatch`` with idempotent writes keyed by the micro-batch id, and the
stream's checkpoint records which input has been processed, so a restart
replays at most the batch that was interrupted and a replay changes
nothing.

Fill state is kept by ticker hash bucket.  Each batch:

1. appends its accepted lines to a line store partitioned by bucket and
   batch id (a replayed batch overwrites its own partition);
2. recomputes the fill for the buckets the batch touched, from all stored
   lines of those buckets, and overwrites those buckets of the fill table;
3. rewrites the per-(bucket, date) sums and counts of daily returns for the
   same buckets, and derives the average per date from those partial sums,
   a table bounded by buckets times dates.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators import cleaning, returns, series
from tickwise.plans.keyed_table import upsert_prices
from tickwise.plans.locations import path_exists

BUCKET = "ticker_bucket"
DEFAULT_BUCKETS = 64


def bucket_of_ticker(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("ticker"), F.lit(buckets)).cast("int")


def price_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the price line files of a folder of stored tables.

    Tables named like the price table are read, each a file or a folder of
    part files.  Every file is read once, in the order the source discovers it.
    """
    tables = posixpath.join(folder.rstrip("/"), "price_rows*.parquet")
    reader = spark.readStream.schema(spark.read.parquet(tables).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(tables)


def _dynamic_overwrite(df: DataFrame, path: str, *parts: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


class FillState:
    """Folders of the streaming fill below ``root``."""

    def __init__(self, root: str, buckets: int = DEFAULT_BUCKETS):
        self.root = root
        self.buckets = buckets
        self.store = posixpath.join(root, "lines")
        self.fill = posixpath.join(root, "fill")
        self.partials = posixpath.join(root, "return_sums")
        self.averages = posixpath.join(root, "average_daily_return")
        self.checkpoint = posixpath.join(root, "_checkpoint")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clean = cleaning.clean_prices(batch).select("ticker", "date", "close", "volume")
        clean = clean.withColumn(BUCKET, bucket_of_ticker(self.buckets))
        clean = clean.withColumn("batch_id", F.lit(batch_id))
        _dynamic_overwrite(clean, self.store, BUCKET, "batch_id")
        if not path_exists(spark, self.store):
            return
        stored = spark.read.schema(clean.schema).parquet(self.store)
        # read from the names of the batch's folders: its lines are parsed only once
        touched = [r[0] for r in stored.where(F.col("batch_id") == batch_id).select(BUCKET).distinct().collect()]
        if not touched:
            return
        # stored lines have a ticker and date; told so, Spark shuffles them once for both steps of the fill
        stored = stored.where(F.col(BUCKET).isin(touched) & F.col("ticker").isNotNull() & F.col("date").isNotNull())
        filled = series.fill_close(stored.select("ticker", "date", "close", "volume"))
        with_bucket = filled.select(*series.FILL_COLUMNS).withColumn(BUCKET, bucket_of_ticker(self.buckets))
        _dynamic_overwrite(with_bucket, self.fill, BUCKET)
        fill_rows = spark.read.parquet(self.fill).where(F.col(BUCKET).isin(touched))
        sums = (
            returns.daily_return(fill_rows)
            .groupBy(BUCKET, "date")
            .agg(F.sum("daily_return").alias("return_sum"), F.count("daily_return").alias("return_count"))
        )
        _dynamic_overwrite(sums, self.partials, BUCKET)
        averages = spark.read.parquet(self.partials).groupBy("date").agg(
            (F.sum("return_sum") / F.when(F.sum("return_count") > 0, F.sum("return_count"))).alias("average_return")
        )
        averages.write.mode("overwrite").parquet(self.averages)

    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = lines.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def filled(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.fill).select(*series.FILL_COLUMNS)

    def average_daily_return(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.averages).select("date", "average_return")


class RejectedCounts:
    """Running counts of lines read, rejected and kept, kept in the stream's state."""

    def __init__(self, root: str):
        self.table = posixpath.join(root, "counts")
        self.checkpoint = posixpath.join(root, "_checkpoint")

    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        rejected = cleaning.rejection_reason("date", "ticker").isNotNull()
        counts = lines.select(rejected.cast("long").alias("_r")).groupBy().agg(
            F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("rejected")
        )

        def publish(df: DataFrame, batch_id: int) -> None:
            out = df.select("lines", "rejected", (F.col("lines") - F.col("rejected")).alias("clean"))
            out.write.mode("overwrite").parquet(self.table)

        writer = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def counts(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.table)


class MergedPrices:
    """The keyed price table kept current by upserting every micro-batch."""

    def __init__(self, root: str):
        self.table = posixpath.join(root, "prices")
        self.checkpoint = posixpath.join(root, "_checkpoint")

    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        def upsert(df: DataFrame, batch_id: int) -> None:
            upsert_prices(df.sparkSession, self.table, df)

        writer = lines.writeStream.foreachBatch(upsert).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
