"""Load newly delivered price files into a clean table, each file once.

Two plain Parquet folders below a root hold the state: ``clean_lines`` with the
accepted lines, and ``loaded_files`` with the files loaded and their counts.  A
load appends the lines first and the files last.  If it stops in between, the
next load takes the same files again, and reading collapses the lines that were
then stored twice.  So a stop loses nothing and repeats nothing.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.cleaning import clean_prices, rejection_reason
from tickwise.operators.validation import dedupe_price_lines
from tickwise.plans.locations import path_exists

LINES_SCHEMA = "source_file string, line_no bigint, date date, ticker string, close double, volume double"
FILES_SCHEMA = "run_id string, source_file string, lines bigint, rejected bigint"
CLEAN_COLUMNS = ("source_file", "line_no", "date", "ticker", "close", "volume")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """run_id, source_file, lines and rejected of every file loaded so far."""
    return _stored(spark, posixpath.join(root, "loaded_files"), FILES_SCHEMA)


def load_new_files(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load the lines of files not loaded before; return this run's per-file counts.

    ``lines`` holds delivered price lines with source_file and line_no.
    The returned frame has run_id, source_file, lines and rejected for each
    file loaded by this run (empty when nothing was new).
    """
    run_id = uuid.uuid4().hex
    fresh = dedupe_price_lines(lines.join(loaded_files(spark, root), "source_file", "left_anti"))
    clean = clean_prices(fresh, keep=("source_file", "line_no")).select(*CLEAN_COLUMNS)
    clean.write.mode("append").parquet(posixpath.join(root, "clean_lines"))
    counts = fresh.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(rejection_reason("date", "ticker")).alias("rejected"),
    )
    counts = counts.select(F.lit(run_id).alias("run_id"), "source_file", "lines", "rejected")
    counts.write.mode("append").parquet(posixpath.join(root, "loaded_files"))
    return loaded_files(spark, root).where(F.col("run_id") == run_id)


def loaded_prices(spark: SparkSession, root: str) -> DataFrame:
    """The clean table: each accepted line once."""
    return _stored(spark, posixpath.join(root, "clean_lines"), LINES_SCHEMA).distinct().select(*CLEAN_COLUMNS)
