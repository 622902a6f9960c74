"""Where a job that works on deliveries keeps its state, as long as past input stays as it was.

Stateful jobs read each file once.  If a file that they have read is replaced
or removed, their state no longer fits the input.  So the files that a state
was built from are recorded with their size and time, and a state is used again
only while all of them are still there unchanged.  Otherwise a new one begins.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.plans.locations import path_exists

FILE = ["path", "modificationTime", "length"]


def input_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Path, time and size of the Parquet files below ``pattern``; contents are not read."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
    return reader.load(pattern).select(*FILE)


def state_for(spark: SparkSession, root: str, pattern: str) -> str:
    """The folder below ``root`` with the state for the files of ``pattern``, new if past files have changed."""
    files, record = input_files(spark, pattern), posixpath.join(root, "inputs")
    state = None
    if path_exists(spark, record):
        seen = spark.read.schema("path string, modificationTime timestamp, length bigint, state string").parquet(record)
        outdated = seen.join(files, FILE, "left_anti").select("state").distinct()
        fitting = seen.join(outdated, "state", "left_anti").groupBy("state").count()
        state = fitting.orderBy(F.desc("count"), "state").first()
        if state:
            files = files.join(seen.where(F.col("state") == state["state"]), FILE, "left_anti")
    name = state["state"] if state else f"state-{uuid.uuid4().hex}"
    files.withColumn("state", F.lit(name)).write.mode("append").partitionBy("state").parquet(record)
    return posixpath.join(root, name)
