"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame.  The
result is written as Parquet and read again as the next stage's documents.

Documents may share a doc_id or have none; they are still separate documents.  Null
and empty texts go, and rows equal in doc_id and text become one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import lines, near_duplicates, quality, queries, repeats
from tickwise.plans.locations import saved

#: A passage of over 50 words has more bytes than this in the languages covered.
PASSAGE_BYTES = 200


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and _row, which holds all columns but the text, so that they can travel with it."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("_row"))


def unpacked(found: DataFrame, columns: list[str]) -> DataFrame:
    """The columns held by _row with the new text; documents left without a word go."""
    found = found.where(F.translate("text", quality.BLANKS, "") != "")
    return quality.with_length(found.select(*(F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in columns)))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return quality.clean_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier line repeats; equal rows keep the same lines."""
    # the mark tells rows apart even where they share a doc_id or have none; equal rows have the same
    rows = packed(docs).withColumn("doc_id", F.struct("doc_id", F.xxhash64("text").alias("mark")))
    return unpacked(lines.remove_repeated_lines(rows, lines.LONG_LINE_WORDS, keep=["_row"]), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, and one of equal rows."""
    rows = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    found = near_duplicates.near_duplicates(rows.select(F.col("_key").alias("doc_id"), "text"))
    found = found.groupBy(F.col("doc_id").alias("_key")).agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    # stored without the many rows that just stay: while it is small, no text has to move for the joins
    found = saved(found.where("not kept or n > 1"), "duplicate-rows")
    left = rows.join(found, "_key", "left_anti")
    repeated = rows.join(found.where("kept and n > 1"), "_key", "left_semi").dropDuplicates(["_key"])
    return left.unionByName(repeated).select(*docs.columns)


def passage_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur earlier too; the earliest occurrence stays."""
    stripped = repeats.remove_repeats(packed(docs), PASSAGE_BYTES, keep_first=True, keep=["_row"])
    return unpacked(stripped.withColumn("text", F.col("kept_text")), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("passage dedup", passage_dedup),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.load_documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
