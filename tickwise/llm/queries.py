"""Named corpus jobs: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    centroids,
    chat,
    decontamination,
    embeddings,
    lines,
    near_duplicates,
    packing,
    pieces,
    quality,
    repeats,
    scoring,
    token_files,
    tokens,
)
from tickwise.plans.locations import saved, scratch_path
from tickwise.sources.tables import table_path

END_OF_TEXT = 2
SEQUENCE_TOKENS = 1024


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer definition in the folder that TOKENIZER_DIR names."""
    return posixpath.join(os.environ["TOKENIZER_DIR"], name)


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return pack_documents(load_documents(spark, folder))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize, cut and pack documents; one row for each piece with a checksum of its ids."""
    cut = tokens.token_pieces(docs, tokenizer_file(), END_OF_TEXT, SEQUENCE_TOKENS)
    digests = saved(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack_pieces(digests, ["doc_id", "piece"], SEQUENCE_TOKENS)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place and checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(load_documents(spark, folder), path, tokenizer_file(), END_OF_TEXT)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.measure_quality(load_documents(spark, folder)).drop("cleaned_text")


def digest_chats(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of what is read back from the formatted texts."""
    read = chat.read_conversations(chat.format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
        "faithful",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 80 percent of their four-word shingles."""
    return near_duplicates.near_duplicates(load_documents(spark, folder), shingle_words=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when every repeated 400-byte string is removed."""
    return repeats.remove_repeats(load_documents(spark, folder), 400).drop("kept_text")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return embeddings.similar_embeddings(spark.read.parquet(table_path(folder, "embeddings")), 0.95)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated and nearly repeated lines."""
    return lines.remove_repeated_lines(load_documents(spark, folder), lines.LONG_LINE_WORDS)


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of each document's piece ids, and whether decoding gives back its text."""
    docs = load_documents(spark, folder)
    # a hash of the text travels in the key, so that it can be compared without a join
    coded = pieces.encode_pieces(
        docs.select(F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash")).alias("doc_id"), "text"),
        tokenizer_file("piece_bpe_32k.model"),
    )
    same = F.xxhash64("decoded") == F.col("doc_id.hash")
    return coded.select("doc_id.doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), same.alias("round_trip"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document against those labelled as good."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return scoring.score_documents(load_documents(spark, folder), labels.where("quality = 1 and toxic = 0"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings after ten rounds."""
    return centroids.cluster_embeddings(spark.read.parquet(table_path(folder, "embeddings")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in ten-word windows of benchmark items, and in which items."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    found = decontamination.remove_benchmark(load_documents(spark, folder), benchmark)
    hit = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["first"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"),
    )
