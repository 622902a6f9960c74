"""Delivered price files as text lines.

Vendors deliver CSV files with a header line.  Column order, header case
and extra columns differ between vendors, so columns are always picked by
name and every value stays text until cleaning parses it: no type
inference, which would strip leading zeros from numeric tickers such as
``004417`` and cost an extra pass over the files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRICE_FIELDS = ("date", "ticker", "close", "volume")
FILES_AT_ONCE = 32


def _by_name(df: DataFrame, wanted: str) -> str:
    """The column of ``df`` whose name equals ``wanted`` ignoring case."""
    for name in df.columns:
        if name.lower() == wanted.lower():
            return name
    raise ValueError(f"price lines have no column named {wanted!r}; found {df.columns}")


def price_line_columns(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Select the line identity and the four price fields by name, as text.

    ``keep`` lists identity columns carried through when present.  The four
    fields are cast to string, which leaves text untouched and NULL NULL.
    """
    identity = [F.col(_by_name(lines, k)).alias(k) for k in keep if k.lower() in {c.lower() for c in lines.columns}]
    fields = [F.col(_by_name(lines, f)).cast("string").alias(f) for f in PRICE_FIELDS]
    return lines.select(*identity, *fields)


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a file on any file system that Spark reads; the rest is not read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        return jvm.java.io.BufferedReader(text).readLine()
    finally:
        stream.close()


def files_by_header(spark: SparkSession, paths: str | list[str]) -> list[list[str]]:
    """Paths of delivered files, those with the same first line together; empty files are left out.

    Spark lists the files without opening them.  Opening one is mostly waiting,
    so many are opened at a time.
    """
    files = sorted(r["path"] for r in spark.read.format("binaryFile").load(paths).select("path").collect())
    together: dict[str, list[str]] = {}
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        for file, header in zip(files, pool.map(lambda file: first_line(spark, file), files)):
            if header is not None:
                together.setdefault(header, []).append(file)
    return list(together.values())


def read_price_files(spark: SparkSession, paths: str | list[str], extra: tuple[str, ...] = ()) -> DataFrame:
    """Read delivered CSV price files with their headers, every column as text.

    Files may differ in the order and case of their columns and have further
    ones: each layout is read by itself.  Returns file_path, the ``extra``
    columns, and date, ticker, close and volume, all picked by name.  Text is
    kept exactly, but empty text is NULL.  Files are split and read in parallel.
    """
    parts = []
    for files in files_by_header(spark, paths):
        raw = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(files)
        raw = raw.withColumn("file_path", F.col("_metadata.file_path"))
        named = price_line_columns(raw, keep=("file_path", *extra))
        parts.append(named.replace("", None))
    if not parts:
        columns = ("file_path", *extra, *PRICE_FIELDS)
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
