"""Files in differing layouts, tables of part files, and short or constant histories.  All rows are made up."""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import functions as F

from tests.conftest import table_folder
from tickwise.operators import clusters, correlation
from tickwise.sources.price_lines import read_price_files
from tickwise.streaming.prices import price_line_stream


def test_csv_files_are_read_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date,ticker,close,volume\n1/2/2024,AAA,1.50,10\n")
    (tmp_path / "b.csv").write_text("Ticker,note,VOLUME,Date,close\n0042,x,20,1/3/2024,2.5\n")
    rows = {(r["date"], r["ticker"], r["close"], r["volume"]) for r in read_price_files(spark, str(tmp_path)).collect()}
    assert rows == {("1/2/2024", "AAA", "1.50", "10"), ("1/3/2024", "0042", "2.5", "20")}


def test_stream_reads_a_table_of_part_files_and_a_single_file(spark, tmp_path):
    single = table_folder("sf0.001")
    table = spark.read.parquet(os.path.join(single, "price_rows.parquet"))
    table.repartition(3).write.parquet(str(tmp_path / "price_rows.parquet"))
    for i, folder in enumerate((single, str(tmp_path))):
        out = str(tmp_path / f"out{i}")
        stream = price_line_stream(spark, folder).writeStream.format("parquet").option("checkpointLocation", out + "-state")
        stream.trigger(availableNow=True).start(out).awaitTermination()
        assert spark.read.parquet(out).count() == table.count()


def test_every_ticker_with_a_return_is_clustered(spark):
    day = date(2024, 1, 1)
    rows = [("ONE", day, 1.0), ("TWO", day, 1.0), ("TWO", day, 2.0), ("NONE", day, None)]
    rows += [("FLAT", day + timedelta(i), 0.0) for i in range(9)] + [("MOVES", day + timedelta(i), i % 3 - 1.0) for i in range(9)]
    returns = spark.createDataFrame(rows, "ticker string, date date, daily_return double")
    averages = returns.groupBy("date").agg(F.avg("daily_return").alias("average_return"))
    found = clusters.cluster_tickers(clusters.return_features(returns, averages), k=2).collect()
    assert {r["ticker"] for r in found} == {"ONE", "TWO", "FLAT", "MOVES"}


def test_constant_returns_have_no_correlation(spark):
    day = date(2024, 1, 1)
    rows = [("X", t, day + timedelta(i), 0.1 if t == "C" else float(i * i % 7)) for i in range(80) for t in "ABC"]
    table = spark.createDataFrame(rows, "exchange string, ticker string, date date, daily_return double")
    found = {(r["ticker_a"], r["ticker_b"]): r["correlation"] for r in correlation.return_correlation_pairs(table).collect()}
    assert abs(found["A", "B"] - 1) < 1e-9 and found["A", "C"] is None and found["B", "C"] is None
