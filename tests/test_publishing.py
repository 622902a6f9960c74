"""Published tables, reruns over leftovers, catalog registration and the short reports."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, duck_for, rows_of_spark, table_folder
from tickwise import jobs, jobs_sql
from tickwise.plans import daily_job, locations
from tickwise.plans import publish as pub

NAMES = {t.name for t in pub.RESULT_TABLES}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """The stored lines of two months around a new year, with a numeric ticker."""
    path = tmp_path_factory.mktemp("prices")
    source = os.path.join(table_folder("sf0.01"), "price_rows.parquet")
    duckdb.sql(
        f"COPY (SELECT * REPLACE (CASE WHEN ticker = (SELECT min(ticker) FROM '{source}' WHERE date LIKE '%/2024%' AND ticker <> '')"
        f" THEN '004417' ELSE ticker END AS ticker) FROM '{source}'"
        f" WHERE regexp_matches(date, '^(12/[0-9]+/2023|0?1/[0-9]+/2024)') OR date IS NULL) TO '{path}/price_rows.parquet'"
    )
    return str(path)


def published(spark, folder, table):
    return spark.table(pub.qualified(locations.database_for(folder), table.name))


def assert_published(spark, folder):
    assert_matches_sql(published(spark, folder, pub.AVERAGE_DAILY_RETURN).drop("year"), folder, jobs_sql.AVERAGE_DAILY_RETURN)
    traded = f"SELECT ticker, average_traded_value, left(ticker, 1) FROM ({jobs_sql.AVERAGE_TRADED_VALUE})"
    assert_matches_sql(published(spark, folder, pub.AVERAGE_TRADED_VALUE), folder, traded)
    deviation = f"SELECT ticker, daily_std, annualized_std, left(ticker, 1) FROM ({jobs_sql.VOLATILITY})"
    assert_matches_sql(published(spark, folder, pub.VOLATILITY), folder, deviation)
    periods = f"SELECT ticker, date, period_return, year(date), month(date), day(date) FROM ({jobs_sql.PERIOD_RETURN_PREVIOUS_ROW})"
    assert_matches_sql(published(spark, folder, pub.PERIOD_RETURN), folder, periods)


def test_single_tables(spark, folder):
    jobs.publish_average_daily_return(spark, folder)
    jobs.publish_average_traded_value(spark, folder)
    jobs.publish_volatility(spark, folder)
    jobs.publish_period_return(spark, folder)
    assert_published(spark, folder)
    root = locations.results_root(spark, folder)
    assert {f for f in os.listdir(f"{root}/average_daily_return") if "=" in f} == {"year=2023", "year=2024"}
    assert "ticker_initial=0" in os.listdir(f"{root}/volatility")
    assert published(spark, folder, pub.VOLATILITY).where("ticker_initial = '0'").first()["ticker"] == "004417"
    assert {f for f in os.listdir(f"{root}/period_return/year=2024") if "=" in f} == {"month=1"}


def test_rerun_over_leftovers_gives_the_tables_of_one_run(spark, folder):
    counts = {r["table_name"]: r["row_count"] for r in jobs.daily_price_job(spark, folder).collect()}
    assert set(counts) == NAMES
    root = locations.results_root(spark, folder)
    # made-up remains of an older and of a stopped run
    old = spark.createDataFrame([("OLD", 1.0, 2.0)], "ticker string, daily_std double, annualized_std double")
    old.write.parquet(f"{root}/volatility/ticker_initial=~")
    pub.sync_partitions(spark, locations.database_for(folder), pub.VOLATILITY)
    os.makedirs(f"{root}/average_daily_return/_temporary/0/year=1999", exist_ok=True)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        again = {r["table_name"]: r["row_count"] for r in jobs.rerun_daily_price_job(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert again == counts
    assert_published(spark, folder)
    parts = {r["partition"] for r in pub.list_partitions(spark, locations.database_for(folder), pub.VOLATILITY).collect()}
    assert "ticker_initial=~" not in parts and "ticker_initial=0" in parts


def test_publishing_a_second_folder_leaves_the_first_alone(spark, folder, tmp_path):
    source = os.path.join(folder, "price_rows.parquet")
    duckdb.sql(f"COPY (SELECT * FROM '{source}' WHERE ticker > 'M') TO '{tmp_path}/price_rows.parquet'")
    first = jobs.publish_average_traded_value(spark, folder)
    jobs.publish_average_daily_return(spark, folder)
    counts = jobs.daily_price_job(spark, str(tmp_path))
    second = {r["table_name"]: r["row_count"] for r in counts.collect()}
    assert_published(spark, folder)
    assert first.count() == published(spark, folder, pub.AVERAGE_TRADED_VALUE).count() > second["average_traded_value"]


def test_registration_and_partitions(spark, folder):
    layouts = {r["table_name"]: r["partition_columns"] for r in jobs.register_result_tables(spark, folder).collect()}
    assert layouts == {t.name: [c for c, _ in t.partition_columns] for t in pub.RESULT_TABLES}
    found = {(r["table_name"], r["partition"]) for r in jobs.sync_result_partitions(spark, folder).collect()}
    assert ("average_daily_return", "year=2023") in found and ("period_return", "year=2024/month=1/day=2") in found


def test_query_of_one_year_reads_one_partition(spark, folder):
    rows = jobs.query_published_year(spark, folder)
    expected = f"SELECT date, average_return, 2024 FROM ({jobs_sql.AVERAGE_DAILY_RETURN}) WHERE year(date) = 2024"
    assert_matches_sql(rows, folder, expected)
    assert all("year=2024" in f for f in rows.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
    assert "PartitionFilters: [isnotnull(year" in rows._jdf.queryExecution().toString()


def test_reports(spark, folder):
    lines = jobs.price_lines(spark, folder)
    result = daily_job.run_daily_price_job(spark, lines, locations.results_root(spark, folder), locations.database_for(folder))
    assert sorted(map(tuple, result.reports), key=str) == sorted(rows_of_spark(daily_job.price_reports(lines)), key=str)
    found = {(r["report"], r["position"]): r for r in result.reports}
    con = duck_for(folder)
    assert found["rejected_rows", 1]["value"] == con.execute(f"SELECT rejected FROM ({jobs_sql.REJECTED_ROW_COUNT})").fetchone()[0]
    assert found["most_traded", 1]["ticker"] == con.execute(f"SELECT ticker FROM ({jobs_sql.MOST_TRADED})").fetchone()[0]
    assert found["most_volatile", 1]["ticker"] == con.execute(f"SELECT ticker FROM ({jobs_sql.MOST_VOLATILE})").fetchone()[0]
    assert len([k for k in found if k[0] == "latest_average_returns"]) == 20
    assert len([k for k in found if k[0] == "top_period_returns"]) == 3
