"""Keyed upserts, incremental loads and streams: batches, restarts and replays.

Deliveries are simulated by cutting the stored price lines into files in
the order they were received; the lines themselves are not changed.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, table_folder
from tickwise import jobs, jobs_sql
from tickwise.operators import returns
from tickwise.plans import incremental, keyed_table
from tickwise.streaming.prices import FillState, MergedPrices, RejectedCounts, price_line_stream


def _deliveries(spark, folder, parts):
    """Price lines cut into ``parts`` groups of whole files, in delivery order."""
    lines = spark.read.parquet(os.path.join(folder, "price_rows.parquet"))
    files = lines.groupBy("source_file").agg(F.min("received_at").alias("first_seen"))
    ordered = [r.source_file for r in files.orderBy("first_seen", "source_file").collect()]
    size = -(-len(ordered) // parts)
    groups = [ordered[i : i + size] for i in range(0, len(ordered), size)]
    return lines, [lines.where(F.col("source_file").isin(g)) for g in groups]


def _landing(spark, batches, upto):
    """A folder holding the first ``upto`` deliveries as separate price files."""
    root = tempfile.mkdtemp(prefix="landing-")
    for i, b in enumerate(batches[:upto]):
        _write_delivery(b, root, i)
    return root


def _write_delivery(batch, root, i):
    tmp = tempfile.mkdtemp(prefix="delivery-")
    batch.coalesce(1).write.mode("overwrite").parquet(tmp + "/d")
    part = [f for f in os.listdir(tmp + "/d") if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, "d", part), os.path.join(root, f"price_rows_{i:04d}.parquet"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_upserts_in_any_order_and_replayed(spark, scale):
    folder = table_folder(scale)
    _, batches = _deliveries(spark, folder, 4)
    path = tempfile.mkdtemp(prefix="keyed-") + "/prices"
    for b in [batches[2], batches[0], batches[3], batches[1], batches[0]]:
        keyed_table.upsert_prices(spark, path, b)
    assert_matches_sql(keyed_table.read_keyed_prices(spark, path), folder, jobs_sql.MERGE_PRICE_HISTORY)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incremental_load_resumes_without_loss_or_repeats(spark, scale):
    folder = table_folder(scale)
    lines, batches = _deliveries(spark, folder, 3)
    root = tempfile.mkdtemp(prefix="incremental-")
    incremental.load_new_files(spark, batches[0], root)
    # a load stopped after storing lines, before it recorded their files: they are loaded again
    stopped = incremental.clean_prices(incremental.dedupe_price_lines(batches[1]), keep=("source_file", "line_no"))
    stopped.select(*incremental.CLEAN_COLUMNS).write.mode("append").parquet(root + "/clean_lines")
    incremental.load_new_files(spark, batches[0].unionByName(batches[1]), root)
    incremental.load_new_files(spark, lines, root)
    report = incremental.load_new_files(spark, lines, root)
    assert report.count() == 0
    assert_matches_sql(incremental.loaded_prices(spark, root), folder, jobs_sql.INCREMENTAL_PRICE_LOAD)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streams_across_batches_and_restarts(spark, scale):
    folder = table_folder(scale)
    _, batches = _deliveries(spark, folder, 5)
    landing = _landing(spark, batches, 3)
    state_root = tempfile.mkdtemp(prefix="streams-")
    fill = FillState(state_root + "/fill", buckets=8)
    counts = RejectedCounts(state_root + "/counts")
    merged = MergedPrices(state_root + "/merged")
    for step in range(2):
        for job in (fill, counts, merged):
            job.start(price_line_stream(spark, landing, files_per_batch=1)).awaitTermination()
        if step == 0:
            # restart after the first deliveries, with the rest now present
            for i in range(3, len(batches)):
                _write_delivery(batches[i], landing, i)
    # a third start finds nothing new and changes nothing
    fill.start(price_line_stream(spark, landing, files_per_batch=1)).awaitTermination()
    assert_matches_sql(fill.filled(spark), folder, jobs_sql.FILL_CLOSE)
    assert_matches_sql(fill.average_daily_return(spark), folder, jobs_sql.AVERAGE_DAILY_RETURN, abs_tol=1e-9)
    assert_matches_sql(counts.counts(spark), folder, jobs_sql.REJECTED_ROW_COUNT)
    assert_matches_sql(keyed_table.read_keyed_prices(spark, merged.table), folder, jobs_sql.MERGE_PRICE_HISTORY)


@pytest.mark.parametrize(
    "name", ["merge_price_history", "incremental_price_load", "streaming_rejected_count", "streaming_merge_prices"]
)
def test_jobs_twice_give_the_same_table(spark, name):
    folder = table_folder("odd")
    sql = getattr(jobs_sql, name.upper())
    for _ in range(2):
        assert_matches_sql(getattr(jobs, name)(spark, folder), folder, sql)


def test_a_stopped_upsert_can_be_repeated(spark):
    folder = table_folder("odd")
    _, batches = _deliveries(spark, folder, 2)
    path = tempfile.mkdtemp(prefix="stopped-") + "/prices"
    keyed_table.upsert_prices(spark, path, batches[0])
    # a stop while files are being moved into place leaves a part of the delivery
    part = keyed_table.winners(keyed_table.accepted_versions(batches[1])).where(F.col("line_no") % 2 == 0)
    part.write.mode("append").parquet(path)
    keyed_table.upsert_prices(spark, path, batches[1])
    assert_matches_sql(keyed_table.read_keyed_prices(spark, path), folder, jobs_sql.MERGE_PRICE_HISTORY)


def test_repeated_deliveries_are_stored_once(spark):
    folder = table_folder("odd")
    lines, batches = _deliveries(spark, folder, 3)
    path = tempfile.mkdtemp(prefix="repeats-") + "/prices"
    for delivery in (batches[0], lines, lines):
        keyed_table.upsert_changed_prices(spark, path, delivery)
        stored = spark.read.parquet(path)
        assert stored.count() == stored.distinct().count()
    assert_matches_sql(keyed_table.read_keyed_prices(spark, path), folder, jobs_sql.MERGE_PRICE_HISTORY)


@pytest.mark.parametrize("name", ["merge_price_history", "incremental_price_load", "streaming_rejected_count"])
def test_a_replaced_price_file_starts_afresh(spark, name, tmp_path):
    source = os.path.join(table_folder("sf0.001"), "price_rows.parquet")
    for rows in (100, 50):
        duckdb.sql(f"COPY (FROM '{source}' LIMIT {rows}) TO '{tmp_path}/price_rows.parquet'")
        assert_matches_sql(getattr(jobs, name)(spark, str(tmp_path)), str(tmp_path), getattr(jobs_sql, name.upper()))


def _counted(df, seen):
    """``df`` with each read of a row added to ``seen``."""

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema)


def test_lines_of_a_batch_are_read_once(spark, tmp_path):
    lines, seen = jobs.price_lines(spark, table_folder("sf0.001")), spark.sparkContext.accumulator(0)
    FillState(str(tmp_path / "state")).apply_batch(_counted(lines, seen), 0)
    assert seen.value == lines.count()


def test_session_returns_read_filled_rows_once(spark):
    folder, seen = table_folder("sf0.001"), spark.sparkContext.accumulator(0)
    rows = jobs.fill_close(spark, folder)
    found = returns.period_return_sessions(_counted(rows, seen), jobs.current_listings(spark, folder), jobs.load_calendar(spark, folder))
    assert found.count() == seen.value == rows.count()
