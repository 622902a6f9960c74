"""Trailing windows cross chunk borders, also when they are longer than a chunk."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.operators import series


@pytest.mark.parametrize("rows", [1, 2, 7, 8, 9, 30])
def test_windows_of_any_length_equal_plain_sums(spark, monkeypatch, rows):
    monkeypatch.setattr(series, "CHUNK_ROWS", 8)
    start = dt.date(2024, 1, 1)
    values = {t: [float((i * 7 + n) % 11) for i in range(n)] for t, n in (("AAA", 70), ("BBB", 8), ("CCC", 1))}
    data = [(t, start + dt.timedelta(days=i), v, 1.0) for t, vs in values.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(data, "ticker string, date date, close double, volume double")
    found = series.with_trailing_rows(df, rows, {"total": F.sum("close")}).collect()
    expected = {
        (t, start + dt.timedelta(days=i)): sum(vs[max(0, i - rows + 1) : i + 1]) for t, vs in values.items() for i in range(len(vs))
    }
    assert len(found) == len(expected)
    assert {(r.ticker, r.date): r.total for r in found} == expected
