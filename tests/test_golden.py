"""Small hand-computed cases read from CSV files, through the whole operator chain."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from tickwise.operators import cleaning, metrics, returns, series
from tickwise.sources import read_price_files

MAIN_PATH = """date,ticker,close,volume
12/28/2023,AAA,100,10
12/29/2023,AAA,110,20
1/2/2024,AAA,,30
1/3/2024,AAA,99,40
12/28/2023,BBB,,5
12/29/2023,BBB,50,100
1/2/2024,BBB,40,
1/3/2024,BBB,50,200
1/3/2024,CCC,20,1
,AAA,1,1
1/3/2024,,1,1
"""

AWKWARD = """date,ticker,close,volume
1/2/2024,DUP,10,1
1/2/2024,DUP,20,1
1/3/2024,DUP,,1
1/2/2024,GAP,10,1
1/3/2024,GAP,NaN,1
1/4/2024,GAP,abc,1
1/5/2024,GAP,Infinity,1
3/1/2024,GAP,15,1
1/2/2024,NEVER,,1
1/2/2024,SAME,,1
1/2/2024,SAME,10,1
1/2/2024,ZERO,10,1
1/3/2024,ZERO,0,1
1/4/2024,ZERO,5,1
"""

OTHER_LAYOUT = """Date,open,close,volume,ticker
1/2/2024,9,10,16777217,0700
1/3/2024,9,11,6,0005
"""

D = dt.date


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="prices-")
    with open(os.path.join(folder, "prices.csv"), "w") as f:
        f.write(text)
    return folder


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


@pytest.fixture(scope="module")
def main_path(spark):
    lines = read_price_files(spark, _csv(MAIN_PATH))
    filled = series.fill_close(cleaning.clean_prices(lines))
    return lines, filled


def test_main_path_counts(spark, main_path):
    lines, filled = main_path
    counts = cleaning.rejected_row_count(lines).first()
    assert (counts["lines"], counts["rejected"], counts["clean"]) == (11, 2, 9)
    assert filled.count() == 8
    assert series.fill_close(cleaning.clean_prices(lines), leading="keep").count() == 9


def test_main_path_rows(spark, main_path):
    _, filled = main_path
    measured = returns.traded_value(returns.daily_return(filled))
    coded = returns.period_return_previous_row(measured).withColumnRenamed("period_return", "prev_row")
    two = returns.period_return_rows(coded, 2).withColumnRenamed("period_return", "two_rows")
    four = returns.period_return_days(two, 4).withColumnRenamed("period_return", "four_days")
    got = {
        (r.ticker, r.date): (r.prev_close, r.final_close, r.daily_return, r.traded_value, r.prev_row, r.two_rows, r.four_days)
        for r in four.collect()
    }
    want = {
        ("AAA", D(2023, 12, 28)): (None, 100, None, 1000, None, None, None),
        ("AAA", D(2023, 12, 29)): (100, 110, 10, 2200, 10, None, None),
        ("AAA", D(2024, 1, 2)): (110, 110, 0, 3300, 0, 10, 0),
        ("AAA", D(2024, 1, 3)): (110, 99, -10, 3960, None, -10, -10),
        ("BBB", D(2023, 12, 29)): (None, 50, None, 5000, None, None, None),
        ("BBB", D(2024, 1, 2)): (50, 40, -20, None, -20, None, -20),
        ("BBB", D(2024, 1, 3)): (40, 50, 25, 10000, 25, 0, 0),
        ("CCC", D(2024, 1, 3)): (None, 20, None, 20, None, None, None),
    }
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert all(_close(a, b) for a, b in zip(got[key], values)), (key, got[key], values)


def test_main_path_statistics(spark, main_path):
    _, filled = main_path
    rows = returns.traded_value(returns.daily_return(filled))
    averages = {r.date: r.average_return for r in metrics.average_daily_return(rows).collect()}
    assert averages.keys() == {D(2023, 12, 28), D(2023, 12, 29), D(2024, 1, 2), D(2024, 1, 3)}
    for d, v in {D(2023, 12, 28): None, D(2023, 12, 29): 10, D(2024, 1, 2): -10, D(2024, 1, 3): 7.5}.items():
        assert _close(averages[d], v)
    traded = {r.ticker: r.average_traded_value for r in metrics.average_traded_value(rows).collect()}
    assert _close(traded["AAA"], 2615) and _close(traded["BBB"], 7500) and _close(traded["CCC"], 20)
    vol = {r.ticker: (r.daily_std, r.annualized_std) for r in metrics.volatility(rows).collect()}
    assert _close(vol["AAA"][0], 10) and _close(vol["AAA"][1], 158.745079)
    assert _close(vol["BBB"][0], 31.819805) and _close(vol["BBB"][1], 505.123747)
    assert vol["CCC"] == (None, None)
    assert metrics.most_traded(rows).first().ticker == "BBB"
    assert metrics.most_volatile(rows).first().ticker == "BBB"
    top = metrics.top_period_returns(returns.period_return_previous_row(filled), 3).orderBy("rank").collect()
    assert [(r.ticker, r.date) for r in top] == [("BBB", D(2024, 1, 3)), ("AAA", D(2023, 12, 29)), ("AAA", D(2024, 1, 2))]


def test_awkward_series(spark):
    filled = series.fill_close(cleaning.clean_prices(read_price_files(spark, _csv(AWKWARD))))
    rows = returns.daily_return(filled)
    by_ticker: dict[str, list] = {}
    ordered = rows.orderBy("ticker", "date", rows.close.asc_nulls_last(), "volume").collect()
    for r in ordered:
        by_ticker.setdefault(r.ticker, []).append((r.final_close, r.daily_return))
    assert by_ticker["DUP"] == [(10, None), (20, 100), (20, 0)]
    assert by_ticker["GAP"] == [(10, None), (10, 0), (10, 0), (10, 0), (15, 50)]
    assert "NEVER" not in by_ticker
    assert by_ticker["SAME"] == [(10, None), (10, 0)]
    assert by_ticker["ZERO"] == [(10, None), (0, -100), (5, None)]
    top = metrics.top_per_group(
        rows.where(rows.daily_return.isNotNull()).withColumn("all", rows.ticker.isNotNull()),
        ["all"],
        [rows.daily_return.desc(), rows.ticker.asc(), rows.date.asc()],
        3,
    ).orderBy("rank").collect()
    assert [(r.ticker, r.date) for r in top] == [("DUP", D(2024, 1, 2)), ("GAP", D(2024, 3, 1)), ("DUP", D(2024, 1, 3))]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("01/02/2024", D(2024, 1, 2)),
        ("1/2/2024", D(2024, 1, 2)),
        ("01/02/2024 16:00", D(2024, 1, 2)),
        (" 1/2/2024", D(2024, 1, 2)),
        ("02/30/2024", None),
        ("13/01/2024", None),
        ("2024-01-02", None),
        ("1/2/24", None),
        ("n/a", None),
        ("", None),
    ],
)
def test_date_texts(spark, text, expected):
    from tickwise.functions.parsing import parse_trade_date

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_trade_date("t").alias("d")).first().d == expected


def test_other_layout_keeps_ticker_text_and_large_volume(spark):
    clean = cleaning.clean_prices(read_price_files(spark, _csv(OTHER_LAYOUT))).orderBy("date").collect()
    assert [r.ticker for r in clean] == ["0700", "0005"]
    assert clean[0].volume == 16777217.0


def test_header_only_file_gives_nothing(spark):
    lines = read_price_files(spark, _csv("date,ticker,close,volume\n"))
    assert series.fill_close(cleaning.clean_prices(lines)).count() == 0
    assert cleaning.rejected_row_count(lines).first()["rejected"] == 0
