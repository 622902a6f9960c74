"""Risk measures and comparisons of listings against SQL, plain loops and dense algebra."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import assert_matches_sql, table_folder
from tickwise import jobs, jobs_sql
from tickwise.operators import factors, issuers, quantiles, risk


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["suspect_closes", "value_at_risk_backtest", "peak_suspensions"])
def test_job_matches_sql(spark, name, scale):
    folder = table_folder(scale)
    assert_matches_sql(getattr(jobs, name)(spark, folder), folder, getattr(jobs_sql, name.upper()), rel=1e-7)


def made_up_history(spark, closes: dict[int, list[float]], exchange=lambda i: "X", sector=lambda i: "S", skip=0):
    """Prices on consecutive days; with ``skip`` every such day is missing for odd listings."""
    first = dt.date(2015, 1, 1)
    rows = [
        (i, exchange(i), sector(i), first + dt.timedelta(days=n), float(c))
        for i, prices in closes.items() for n, c in enumerate(prices) if not (skip and i % 2 and n % skip == 0)
    ]
    return spark.createDataFrame(rows, "listing_id bigint, exchange string, sector string, date date, adjusted_close double")


def random_walks(n: int, days: int, seed: int = 1) -> dict[int, np.ndarray]:
    rng = np.random.default_rng(seed)
    common = rng.normal(size=days)
    return {i: 50 * np.exp(np.cumsum(0.01 * (rng.normal(size=days) + common))) for i in range(1, n + 1)}


def test_stretches_have_the_least_cost(monkeypatch):
    monkeypatch.setattr(risk, "SHORTEST_STRETCH", 3)
    rng = np.random.default_rng(3)
    for n in (0, 1, 5, 6, 14):
        squares = (rng.normal(size=n) * np.where(np.arange(n) < n // 2, 1, 9)) ** 2 * (n != 6)

        def cost(borders):
            return sum((b - a) * math.log(max(squares[a:b].mean(), 1e-4)) + 2 * math.log(n) for a, b in itertools.pairwise(borders))

        inner = [c for k in range(n) for c in itertools.combinations(range(1, n), k)]
        fit = [(0, *c, n) for c in inner if all(b - a >= 3 for a, b in itertools.pairwise((0, *c, n)))]
        found = risk.best_stretches(squares)
        assert found == [0, n] if n < 6 else cost(found) == pytest.approx(min(map(cost, fit)))


def test_regimes_cover_every_return_and_find_a_change(spark):
    rng = np.random.default_rng(5)
    closes = 100 * np.cumprod(1 + np.where(np.arange(300) < 150, 0.002, 0.03) * rng.choice([-1, 1], 300))
    rows = risk.volatility_regimes(made_up_history(spark, {1: closes, 2: [5.0] * 30, 3: [1.0]})).collect()
    total = {i: sum(r["returns"] for r in rows if r["listing_id"] == i) for i in (1, 2, 3)}
    assert total == {1: 299, 2: 29, 3: 0}
    assert min(abs((r["first_date"] - dt.date(2015, 5, 31)).days) for r in rows if r["listing_id"] == 1) <= 2
    assert [r["annualized_std"] for r in rows if r["listing_id"] == 2] == [pytest.approx(math.sqrt(0.0252))]


def test_forecasts_beat_the_previous_month_and_do_not_look_ahead(spark):
    history = jobs._price_history(spark, table_folder("sf0.01")).select("listing_id", "date", "adjusted_close").cache()
    forecasts = risk.volatility_forecast(risk.monthly_volatility(history).cache())
    errors = risk.forecast_errors(forecasts).first()
    assert errors["forecast_error"] <= 0.9 * errors["previous_month_error"]
    cut = dt.date(2015, 6, 1)
    before = risk.volatility_forecast(risk.monthly_volatility(history.where(history.date < cut)).cache())
    a, b = ({(r["listing_id"], r["month"]): r["forecast"] for r in f.where(f.month <= cut).collect()} for f in (forecasts, before))
    assert a == pytest.approx(b) and min(a.values()) >= 0


def test_suspect_closes_compare_whole_series_at_once(spark):
    closes = [5.0] * 30 + [50.0] + [5.0] * 30
    found = risk.suspect_closes(made_up_history(spark, {1: closes, 2: [1.0], 3: [2.0, 9.0]}))
    assert [tuple(r) for r in found.collect()] == [(1, dt.date(2015, 1, 31), 50.0, 5.0, 0.0)]
    # arrays of neighbours for each row took most of the time
    assert "collect_list" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize(("listings", "dense"), [(0, 2000), (3, 2000), (12, 2000), (12, 0)])
def test_factors_are_eigenvectors(spark, monkeypatch, listings, dense):
    monkeypatch.setattr(factors, "DENSE_LISTINGS", dense)
    closes = random_walks(listings, 300) | {90: np.full(300, 2.0), 91: np.arange(1, 100)}
    found = factors.return_factors(made_up_history(spark, closes, skip=50)).collect()
    members = list(range(1, listings + 1))
    assert len(found) == min(5, listings) * listings
    if not listings:
        return
    z = np.zeros((len(members), 300))
    for m, i in enumerate(members):
        days = [n for n in range(300) if n % 50 or not i % 2]
        growth = closes[i][days][1:] / closes[i][days][:-1] - 1
        z[m, days[1:]] = (growth - growth.mean()) / growth.std(ddof=1)
    c = z @ z.T
    strengths = np.sort(np.linalg.eigvalsh(c))[::-1]
    for k in range(min(5, listings)):
        v = np.array([r["loading"] for r in sorted(found, key=lambda r: r["listing_id"]) if r["factor"] == k + 1])
        (share,) = {r["share"] for r in found if r["factor"] == k + 1}
        assert share == pytest.approx(strengths[k] / strengths.sum())
        assert np.linalg.norm(c @ v - strengths[k] * v) < 1e-6 * strengths[k] and np.linalg.norm(v) == pytest.approx(1)


def test_quantiles_are_near_the_exact_ranks(spark):
    folder = table_folder("sf0.01")
    exact = defaultdict(list)
    rows = [(r["date"], r["daily_return"]) for r in jobs.daily_return(spark, folder).collect() if r["daily_return"] is not None]
    for d, r in rows:
        starts = {"month": d.replace(day=1), "quarter": d.replace(month=(d.month - 1) // 3 * 3 + 1, day=1), "year": d.replace(month=1, day=1)}
        for key in [*starts.items(), ("all", min(rows)[0])]:
            exact[key].append(r)
    found = {(r["period"], r["start_date"]): r for r in jobs.return_quantiles_by_period(spark, folder).collect()}
    assert set(found) == set(exact)
    for key, values in exact.items():
        values.sort()
        n, row = len(values), found[key]
        assert row["returns"] == n
        for p in quantiles.PERCENTILES:
            m, e = math.ceil(p / 100 * n), math.ceil(0.01 * n)
            assert values[max(1, m - e) - 1] <= row[f"p{p:02}"] <= values[min(n, m + e) - 1]


def test_issuers_equal_a_comparison_of_all_names(spark):
    names = [  # made up
        "Nordø Bank AG", "NORDO BANK", "Nordö Banks plc", "Bank of Nordo Ltd", "S.A.", "", "Ag Ltd", "Alpha Beta Gamma", "Gamma Alpha Inc",
        "beta, gamma & alpha (formerly Nordo Bank)", "Alpha Delta", "Delta Alpha Epsilon Corp", "Épsilon-Delta alpha", "Société Générale S.A.",
        "Generale Societe", "Łódź 44", "LODZ 44 44", "Lodz 45", "漢字 Bank", "漢字 bank s.a.",
    ]
    rows = [(10 * i % 7 + 100 * i, n) for i, n in enumerate(names)]
    rows += [(rows[10][0], "Nordo Bank"), (rows[3][0], names[3]), (5, "Zeta"), (5, "Omega")]

    def words(name):
        plain = unicodedata.normalize("NFD", name.split("(")[0].lower()).translate({ord("ø"): "o", ord("ł"): "l"} | dict.fromkeys(range(0x300, 0x370)))
        return set(re.findall(r"[^\W_]+", plain)) - {"ag", "s", "a", "ltd", "plc", "corp", "inc"}

    group = {i: i for i, _ in rows}
    for (i, a), (j, b) in itertools.product(rows, rows):
        if words(a) and 3 * len(words(a) & words(b)) >= 2 * len(words(a) | words(b)):
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = issuers.issuer_groups(spark.createDataFrame(rows, "listing_id bigint, company_name string")).collect()
    sizes = defaultdict(int)
    for g in group.values():
        sizes[g] += 1
    assert {tuple(r) for r in found} == {(i, g, sizes[g]) for i, g in group.items()} and len(found) == len(group)


def test_factors_of_many_listings_need_no_products_of_listings(spark, monkeypatch):
    monkeypatch.setattr(factors, "DENSE_LISTINGS", 0)
    monkeypatch.setattr(factors, "RowMatrix", None)
    assert factors.return_factors(made_up_history(spark, random_walks(6, 260))).count() == 5 * 6
