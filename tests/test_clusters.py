"""Clustering of tickers by return behaviour."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import table_folder
from tickwise import jobs
from tickwise.operators import clusters


def test_planted_behaviours_form_separate_clusters(spark):
    # made-up returns: calm tickers move a little every day; wild tickers
    # swing widely but are flat on most days
    rng = random.Random(3)
    rows = []
    start = date(2020, 1, 1)
    for t in range(12):
        wild = t % 2 == 1
        for d in range(400):
            if wild:
                r = rng.gauss(0, 8.0) if rng.random() < 0.3 else 0.0
            else:
                r = rng.gauss(0, 0.3)
            rows.append((f"T{t:02d}", start + timedelta(days=d), r))
    returns = spark.createDataFrame(rows, "ticker string, date date, daily_return double")
    averages = returns.groupBy("date").agg(F.avg("daily_return").alias("average_return"))
    features = clusters.return_features(returns, averages)
    got = {r.ticker: r.cluster for r in clusters.cluster_tickers(features, k=2).collect()}
    calm = {got[f"T{t:02d}"] for t in range(0, 12, 2)}
    wild = {got[f"T{t:02d}"] for t in range(1, 12, 2)}
    assert len(calm) == 1 and len(wild) == 1 and calm != wild


def test_every_ticker_is_assigned_to_its_nearest_centre(spark):
    folder = table_folder("sf0.001")
    out = jobs.return_clusters(spark, folder, k=3).collect()
    assert out
    assert len({r.ticker for r in out}) == len(out)
    # brute force: recompute standardized features and check each distance is the minimum
    rows = jobs.with_returns(spark, folder)
    feats = clusters.return_features(rows, jobs.metrics.average_daily_return(rows)).toPandas().set_index("ticker")
    x = feats[list(clusters.FEATURES)].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    by_ticker = {r.ticker: r for r in out}
    index = {t: i for i, t in enumerate(feats.index)}
    members = {}
    for t, r in by_ticker.items():
        members.setdefault(r.cluster, []).append(z[index[t]])
    centres = {c: np.mean(v, axis=0) for c, v in members.items()}
    for t, r in by_ticker.items():
        d = {c: float(np.linalg.norm(z[index[t]] - m)) for c, m in centres.items()}
        assert math.isclose(d[r.cluster], min(d.values()), rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.distance, d[r.cluster], rel_tol=1e-6, abs_tol=1e-6)
