"""Pearson correlation of daily returns for every pair of tickers of a venue.

Pairing the rows of every date with each other would emit tickers squared
rows per date.  Instead the tickers of each venue are numbered in code
point order and cut into blocks of ``block_size``; each value is sent to the
(block, block) pairs its block belongs to, and every group of one block
pair and one calendar year -- at most 2 * block_size tickers by the days of
a year, a size bounded whatever the data volume -- computes the sums the
correlation needs for all its ticker pairs as small dense matrix products.
Per-year sums are added per pair, and the correlation is formed from them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR_SUMS_SCHEMA = (
    "exchange string, ticker_a string, ticker_b string, n long, sx double, sy double, "
    "sxx double, syy double, sxy double"
)


def ticker_values(rows: DataFrame) -> DataFrame:
    """(exchange, ticker, date, value): mean of the non-NULL daily returns of that day."""
    return (
        rows.where(F.col("exchange").isNotNull() & F.col("daily_return").isNotNull())
        .groupBy("exchange", "ticker", "date")
        .agg(F.avg("daily_return").alias("value"))
    )


def _pair_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sums over common dates for every ticker pair of one block pair and year."""
    exchange = pdf["exchange"].iloc[0]
    low, high = int(pdf["block_a"].iloc[0]), int(pdf["block_b"].iloc[0])
    wide = pdf.pivot_table(index="date", columns="ticker", values="value", aggfunc="first")
    tickers = sorted(wide.columns)
    x = wide[tickers].to_numpy(dtype=float)
    present = ~np.isnan(x)
    x0 = np.where(present, x, 0.0)
    m = present.astype(float)
    n = m.T @ m
    sx = x0.T @ m
    sxx = (x0 * x0).T @ m
    sxy = x0.T @ x0
    block_of = dict(zip(pdf["ticker"], pdf["block"]))
    in_low = np.array([block_of[t] == low for t in tickers])
    in_high = np.array([block_of[t] == high for t in tickers])
    a_idx, b_idx = np.nonzero(np.triu(np.ones((len(tickers), len(tickers)), dtype=bool), k=1))
    keep = in_low[a_idx] & in_high[b_idx] & (n[a_idx, b_idx] > 0)
    a_idx, b_idx = a_idx[keep], b_idx[keep]
    names = np.array(tickers, dtype=object)
    return pd.DataFrame(
        {
            "exchange": exchange,
            "ticker_a": names[a_idx],
            "ticker_b": names[b_idx],
            "n": n[a_idx, b_idx].astype("int64"),
            "sx": sx[a_idx, b_idx],
            "sy": sx[b_idx, a_idx],
            "sxx": sxx[a_idx, b_idx],
            "syy": sxx[b_idx, a_idx],
            "sxy": sxy[a_idx, b_idx],
        }
    )


#: A variance below this share of the squares it is taken from counts as zero.
ZERO_VARIANCE = 1e-12


def return_correlation_pairs(rows: DataFrame, min_common: int = 60, block_size: int = 512) -> DataFrame:
    """Correlation of daily returns for ticker pairs of one venue with enough common dates.

    ``rows`` are filled rows with daily_return and their venue (exchange).
    One row per pair with ticker_a < ticker_b and at least ``min_common``
    common dates; correlation is NULL when either side has zero variance.
    """
    values = ticker_values(rows)
    tickers = values.select("exchange", "ticker").distinct()
    # one row per ticker of a venue, so this window is bounded by the venue's tickers
    numbered = tickers.withColumn(
        "block", F.floor((F.row_number().over(Window.partitionBy("exchange").orderBy("ticker")) - 1) / block_size)
    )
    blocks = numbered.groupBy("exchange").agg((F.max("block") + 1).alias("_blocks"))
    placed = values.join(numbered, ["exchange", "ticker"]).join(blocks, "exchange")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    spread = placed.select("exchange", "ticker", "date", "value", "block", other.alias("_other")).select(
        "exchange",
        "ticker",
        "date",
        "value",
        "block",
        F.least("block", "_other").alias("block_a"),
        F.greatest("block", "_other").alias("block_b"),
        F.year("date").alias("year"),
    )
    sums = spread.groupBy("exchange", "block_a", "block_b", "year").applyInPandas(_pair_sums, PAIR_SUMS_SCHEMA)
    totals = sums.groupBy("exchange", "ticker_a", "ticker_b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]
    )
    n, sx, sy = F.col("n").cast("double"), F.col("sx"), F.col("sy")
    cov = n * F.col("sxy") - sx * sy
    var_a = n * F.col("sxx") - sx * sx
    var_b = n * F.col("syy") - sy * sy
    # sums of equal values leave a rounding error where the variance is zero
    varies = (var_a > ZERO_VARIANCE * n * F.col("sxx")) & (var_b > ZERO_VARIANCE * n * F.col("syy"))
    corr = F.when(varies, cov / F.sqrt(var_a * var_b))
    return totals.where(F.col("n") >= min_common).select(
        "exchange", "ticker_a", "ticker_b", F.col("n").alias("common_dates"), corr.alias("correlation")
    )
