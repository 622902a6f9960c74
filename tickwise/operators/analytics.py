"""Analytics over filled rows and daily returns.

Grouped statistics are single hash aggregates.  Per-ticker scans in series
order use the month-bucketed or position-chunked scans of
:mod:`tickwise.operators.series`, so no ticker is ever held by one task.
Windows over a whole ticker are used only on tables with at most one row
per ticker and month or per ticker and year, whose size per ticker is
bounded by the calendar.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.finance import TRADING_DAYS_PER_YEAR, annualize, percent_return
from tickwise.operators.listings import attach_listing
from tickwise.operators.metrics import top_per_group
from tickwise.operators.series import (
    BUCKET,
    POSITION,
    SERIES_KEY,
    last_row_key,
    local_window,
    with_series_position,
    with_trailing_rows,
)
from tickwise.plans.locations import ensure_checkpoint_dir, saved


# -- per-period statistics ----------------------------------------------------

def volatility_by_year(returns: DataFrame, periods_per_year: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Per ticker and calendar year: return count, sample deviation and its annualized value."""
    by_year = returns.groupBy("ticker", F.year("date").alias("year")).agg(
        F.count("daily_return").alias("returns"),
        F.stddev_samp("daily_return").alias("daily_std"),
    )
    return by_year.withColumn("annualized_std", annualize("daily_std", periods_per_year))


def _period_closes(filled: DataFrame, period: Column, name: str) -> DataFrame:
    """final_close of the last row (series order) of every ticker and period."""
    return filled.groupBy("ticker", period.alias(name)).agg(
        F.max(last_row_key(F.col("final_close"))).getField("value").alias("period_close")
    )


def _period_returns(closes: DataFrame, name: str) -> DataFrame:
    # at most one row per ticker and calendar period, so the ticker window is bounded
    w = Window.partitionBy("ticker").orderBy(name)
    return closes.withColumn("_base", F.lag("period_close").over(w)).withColumn(
        "period_return", percent_return("period_close", "_base")
    )


def monthly_returns(filled: DataFrame) -> DataFrame:
    """Month-end to month-end percent return per ticker and month with rows."""
    closes = _period_closes(filled, F.trunc("date", "month"), "month")
    return _period_returns(closes, "month").select(
        "ticker", "month", F.col("period_close").alias("month_close"), F.col("period_return").alias("monthly_return")
    )


def yearly_returns(filled: DataFrame) -> DataFrame:
    """Year-end to year-end percent return per ticker and year with rows."""
    closes = _period_closes(filled, F.year("date"), "year")
    return _period_returns(closes, "year").select(
        "ticker", "year", F.col("period_close").alias("year_close"), F.col("period_return").alias("yearly_return")
    )


def cross_sectional_dispersion(returns: DataFrame) -> DataFrame:
    """Per date: number of returns, their mean and their sample deviation."""
    return returns.groupBy("date").agg(
        F.count("daily_return").alias("returns"),
        F.avg("daily_return").alias("average_return"),
        F.stddev_samp("daily_return").alias("dispersion"),
    )


def market_beta(returns: DataFrame, averages: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Per ticker, the least-squares slope of its daily return on the date's average return.

    ``averages`` has one row per date, so its size is bounded by the
    calendar; adaptive execution broadcasts it once measured.
    """
    joined = returns.select("ticker", "date", "daily_return").join(
        averages.select("date", "average_return"), "date", "left"
    )
    both = F.col("daily_return").isNotNull() & F.col("average_return").isNotNull()
    x = F.when(both, F.col("average_return"))
    y = F.when(both, F.col("daily_return"))
    stats = joined.groupBy("ticker").agg(
        F.count(x).alias("pairs"),
        F.covar_samp(x, y).alias("_cov"),
        F.var_samp(x).alias("_var"),
    )
    beta = F.when((F.col("pairs") >= min_pairs) & (F.col("_var") != 0), F.col("_cov") / F.col("_var"))
    return stats.select("ticker", "pairs", beta.alias("beta"))


# -- rankings -----------------------------------------------------------------

def top_daily_gainers(returns: DataFrame, k: int = 3) -> DataFrame:
    """For every date, the ``k`` rows with the highest non-NULL daily return.

    A row-number filter per date, which Spark plans as a group limit: each
    task keeps its best ``k`` rows per date before the shuffle.
    """
    priced = returns.where(F.col("daily_return").isNotNull()).select("date", "ticker", "daily_return")
    order = [F.col("daily_return").desc(), F.col("ticker").asc()]
    best = top_per_group(priced, ["date"], order, k)
    return best.select("date", F.col("rank").cast("int").alias("rank"), "ticker", "daily_return")


def most_traded_by_year(traded: DataFrame) -> DataFrame:
    """For each year, the ticker with the highest mean traded value within the year."""
    means = traded.groupBy(F.year("date").alias("year"), "ticker").agg(
        F.avg("traded_value").alias("average_traded_value")
    )
    order = [F.col("average_traded_value").desc_nulls_last(), F.col("ticker").asc()]
    return top_per_group(means, ["year"], order, 1).select("year", "ticker", "average_traded_value")


def most_volatile_by_exchange(rows: DataFrame, periods_per_year: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """For each venue, the ticker with the highest annualized deviation of daily returns."""
    dev = (
        rows.where(F.col("exchange").isNotNull())
        .groupBy("exchange", "ticker")
        .agg(F.stddev_samp("daily_return").alias("_std"))
        .withColumn("annualized_std", annualize("_std", periods_per_year))
    )
    order = [F.col("annualized_std").desc_nulls_last(), F.col("ticker").asc()]
    return top_per_group(dev, ["exchange"], order, 1).select("exchange", "ticker", "annualized_std")


# -- grouped by venue and sector ----------------------------------------------

def average_return_by(rows: DataFrame, group: str) -> DataFrame:
    """Mean daily return and distinct tickers per (group, date); NULL group kept."""
    return rows.groupBy(group, "date").agg(
        F.avg("daily_return").alias("average_return"),
        F.count_distinct("ticker").alias("tickers"),
    )


def traded_value_by_exchange(rows: DataFrame) -> DataFrame:
    """Total traded value and priced rows per (exchange, date)."""
    return rows.groupBy("exchange", "date").agg(
        F.sum("traded_value").alias("total_traded_value"),
        F.count("traded_value").alias("priced_rows"),
    )


# -- scans in series order ------------------------------------------------------

def max_drawdown(filled: DataFrame, key: str = SERIES_KEY) -> DataFrame:
    """Per ticker, the largest percent fall of final_close from a running peak.

    The running peak is a running maximum inside each month combined with
    the maximum of all earlier months, so the scan stays split by month.
    """
    running = F.max("final_close").over(local_window(key).rowsBetween(Window.unboundedPreceding, 0))
    rows = filled.withColumn("_local_peak", running)
    month_peak = filled.groupBy(key, BUCKET).agg(F.max("final_close").alias("_m"))
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = month_peak.select(key, BUCKET, F.max("_m").over(earlier).alias("_carry"))
    peak = F.greatest(F.col("_local_peak"), F.col("_carry"))
    joined = rows.join(carry, [key, BUCKET], "left").withColumn("_peak", peak)
    drawdown = F.when(
        F.col("_peak") > 0, (F.col("_peak") - F.col("final_close")) * F.lit(100.0) / F.col("_peak")
    )
    return joined.groupBy(key).agg(F.max(drawdown).alias("max_drawdown"))


def rolling_volatility(returns: DataFrame, rows: int = 30, periods_per_year: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Annualized sample deviation of daily returns over each row and the rows - 1 before it."""
    out = with_trailing_rows(
        returns,
        rows,
        {"returns_in_window": F.count("daily_return"), "_std": F.stddev_samp("daily_return")},
    )
    return out.select(
        "ticker",
        "date",
        F.col("returns_in_window").cast("int").alias("returns_in_window"),
        annualize("_std", periods_per_year).alias("rolling_std"),
    )


EWMA_CHUNK = 2048


def ewma_volatility(
    returns: DataFrame,
    decay: float = 0.94,
    periods_per_year: int = TRADING_DAYS_PER_YEAR,
    key: str = SERIES_KEY,
) -> DataFrame:
    """Exponentially weighted volatility of each ticker's non-NULL returns, row by row.

    v1 = r1^2 and vk = decay * v(k-1) + (1 - decay) * rk^2; the result is
    sqrt(vk * periods_per_year).  The recursion is linear, so it is computed
    as a parallel scan: the returns are numbered and cut into chunks; inside
    a chunk every state relative to a zero start is a running sum of
    positive weighted terms (exact, no cancellation); each chunk is then an
    affine map v -> a * v + b, and the maps of all earlier chunks are
    composed by a doubling scan over the small per-chunk table, whose
    number of passes grows with the logarithm of the longest series.
    """
    d = float(decay)
    ln_d = math.log(d)
    r = returns.where(F.col("daily_return").isNotNull()).select(
        key, "date", "close", "volume", "prev_date", "prev_close", "daily_return", BUCKET
    )
    # stored once, as the chunk maps and the rows themselves both start from here
    positioned = saved(with_series_position(r, key).select(key, "date", "daily_return", POSITION), "numbered-returns")
    chunk = F.floor((F.col(POSITION) - 1) / EWMA_CHUNK)
    step = (F.col(POSITION) - 1) % EWMA_CHUNK + 1
    sq = F.col("daily_return") * F.col("daily_return")
    rows = positioned.withColumns({"_chunk": chunk, "_j": step, "_sq": sq})
    upto = Window.partitionBy(key, "_chunk").orderBy(POSITION).rowsBetween(Window.unboundedPreceding, 0)
    weighted = F.lit(1.0 - d) * F.exp(-F.col("_j") * F.lit(ln_d)) * F.col("_sq")
    rows = rows.withColumn("_local", F.exp(F.col("_j") * F.lit(ln_d)) * F.sum(weighted).over(upto))
    # the per-chunk maps feed a few scan passes, each of which cuts their lineage
    ensure_checkpoint_dir(returns.sparkSession)

    # each chunk as an affine map of the state entering it: a = d^m, b = local end state
    maps = rows.groupBy(key, "_chunk").agg(
        F.max(F.struct(POSITION, "_local")).getField("_local").alias("_b"),
        F.count(F.lit(1)).alias("_m"),
        F.min(F.struct(POSITION, "_sq")).getField("_sq").alias("_first_sq"),
    ).withColumn("_a", F.exp(F.col("_m") * F.lit(ln_d))).checkpoint()
    passes = _doubling_passes(maps)
    scanned = maps.select(key, "_chunk", "_a", "_b")
    shift = 1
    for _ in range(passes):
        earlier = scanned.select(
            key, (F.col("_chunk") + shift).alias("_chunk"), F.col("_a").alias("_ea"), F.col("_b").alias("_eb")
        )
        scanned = scanned.join(earlier, [key, "_chunk"], "left").select(
            key,
            "_chunk",
            (F.col("_a") * F.coalesce("_ea", F.lit(1.0))).alias("_a"),
            (F.col("_a") * F.coalesce("_eb", F.lit(0.0)) + F.col("_b")).alias("_b"),
        ).checkpoint()
        shift *= 2
    # state entering chunk c = composed map of chunks 0..c-1 applied to v0 = r1^2
    first_sq = maps.where(F.col("_chunk") == 0).select(key, F.col("_first_sq").alias("_v0"))
    entering = scanned.select(
        key, (F.col("_chunk") + 1).alias("_chunk"), F.col("_a").alias("_pa"), F.col("_b").alias("_pb")
    )
    out = rows.join(entering, [key, "_chunk"], "left").join(first_sq, key, "left")
    start = F.coalesce(F.col("_pa") * F.col("_v0") + F.col("_pb"), F.col("_v0"))
    variance = F.exp(F.col("_j") * F.lit(ln_d)) * start + F.col("_local")
    return out.select(
        key,
        "date",
        "daily_return",
        (F.sqrt(variance) * F.lit(math.sqrt(periods_per_year))).alias("ewma_vol"),
    )


def _doubling_passes(maps: DataFrame) -> int:
    """Passes a doubling scan needs to cover the longest series: ceil(log2(chunks))."""
    most = maps.agg(F.max("_chunk")).first()[0]
    chunks = 1 if most is None else int(most) + 1
    return max(0, math.ceil(math.log2(chunks))) if chunks > 1 else 0


def fill_run_lengths(filled_keep: DataFrame, key: str = SERIES_KEY) -> DataFrame:
    """Per ticker: filled rows kept, how many are carried forward, the longest run, rows dropped.

    ``filled_keep`` is the fill with leading rows kept (final_close NULL).
    Runs are measured between consecutive priced rows by their positions in
    series order, so the scan stays split by month.
    """
    positioned = with_series_position(filled_keep, key)
    counts = positioned.groupBy(key).agg(
        F.count("final_close").alias("rows"),
        F.count(F.when(F.col("close").isNull() & F.col("final_close").isNotNull(), F.lit(1))).alias("filled_rows"),
        F.count(F.when(F.col("final_close").isNull(), F.lit(1))).alias("dropped_rows"),
        F.max(POSITION).alias("_last_pos"),
        F.max(F.when(F.col("close").isNotNull(), F.col(POSITION))).alias("_last_priced"),
    )
    priced = positioned.where(F.col("close").isNotNull()).select(key, BUCKET, POSITION)
    before = Window.partitionBy(key, BUCKET).orderBy(POSITION).rowsBetween(Window.unboundedPreceding, -1)
    month_last = priced.groupBy(key, BUCKET).agg(F.max(POSITION).alias("_m"))
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = month_last.select(key, BUCKET, F.max("_m").over(earlier).alias("_carry"))
    gaps = (
        priced.withColumn("_local_prev", F.max(POSITION).over(before))
        .join(carry, [key, BUCKET], "left")
        .groupBy(key)
        .agg(F.max(F.col(POSITION) - F.coalesce("_local_prev", "_carry") - 1).alias("_inner"))
    )
    tail = F.col("_last_pos") - F.col("_last_priced")
    longest = F.greatest(F.coalesce("_inner", F.lit(0)), F.coalesce(tail, F.lit(0)), F.lit(0))
    return counts.join(gaps, key, "left").select(
        key,
        "rows",
        "filled_rows",
        longest.cast("long").alias("longest_run"),
        "dropped_rows",
    )


# -- approximate statistics ---------------------------------------------------

def approx_median_daily_return(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date: the exact number of returns and an approximate median.

    Spark's percentile sketch has a rank error of at most n / accuracy and
    merges per-task sketches, so a date's returns are never gathered in one
    place.
    """
    priced = returns.where(F.col("daily_return").isNotNull())
    return priced.groupBy("date").agg(
        F.count(F.lit(1)).alias("returns"),
        F.percentile_approx("daily_return", 0.5, accuracy).alias("median_return"),
    )


def approx_distinct_tickers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: the approximate number of distinct ticker texts (HyperLogLog++)."""
    return clean.groupBy("date").agg(F.approx_count_distinct("ticker", rsd).alias("distinct_tickers"))


# -- splits -----------------------------------------------------------------------

SPLIT_FACTORS = (2, 3, 4, 5, 10)


def split_candidates(filled: DataFrame, current: DataFrame, calendar: DataFrame, tolerance: float = 0.03) -> DataFrame:
    """Priced rows whose close moved to about 1/f or f times that of the session before, f in 2, 3, 4, 5, 10.

    Prices are not adjusted for splits, so a split shows as a one-day fall
    to a half, a third and so on (a reverse split as a rise by the same
    factors).  Moves within a date, or with a session of the ticker's venue in
    between, are no such signs; without a listing in ``current`` the sessions of
    all venues count.  A row qualifies when close * f / prev_close, or
    close / (f * prev_close) for a reverse split, lies within ``tolerance`` of 1;
    both closes must be positive.
    """
    ratio = F.try_divide("close", "prev_close")
    splits = [F.when(F.abs(ratio * f - 1) <= tolerance, F.lit(f)) for f in SPLIT_FACTORS]
    reverse_splits = [F.when(F.abs(ratio / f - 1) <= tolerance, F.lit(f)) for f in SPLIT_FACTORS]
    factor = F.coalesce(*splits, *reverse_splits)
    kind = F.when(factor.isNotNull(), F.when(ratio < 1, F.lit("split")).otherwise("reverse"))
    priced = filled.where("close > 0 and prev_close > 0 and prev_date < date")
    moves = priced.select(
        "ticker", "date", "prev_date", "prev_close", "close", ratio.alias("ratio"), kind.alias("kind"), factor.alias("factor")
    ).where(F.col("kind").isNotNull())

    # few moves are left: the days between their dates are looked up in the calendar
    apart = moves.where("date_diff(date, prev_date) > 1").select("ticker", "date", "prev_date").distinct()
    days = F.explode(F.sequence(F.date_add("prev_date", 1), F.date_sub("date", 1))).alias("cal_date")
    days = attach_listing(apart, current).select("ticker", "date", "prev_date", "exchange", days)
    sessions = calendar.where("is_session").select(F.col("exchange").alias("venue"), F.col("cal_date").alias("session"))
    same_venue = F.col("exchange").isNull() | (F.col("exchange") == F.col("venue"))
    missed = days.join(sessions, (F.col("cal_date") == F.col("session")) & same_venue, "left_semi")
    return moves.join(missed.select("ticker", "date", "prev_date").distinct(), ["ticker", "date", "prev_date"], "left_anti").select(
        *moves.columns
    )
