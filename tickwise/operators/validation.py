"""Validation reports over delivered price lines.

Every report is one pass of built-in expressions and, where it groups, one
hash aggregate whose partial counts are combined map-side before the
shuffle, so a busy venue or file costs no more than a quiet one.  Reports
that must not count a twice-delivered file twice start from
:func:`dedupe_price_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.finance import percent_return
from tickwise.functions.parsing import parse_number, parse_trade_date, text_present
from tickwise.operators.cleaning import ticker_present

LINE_KEY = ("source_file", "line_no")


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def dedupe_price_lines(lines: DataFrame) -> DataFrame:
    """One copy of every (source_file, line_no); all columns unchanged.

    Copies of a line are identical, so which one survives does not matter.
    Lines are dealt by their key before any are compared.  Comparing means
    sorting whole lines, and a task that reads would have to sort all of its
    part of a file, which is many times larger in memory than on disk.
    """
    return lines.repartition(*LINE_KEY).dropDuplicates(list(reversed(LINE_KEY)))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """(source_file, line_no, copies) of every line present more than once."""
    return (
        lines.groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def price_quality_by_exchange(lines: DataFrame) -> DataFrame:
    """Per venue: lines, rejected, missing and zero closes, missing volumes, tickers, date range.

    Counts after ``rejected`` are over accepted lines only; tickers are
    distinct exact texts.
    """
    date = parse_trade_date("date")
    ticker = F.when(ticker_present("ticker"), F.col("ticker"))
    accepted = date.isNotNull() & ticker.isNotNull()
    typed = lines.select(
        "exchange",
        accepted.alias("_ok"),
        date.alias("_date"),
        F.when(accepted, ticker).alias("_ticker"),
        parse_number("close").alias("_close"),
        parse_number("volume").alias("_volume"),
    )
    ok = F.col("_ok")
    return typed.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(~ok).alias("rejected"),
        _count_if(ok & F.col("_close").isNull()).alias("missing_close"),
        _count_if(ok & (F.col("_close") == 0)).alias("zero_close"),
        _count_if(ok & F.col("_volume").isNull()).alias("null_volume"),
        F.count_distinct("_ticker").alias("tickers"),
        F.min(F.when(ok, F.col("_date"))).alias("first_date"),
        F.max(F.when(ok, F.col("_date"))).alias("last_date"),
    )


def close_parse_failures(lines: DataFrame) -> DataFrame:
    """Distinct close texts that are present but not a usable price, with counts."""
    bad = lines.where(F.col("close").isNotNull() & parse_number("close").isNull())
    return bad.groupBy(F.col("close").alias("close_text")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("exchange").alias("exchanges"),
    )


def date_parse_failures_by_file(lines: DataFrame) -> DataFrame:
    """Per file, lines whose date text is present but unreadable, with the text range."""
    bad = lines.where(text_present("date") & parse_trade_date("date").isNull())
    return bad.groupBy("source_file").agg(
        F.min("exchange").alias("exchange"),
        F.count(F.lit(1)).alias("failed_lines"),
        F.min("date").alias("min_text"),
        F.max("date").alias("max_text"),
    ).select("source_file", "exchange", "failed_lines", "min_text", "max_text")


def duplicate_price_keys(clean: DataFrame) -> DataFrame:
    """(ticker, date) keys on more than one cleaned line, with distinct closes and volumes."""
    return (
        clean.groupBy("ticker", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("close").alias("distinct_closes"),
            F.count_distinct("volume").alias("distinct_volumes"),
        )
        .where(F.col("rows") > 1)
    )


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def late_lines(clean_lines: DataFrame, max_days: int = 3) -> DataFrame:
    """Accepted lines delivered more than ``max_days`` after their trading date.

    ``clean_lines`` carries source_file, line_no, exchange and received_at
    beside the cleaned columns.  Lateness is the UTC date of delivery minus
    the trading date, in days.
    """
    late = clean_lines.withColumn("lateness_days", F.datediff(utc_day("received_at"), F.col("date")))
    return late.where(F.col("lateness_days") > max_days).select(
        "source_file", "line_no", "exchange", "ticker", "date", "received_at", "lateness_days"
    )


def ohlc_inconsistencies(lines: DataFrame) -> DataFrame:
    """Accepted lines whose four prices contradict each other.

    All four parsed prices must be present; the line is reported when
    low > high, or open or close lies outside [low, high].
    """
    typed = lines.select(
        "source_file",
        "line_no",
        F.when(ticker_present("ticker"), F.col("ticker")).alias("ticker"),
        parse_trade_date("date").alias("date"),
        parse_number("open").alias("open"),
        parse_number("high").alias("high"),
        parse_number("low").alias("low"),
        parse_number("close").alias("close"),
    )
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    present = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    contradict = (lo > h) | (o < lo) | (o > h) | (c < lo) | (c > h)
    accepted = F.col("date").isNotNull() & F.col("ticker").isNotNull()
    return typed.where(accepted & present & contradict)


def restated_price_changes(clean_lines: DataFrame) -> DataFrame:
    """Per (ticker, date) delivered with differing closes: first and last close and the change.

    ``clean_lines`` are deduplicated accepted lines with received_at,
    source_file and line_no.  Delivery order is received_at, source_file,
    line_no; the first and last versions are the minimum and maximum of a
    struct led by that order, so no per-key sort is needed.
    """
    priced = clean_lines.where(F.col("close").isNotNull())
    version = F.struct("received_at", "source_file", "line_no", "close")
    per_key = priced.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("close").alias("_closes"),
        F.min(version).getField("close").alias("first_close"),
        F.max(version).getField("close").alias("last_close"),
    )
    change = percent_return("last_close", "first_close")
    return per_key.where(F.col("_closes") > 1).select(
        "ticker", "date", "versions", "first_close", "last_close", change.alias("change_pct")
    )


# Per-ticker coverage of the cleaned lines, stated in Spark SQL over a DataFrame argument.
PRICE_COVERAGE_SQL = """
SELECT ticker,
       count(*) AS lines,
       count(close) AS priced_lines,
       count(DISTINCT date) AS dates,
       min(date) AS first_date,
       max(date) AS last_date
FROM {clean}
GROUP BY ticker
"""


def price_coverage_by_ticker(clean: DataFrame) -> DataFrame:
    """Per ticker: lines, lines with a price, distinct dates and the date range.

    Written as SQL with the cleaned frame passed as a parameter, so no view
    name is registered in the session.
    """
    return clean.sparkSession.sql(PRICE_COVERAGE_SQL, clean=clean)
