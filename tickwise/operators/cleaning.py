"""Type and validate raw price lines.

Cleaning is one projection of tolerant parsers followed by a filter, so it
fuses into the scan's whole-stage code and needs no shuffle.  A line is
rejected only when its date or ticker is missing; a missing close becomes a
gap to fill and a missing volume stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.parsing import parse_number, parse_trade_date, text_present

PRICE_COLUMNS = ("date", "ticker", "close", "volume")


def ticker_present(ticker: str | Column = "ticker") -> Column:
    """A ticker is usable when present and not empty; its text is kept exactly."""
    return text_present(ticker)


def typed_prices(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse date, close and volume of every line; the ticker stays exact text.

    ``keep`` names extra columns of ``lines`` carried through unchanged.
    The ticker is NULL when missing or empty, so a usable row is one whose
    date and ticker are both non-NULL.
    """
    return lines.select(
        *keep,
        parse_trade_date("date").alias("date"),
        F.when(ticker_present("ticker"), F.col("ticker")).alias("ticker"),
        parse_number("close").alias("close"),
        parse_number("volume").alias("volume"),
    )


def clean_prices(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed price rows that have both a date and a ticker; all others dropped.

    Repeated lines stay repeated.  Columns: ``keep``, date, ticker, close,
    volume.
    """
    typed = typed_prices(lines, keep)
    return typed.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())


def rejection_reason(date_text: str | Column = "date", ticker_text: str | Column = "ticker") -> Column:
    """'date', 'ticker' or 'both' for a rejected line, NULL for an accepted one."""
    no_date = parse_trade_date(date_text).isNull()
    no_ticker = ~ticker_present(ticker_text)
    return (
        F.when(no_date & no_ticker, F.lit("both"))
        .when(no_date, F.lit("date"))
        .when(no_ticker, F.lit("ticker"))
    )


def rejected_rows(lines: DataFrame) -> DataFrame:
    """The lines cleaning drops, with their raw date and ticker text and why.

    Together with :func:`clean_prices` every input line appears exactly once.
    """
    return (
        lines.select(
            "source_file",
            "line_no",
            F.col("date").alias("date_text"),
            F.col("ticker").alias("ticker_text"),
            rejection_reason("date", "ticker").alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def rejected_row_count(lines: DataFrame) -> DataFrame:
    """One row: lines read, lines rejected and lines kept.

    A single global aggregate: each task counts its share and only the
    partial counts move, so it costs one pass over the lines.
    """
    rejected = rejection_reason("date", "ticker").isNotNull()
    counts = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(rejected.cast("long")), F.lit(0)).cast("long").alias("rejected"),
    )
    return counts.select("lines", "rejected", (F.col("lines") - F.col("rejected")).alias("clean"))
