"""Tolerant parsers for the text columns of delivered price lines.

Vendors write dates and numbers in several ways and sometimes write junk.
These expressions never raise, whatever the session's ANSI setting: a value
that does not follow the accepted layout becomes NULL, so cleaning can count
and drop it instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First run of non-blank characters: surrounding white space goes, and so
# does anything after the first inner space (a close time such as "16:00").
DATE_TOKEN_PATTERN = r"^\s*(\S*)"
# Month/day/four-digit year with one- or two-digit month and day.
DATE_LAYOUT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DATE_FORMAT = "M/d/yyyy"
# A plain decimal number: optional sign, digits with an optional point or a
# leading point, optional exponent, optional surrounding white space.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_token(text: str | Column) -> Column:
    """The part of a date text that is parsed: trimmed, cut at the first space."""
    return F.regexp_extract(_col(text), DATE_TOKEN_PATTERN, 1)


def parse_trade_date(text: str | Column) -> Column:
    """Parse a trading day written month/day/year; NULL when unusable.

    Impossible days (2/30/2021), ISO dates, two-digit years, words, empty
    text and NULL all give NULL.
    """
    token = date_token(text)
    return F.when(token.rlike(DATE_LAYOUT_PATTERN), F.try_to_date(token, DATE_FORMAT))


def parse_number(text: str | Column) -> Column:
    """Parse decimal text as a double; NULL for junk, NaN and infinities.

    Exponents and surrounding spaces are accepted, zero and negative numbers
    are kept.  Doubles keep volumes above 2**24 exact.
    """
    core = F.regexp_extract(_col(text), NUMBER_PATTERN, 1)
    value = core.try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def text_present(text: str | Column) -> Column:
    """True when a text value is neither NULL nor empty."""
    c = _col(text)
    return c.isNotNull() & (c != F.lit(""))
