"""Financial arithmetic as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS_PER_YEAR = 252


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_return(current: str | Column, base: str | Column) -> Column:
    """(current - base) * (100 / base), in percent; NULL for a NULL or zero base.

    The order of operations is fixed so that results are reproducible
    bit for bit across engines.
    """
    base_c = _col(base)
    return (_col(current) - base_c) * F.try_divide(F.lit(100.0), F.when(base_c != 0, base_c))


def annualize(daily_std: str | Column, periods_per_year: int = TRADING_DAYS_PER_YEAR) -> Column:
    """Scale a per-period standard deviation to a yearly one by sqrt(periods)."""
    return _col(daily_std) * F.lit(math.sqrt(periods_per_year))
