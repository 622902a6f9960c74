"""Readers for delivered price lines, listings and the trading calendar."""

from tickwise.sources.tables import (
    load_calendar,
    load_listings,
    load_price_rows,
    table_path,
)
from tickwise.sources.price_lines import price_line_columns, read_price_files

__all__ = [
    "load_calendar",
    "load_listings",
    "load_price_rows",
    "table_path",
    "price_line_columns",
    "read_price_files",
]
