"""Column expressions shared by the operators."""

from tickwise.functions.parsing import parse_number, parse_trade_date, text_present
from tickwise.functions.finance import annualize, percent_return

__all__ = ["parse_number", "parse_trade_date", "text_present", "annualize", "percent_return"]
