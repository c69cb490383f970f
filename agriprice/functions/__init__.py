"""Column-level helpers built from Spark's built-in expressions."""

from agriprice.functions.calendar import (
    MONTH_NAMES,
    long_month_label,
    month_number_of_name,
    month_start,
    quarter_of_month,
    short_month_label,
    short_month_of_number,
    year_month_label,
)
from agriprice.functions.names import base_commodity, commodity_category, commodity_slug
from agriprice.functions.parse import is_missing_text, parse_iso_date, parse_number

__all__ = [
    "MONTH_NAMES",
    "base_commodity",
    "commodity_category",
    "commodity_slug",
    "is_missing_text",
    "long_month_label",
    "month_number_of_name",
    "month_start",
    "parse_iso_date",
    "parse_number",
    "quarter_of_month",
    "short_month_label",
    "short_month_of_number",
    "year_month_label",
]
