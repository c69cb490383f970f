"""Parsing raw text fields into typed values.

Raw quotes arrive as text. A price is a number only when, after trimming
spaces, it is a plain decimal: optional sign, digits with an optional
fraction, and an optional exponent. Everything else ('NA', 'NaN', '1,450',
'1450d', 'Rs 1200', '0..5', '1e', empty) is missing. Dates are valid only as
an existing calendar day written YYYY-MM-DD.

All helpers return Columns built from built-in expressions, so they stay in
whole-stage codegen and never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: sign, digits, optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Date written as four-digit year, two-digit month and two-digit day.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Texts counted as missing values when profiling raw sources (exact match).
MISSING_TEXTS = ["", "NA", "N/A", "#N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to double; anything but a plain decimal becomes NULL (never NaN or infinite)."""
    t = F.trim(_col(c))
    number = t.try_cast("double")
    return F.when(t.rlike(PLAIN_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_iso_date(c: Column | str) -> Column:
    """Text to date; NULL unless an existing calendar day written YYYY-MM-DD."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def is_missing_text(c: Column | str) -> Column:
    """True when the raw value is NULL or one of the missing-value texts."""
    t = _col(c)
    return t.isNull() | t.isin(*MISSING_TEXTS)
