"""Calendar helpers for monthly series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December, for month-name lookups.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def quarter_of_month(m: Column | str) -> Column:
    """floor((month - 1) / 3) + 1, kept as int; month 13 gives 5."""
    return (F.floor((_col(m) - 1) / 3) + 1).cast("int")


def year_month_label(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyy-MM")


def long_month_label(d: Column | str) -> Column:
    return F.date_format(_col(d), "MMMM yyyy")


def short_month_label(d: Column | str) -> Column:
    return F.date_format(_col(d), "MMM")


def month_number_of_name(name: Column | str) -> Column:
    """Position (1-12) of an English month name; 0 when it is not one."""
    return F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(name)).cast("int")


def short_month_of_number(m: Column | str) -> Column:
    """Three-letter English abbreviation of a month number 1-12, NULL otherwise."""
    names = F.array(*[F.lit(n[:3]) for n in MONTH_NAMES])
    return F.try_element_at(names, _col(m).cast("int"))
