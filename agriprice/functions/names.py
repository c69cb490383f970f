"""Commodity name forms: model slug, base name and category.

Names are compared exactly as given; these helpers never trim or fold case
except where a form is defined that way (the base name is trimmed).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category rules, first match wins (case-sensitive):
#   exact names -> 'Food Grain' / 'Vegetable'; substrings -> 'Pulse' / 'Oil'.
FOOD_GRAINS = ["Rice", "Wheat"]
VEGETABLES = ["Potatoes", "Onions", "Tomatoes"]
PULSE_MARKERS = ["Lentils", "Chickpeas"]
OIL_MARKER = "Oil"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def commodity_slug(c: Column | str) -> Column:
    """Lower-case, each space to '_', brackets removed, nothing trimmed.

    'Oil (Groundnut)' -> 'oil_groundnut'; ' Onions' -> '_onions'.
    """
    return F.translate(F.lower(_col(c)), " ()", "_")


def base_commodity(c: Column | str) -> Column:
    """Text before the first '(' with surrounding spaces trimmed: 'Oil (Groundnut)' -> 'Oil'."""
    return F.trim(F.substring_index(_col(c), "(", 1))


def commodity_category(c: Column | str, with_oil: bool = True) -> Column:
    """Commodity group used by the leaderboards ('Food Grain', 'Vegetable', 'Pulse', 'Oil', 'Other')."""
    name = _col(c)
    pulse = F.lit(False)
    for marker in PULSE_MARKERS:
        pulse = pulse | name.contains(marker)
    expr = (
        F.when(name.isin(*FOOD_GRAINS), F.lit("Food Grain"))
        .when(name.isin(*VEGETABLES), F.lit("Vegetable"))
        .when(pulse, F.lit("Pulse"))
    )
    if with_oil:
        expr = expr.when(name.contains(OIL_MARKER), F.lit("Oil"))
    return expr.otherwise(F.lit("Other"))
