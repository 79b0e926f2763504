"""Null-safe arithmetic and decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals with halves away from zero.

    The value goes through ``decimal(28,10)`` first, so a double such as 1.005
    rounds on its decimal text (1.01) rather than on its binary neighbour.
    A double of 1e16 or more has no decimals and stays as it is; NaN becomes NULL.
    """
    value = _col(c).cast("double")
    rounded = F.round(_col(c).try_cast("decimal(28,10)"), places).cast("double")
    return F.when((F.abs(value) >= 1e16) & ~F.isnan(value), value).otherwise(rounded)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value passes through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def safe_div(num: Column | str, den: Column | str) -> Column:
    """Division that yields NULL instead of failing on a zero divisor."""
    return F.try_divide(_col(num), _col(den))
