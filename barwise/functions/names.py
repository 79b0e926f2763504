"""Series name <-> file key conversions.

A series is landed in a file named after it: every space and '/' becomes '_'.
The load reads the identity back from the file name: every '_' becomes a
space, then every 'S P' becomes 'S&P' (left to right, non-overlapping).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_key(name: Column | str) -> Column:
    """Series name -> file key (space and '/' -> '_')."""
    return F.translate(_col(name), " /", "__")


def display_name(key: Column | str) -> Column:
    """File key -> display name ('_' -> space, then 'S P' -> 'S&P')."""
    return F.replace(F.translate(_col(key), "_", " "), F.lit("S P"), F.lit("S&P"))
