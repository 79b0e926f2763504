"""Window specifications over one series in date order.

All windows count rows of the series, not calendar days.  Each series is one
window partition; a series holds at most one row per calendar day, so the
largest partition is bounded by the length of the date range, not by the
size of the data.
"""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def series_window(key: str = "index_name", order: str = "date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def running(w: WindowSpec) -> WindowSpec:
    """Every row from the start of the series up to the current one."""
    return w.rowsBetween(Window.unboundedPreceding, 0)
