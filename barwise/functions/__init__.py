"""Column expressions and small DataFrame helpers used by every operator."""

from barwise.functions.numeric import nan_to_null, round_half_away, safe_div
from barwise.functions.names import display_name, file_key
from barwise.functions.windows import running, series_window, trailing

__all__ = [
    "display_name",
    "file_key",
    "nan_to_null",
    "round_half_away",
    "running",
    "safe_div",
    "series_window",
    "trailing",
]
