"""Column expressions shared by the operators (all built-in Spark functions)."""

from ledgerlens.functions.common import (
    GIB,
    MIB,
    AnalysisWindow,
    as_of_range,
    fx_to_usd,
    normalize_text,
    preview,
    round_half_up,
    size_rate,
    strip_ascii_space,
    week_start,
)

__all__ = [
    "GIB",
    "MIB",
    "AnalysisWindow",
    "as_of_range",
    "fx_to_usd",
    "normalize_text",
    "preview",
    "round_half_up",
    "size_rate",
    "strip_ascii_space",
    "week_start",
]
