"""Column functions: parsing, text cleanup, flags, labels and classes."""

from casetally.functions.scalar import (
    compare_to_baseline,
    contains_flag,
    format_measure,
    log_measure,
    parse_date,
    safe_ratio,
    split_token,
    stepped_bin,
    strip_text,
)

__all__ = [
    "compare_to_baseline",
    "contains_flag",
    "format_measure",
    "log_measure",
    "parse_date",
    "safe_ratio",
    "split_token",
    "stepped_bin",
    "strip_text",
]
