"""Scalar column functions.

Every function takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so they stay inside whole-stage code generation and
are safe under ANSI mode: none of them raises on bad input rows except
``parse_date(..., strict=True)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Date text layouts accepted by parse_date, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "yyyyMMdd", "M/d/yy", "M/d/yyyy", "'d_'yyyy_MM_dd")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: ColumnOrName, formats: Sequence[str] = DATE_FORMATS, strict: bool = False) -> Column:
    """Date text (or a ``yyyyMMdd`` number) to a date, trying each layout in turn.

    Unparsable values give null; with ``strict`` they raise instead.
    """
    text = _col(c).cast("string")
    parsed = F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])
    if strict:
        return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(F.concat(F.lit("unparsable date: "), text))).cast("date"))
    return parsed


def contains_flag(c: ColumnOrName, text: str = ",") -> Column:
    """1 if the value contains ``text``, else 0; null counts as 0."""
    return F.when(_col(c).contains(text), F.lit(1)).otherwise(F.lit(0)).cast("int")


def split_token(c: ColumnOrName, sep: str = ",", index: int = 1) -> Column:
    """The token at ``index`` (0-based) after splitting on ``sep``; null if there is none."""
    return F.get(F.split(_col(c), sep), index)


def strip_text(c: ColumnOrName) -> Column:
    """Removes surrounding white space, tabs and line ends included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def log_measure(c: ColumnOrName) -> Column:
    """Base-10 logarithm; null for zero, negative or null values."""
    value = _col(c)
    return F.when(value > 0, F.log10(value.cast("double")))


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, null when the divisor is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def format_measure(c: ColumnOrName, style: str) -> Column:
    """Display label of a number.

    ``count``: comma thousands separators, no decimals (``12,345``).
    ``percent1`` / ``percent0``: 100 times the value with one or no decimal and ``%``.
    ``coord``: five decimals, no grouping (``-81.12345``).
    Rounding is half away from zero; null gives null.
    """
    value = _col(c)
    if style == "count":
        return F.format_number(F.round(value.cast("decimal(38,0)"), 0), 0)
    if style in ("percent1", "percent0"):
        digits = 1 if style == "percent1" else 0
        scaled = F.round((value * 100).cast("decimal(38,10)"), digits)
        return F.concat(scaled.cast(f"decimal(38,{digits})").cast("string"), F.lit("%"))
    if style == "coord":
        return F.round(value.cast("decimal(38,10)"), 5).cast("decimal(38,5)").cast("string")
    raise ValueError(f"unknown label style: {style}")


def stepped_bin(c: ColumnOrName, lo: float, hi: float, steps: int, width: float | None = None) -> Column:
    """Class 1..steps of ``lo``-to-``hi`` split into equal steps, clamped; null stays null.

    ``width`` overrides the step width when it is stated as a rounded number.
    """
    value = _col(c)
    if width is None:
        width = (hi - lo) / steps
    raw = F.floor((value - F.lit(lo)) / F.lit(width)) + 1
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(
        F.least(F.greatest(raw, F.lit(1)), F.lit(steps)).cast("int")
    )


def compare_to_baseline(c: ColumnOrName, baseline: float = 1.0) -> tuple[Column, Column]:
    """The constant baseline and whether the value lies above it (null stays null)."""
    value = _col(c)
    return F.lit(float(baseline)), F.when(value.isNotNull(), value > F.lit(float(baseline)))
