"""Unit conversion, derived means and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Temperatures and precipitation are stored in tenths of their unit.
TENTHS_DIVISOR = 10.0

# A field holding a 32-bit integer: optional sign, then digits (range checked by cast).
SIGNED_DIGITS_PATTERN = r"^[+-]?[0-9]+$"
# The stricter shape a clean feed line uses: optional minus sign, then digits.
MINUS_DIGITS_PATTERN = r"^-?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale_tenths(c: str | Column = "value", divisor: float = TENTHS_DIVISOR) -> Column:
    """Value stored in tenths as a double in whole units; NULL stays NULL."""
    return _col(c).cast("double") / F.lit(float(divisor))


def pair_mean(a: str | Column, b: str | Column) -> Column:
    """Mean of a morning and an afternoon reading, as a double.

    NULL if either input is NULL and NaN if either is NaN. Inputs are widened to
    double first, so integer readings never overflow and string inputs that are
    not numbers become NULL instead of failing under ANSI mode.
    """
    return (_col(a).try_cast("double") + _col(b).try_cast("double")) / F.lit(2.0)


def binary_label(c: str | Column = "RainTomorrow", positive: str = "Yes") -> Column:
    """1 when the answer is exactly ``positive``, else 0 (NULL and other spellings too)."""
    return F.when(_col(c) == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def int32_or_null(c: str | Column, pattern: str = SIGNED_DIGITS_PATTERN) -> Column:
    """Integer text as a 32-bit int; NULL for other text, spaces or out-of-range numbers."""
    text = _col(c)
    return F.when(text.rlike(pattern), text.try_cast("int"))


def is_int32_text(c: str | Column, pattern: str = MINUS_DIGITS_PATTERN) -> Column:
    """True when the text is an optional minus sign and digits within the 32-bit range."""
    text = _col(c)
    return F.coalesce(text.rlike(pattern) & text.try_cast("int").isNotNull(), F.lit(False))
