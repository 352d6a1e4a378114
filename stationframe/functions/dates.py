"""Calendar expressions over the compact ``yyyyMMdd`` day text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted shape of a day: exactly eight digits.
COMPACT_DATE_PATTERN = r"^[0-9]{8}$"
COMPACT_DATE_FORMAT = "yyyyMMdd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_date(c: str | Column = "date_int") -> Column:
    """Calendar date of ``yyyyMMdd`` text; NULL for anything else.

    Eight digits naming a real day parse (``20240229``); impossible days
    (``20230229``, ``20241301``), other shapes (``2024-03-05``, ``2024031``),
    empty text and NULL give NULL. ``try_to_date`` keeps this NULL-safe under
    ANSI mode, and the digit test keeps the parse strict and one-to-one, so that
    grouping by the text and grouping by the parsed date form the same groups.
    """
    text = _col(c)
    return F.when(
        text.rlike(COMPACT_DATE_PATTERN), F.try_to_date(text, COMPACT_DATE_FORMAT)
    )


def month_of(c: str | Column = "date") -> Column:
    """Month number, 1 to 12."""
    return F.month(_col(c))


def day_of_year(c: str | Column = "date") -> Column:
    """Day of the year, 1 for 1 January up to 366 for 31 December of a leap year."""
    return F.dayofyear(_col(c))
