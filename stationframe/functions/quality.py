"""Predicates that decide which observations an analysis may use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationframe.sources.schemas import TEMPERATURE_ELEMENTS


def passed_quality(flag: str = "q_flag") -> Column:
    """True when the quality flag is absent. Any flag, even ``''`` or ``' '``, fails."""
    return F.col(flag).isNull()


def is_element(elements: Sequence[str] = TEMPERATURE_ELEMENTS, col: str = "element") -> Column:
    """Exact, case- and space-sensitive membership test; NULL elements fail.

    A NULL element yields NULL, which filters and conditional counts treat as
    false; the plain ``IN`` is kept so that it is pushed down to the file scan.
    """
    return F.col(col).isin(*elements)


def good_observation(
    elements: Sequence[str] = TEMPERATURE_ELEMENTS, flag: str = "q_flag", col: str = "element"
) -> Column:
    """Quality-passed rows of the wanted elements."""
    return passed_quality(flag) & is_element(elements, col)


def loosely_element(
    elements: Sequence[str] = TEMPERATURE_ELEMENTS, col: str = "element"
) -> Column:
    """Membership after trimming and upper-casing: the rows that were meant as ``elements``."""
    return F.upper(F.trim(F.col(col))).isin(*elements)
