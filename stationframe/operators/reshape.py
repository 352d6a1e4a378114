"""Tall-to-wide reshaping of element observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.functions.values import TENTHS_DIVISOR

# The session setting that bounds how many values a pivot may discover.
MAX_VALUES_SETTING = "spark.sql.pivotMaxValues"
# Rows that a task groups at once.
ROWS_PER_TASK = 1_000_000


def spread_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal the rows to tasks by ``keys``, about ``ROWS_PER_TASK`` to each.

    An aggregation by these keys then holds a bounded number of groups in memory, however many
    rows a file has and however well they are compressed. It needs no other shuffle.
    """
    return df.repartition(df.count() // ROWS_PER_TASK + 1, *keys)


def pivot_mean(
    df: DataFrame,
    keys: Sequence[str],
    elements: Sequence[str],
    pivot: str = "element",
    value: str = "value",
    divisor: float | None = TENTHS_DIVISOR,
) -> DataFrame:
    """One row per ``keys`` group and one double column per element.

    Each cell is the mean of the non-NULL ``value`` of the group's rows of that
    element, repeats included, divided by ``divisor`` (NULL when there is none).
    Averaging the stored integers before scaling keeps equal temperatures equal.
    The explicit element list plans one partially aggregated shuffle on ``keys``
    and no discovery job, and every listed column exists even if no row has it.
    """
    cells = []
    for element in elements:
        mean = F.avg(F.when(F.col(pivot) == F.lit(element), F.col(value)))
        if divisor is not None:
            mean = mean / F.lit(float(divisor))
        cells.append(mean.alias(element))
    return df.groupBy(*keys).agg(*cells)


def discover_elements(df: DataFrame, pivot: str = "element") -> list[str]:
    """Distinct non-NULL pivot values in sorted order.

    Only the distinct codes reach the driver. More than ``spark.sql.pivotMaxValues`` are
    refused, as by Spark's own pivot.
    """
    most = int(df.sparkSession.conf.get(MAX_VALUES_SETTING))
    codes = df.where(F.col(pivot).isNotNull()).select(pivot).distinct()
    found = codes.orderBy(pivot).limit(most + 1).collect()
    if len(found) > most:
        raise ValueError(f"more than {most} distinct values of {pivot!r} ({MAX_VALUES_SETTING})")
    return [row[0] for row in found]


def column_names(codes: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """A column name for each code that no other one equals when case is ignored.

    A code keeps its own text if it can; otherwise ``_2``, ``_3`` and so on is added.
    """
    used = {name.lower() for name in taken} | {code.lower() for code in codes}
    free = {code.lower() for code in codes} - {name.lower() for name in taken}
    names = []
    for code in codes:
        name, n = code, 1
        while code.lower() not in free and name.lower() in used:
            n += 1
            name = f"{code}_{n}"
        free.discard(name.lower())
        used.add(name.lower())
        names.append(name)
    return names


def pivot_discovered(
    df: DataFrame,
    keys: Sequence[str],
    pivot: str = "element",
    value: str = "value",
    divisor: float | None = None,
) -> DataFrame:
    """``pivot_mean`` over every element code present in the data, one column each.

    Codes are compared exactly. As column names ignore case, codes that differ only in case
    are numbered in sorted order: ``TMIN`` and ``tmin`` become ``TMIN`` and ``tmin_2``.
    """
    codes = discover_elements(df, pivot)
    wide = pivot_mean(spread_by(df, keys), keys, codes, pivot, value, divisor)
    return wide.toDF(*keys, *column_names(codes, keys))
