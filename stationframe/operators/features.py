"""Packing numeric columns into one feature value per row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble_array(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Add ``out``: the columns, in order, as an ``array<double>``.

    Like MLlib's ``VectorAssembler`` with ``handleInvalid='error'``: a NULL or NaN
    in any input fails the job instead of producing a silent gap.
    """
    values = [F.col(c).cast("double") for c in cols]
    invalid = reduce(or_, [v.isNull() | F.isnan(v) for v in values])
    return df.withColumn(
        out,
        F.when(invalid, F.raise_error(F.lit(f"NULL or NaN in feature columns {list(cols)}")))
        .otherwise(F.array(*values)),
    )


def assemble_vector(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Add ``out`` as an MLlib vector, for the MLlib estimators."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)
