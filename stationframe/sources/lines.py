"""Parsing raw delivered feed lines into typed observation rows.

A delivered line is one line of a headerless comma-separated daily delta file in
the 8-field observation layout. Parsing follows what a CSV reader does with such a
line: a final carriage return, and a byte-order mark before a file's first line,
are dropped; empty and ``""`` fields are NULL, other text is kept as written, a
value that is not a 32-bit integer is NULL, missing fields are NULL and extra
fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationframe.functions.values import MINUS_DIGITS_PATTERN, int32_or_null, is_int32_text
from stationframe.sources.schemas import OBSERVATION_COLUMNS

FIELD_COUNT = len(OBSERVATION_COLUMNS)
# Java-regex forms of a final carriage return and a leading byte-order mark.
FINAL_CR = "\\r\\z"
LEADING_BOM = "^\\uFEFF"


def line_text(line: str | Column = "line") -> Column:
    """The line without a final carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, FINAL_CR, "")


def _field(fields: Column, i: int) -> Column:
    raw = F.get(fields, i)
    return F.when((raw == F.lit("")) | (raw == F.lit('""')), F.lit(None)).otherwise(raw)


def parsed_fields(
    line: str | Column = "line", first_line: Column | None = None
) -> list[Column]:
    """The 8 observation columns parsed from a line, as typed column expressions.

    ``first_line`` marks the first line of its file; a byte-order mark is dropped
    there only, as a CSV reader drops it only at the start of a file.
    """
    text = line_text(line)
    if first_line is not None:
        text = F.when(first_line, F.regexp_replace(text, LEADING_BOM, "")).otherwise(text)
    return typed_fields(F.split(text, ",", -1))


def typed_fields(fields: str | Column) -> list[Column]:
    """The 8 observation columns from the text fields of a line."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    cols = []
    for i, name in enumerate(OBSERVATION_COLUMNS):
        cell = _field(fields, i)
        if name == "value":
            cell = int32_or_null(cell)
        cols.append(cell.alias(name))
    return cols


def parse_obs_lines(lines: DataFrame) -> DataFrame:
    """One typed row per non-empty delivered line, with its delivery identity.

    Output: ``line_id, file_name, received_at`` and the 8 observation columns.
    Re-sent lines stay separate rows. Works on batch and streaming DataFrames.
    """
    return lines.where(line_text("line") != F.lit("")).select(
        "line_id",
        "file_name",
        "received_at",
        *parsed_fields("line", F.coalesce(F.col("line_no") == F.lit(1), F.lit(False))),
    )


def malformed_reason(line: str | Column = "line") -> Column:
    """Why a line is not a clean 8-field record, or NULL when it is.

    First that applies: 'empty' (no characters once a final carriage return is
    ignored); 'field_count' (other than 8 comma-separated fields); 'bad_value' (the
    fourth field is non-empty and not an optional minus sign and digits within the
    32-bit range; spaces make it bad).
    """
    text = line_text(line)
    fields = F.split(text, ",", -1)
    value = F.get(fields, 3)
    return (
        F.when(text == F.lit(""), F.lit("empty"))
        .when(F.size(fields) != F.lit(FIELD_COUNT), F.lit("field_count"))
        .when(
            (value != F.lit("")) & ~is_int32_text(value, MINUS_DIGITS_PATTERN),
            F.lit("bad_value"),
        )
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines that cannot be read as a clean record, with the reason.

    Output: ``line_id, file_name, line_no, reason``. Bad dates or flags are not
    reasons; those lines parse and are judged by the analyses downstream.
    """
    return (
        lines.select("line_id", "file_name", "line_no", malformed_reason("line").alias("reason"))
        .where(F.col("reason").isNotNull())
    )
