"""Column expressions shared by the jobs. All are built-in Spark functions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightline.schemas import RAW_DATETIME_FORMAT

# Texts that a CSV export from spreadsheets or pandas uses for a missing value.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan", "n/a", "None", "<NA>", "#N/A")

MICROS_PER_DAY = 86_400_000_000


def parse_local_datetime(text: Column | str, fmt: str = RAW_DATETIME_FORMAT) -> Column:
    """Parse a zone-less date-time text into ``timestamp_ntz``.

    Null text gives null. Text that does not match the format, or names an impossible date,
    fails the job in every ANSI setting: the parser raises under ANSI mode, and otherwise its
    null result is turned into an error. Nothing is guessed.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.to_timestamp_ntz(text, F.lit(fmt))
    return (
        F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(
            parsed.isNull(),
            F.raise_error(F.concat(F.lit(f"date text does not match {fmt}: "), text)),
        )
        .otherwise(parsed)
    )


def utc_date(instant: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int"))


def null_if_token(text: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null for an empty field or a missing-value token, else the text unchanged."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when((text == F.lit("")) | text.isin(list(tokens)), F.lit(None).cast("string")).otherwise(text)


def exact_in(column: Column | str, values: Iterable[str | None]) -> Column:
    """Membership test in which a listed ``None`` also matches a null value.

    An empty list matches nothing.
    """
    column = F.col(column) if isinstance(column, str) else column
    values = list(values)
    present = [v for v in values if v is not None]
    cond = column.isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | column.isNull()
    return cond

