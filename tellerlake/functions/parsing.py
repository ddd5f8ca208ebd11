"""Parse typed values from feed strings. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept a year alone, or a time alone (defaulting to the current date). These
# patterns reject such partial values; the cast then validates the date and time.
_DATE_PART = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PART = r"\d\d:\d\d(?::\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?"
DATE_PATTERN = rf"\A{_DATE_PART}\z"
TIMESTAMP_PATTERN = rf"\A\s*{_DATE_PART}(?:[ T]{_TIME_PART})?\s*\z"

WHITESPACE = " \t\n\x0b\f\r"
_MIDNIGHT_TEMPLATE = "0000-00-00 00:00:00"


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, with no surrounding whitespace."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time, fractional seconds and offset, defaulting to UTC."""
    # The cast defaults to the session time zone, so make the offset explicit in non-UTC sessions.
    normalized_text = F.when(
        F.current_timezone().isin("UTC", "Etc/UTC"), text
    ).otherwise(_with_default_timezone(text))
    return F.when(text.rlike(TIMESTAMP_PATTERN), normalized_text.try_cast("timestamp"))


def _with_default_timezone(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    time_padding = F.substr(F.lit(_MIDNIGHT_TEMPLATE), F.octet_length(trimmed) + 1)
    return F.when(text.rlike(":.*[Z+-]"), text).otherwise(
        F.concat(trimmed, time_padding, F.lit("Z"))
    )


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation, ``NaN`` or ``Infinity``. Commas and units yield null."""
    return text.try_cast("double")


PARSERS = (parse_date, parse_timestamp, parse_double)


def is_unparseable(text: Column, parsed: Column) -> Column:
    return text.isNotNull() & parsed.isNull()


def require_parsed(text: Column, parsed: Column, column_name: str) -> Column:
    """Return the parsed value, failing the job if a non-null input could not be parsed."""
    error = F.raise_error(F.concat(F.lit(f"Unreadable {column_name}: "), text))
    return F.when(is_unparseable(text, parsed), error).otherwise(parsed)
