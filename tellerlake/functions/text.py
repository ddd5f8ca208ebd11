"""Text normalization and masking. Trimming removes leading and trailing spaces, but not tabs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name so any file header is safe to use as an identifier."""
    return "`" + name.replace("`", "``") + "`"


def title_case(value: Column) -> Column:
    """Trim and capitalize each space-separated word: ``o'NEIL`` becomes ``O'neil``."""
    return F.initcap(F.trim(value))


def lower_case(value: Column) -> Column:
    return F.lower(F.trim(value))


def upper_case(value: Column) -> Column:
    return F.upper(F.trim(value))


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate the first and last names with a space, skipping nulls."""
    return F.concat_ws(" ", first_name, last_name)


def mask_email(email: Column) -> Column:
    """Mask an email, keeping the first two characters and everything after the first ``@``."""
    domain = F.get(F.split(email, "@", 2), 1)
    return F.concat(email.substr(1, 2), F.lit("***@"), F.coalesce(domain, F.lit("")))


def mask_phone(phone: Column) -> Column:
    """Mask a phone number as six asterisks followed by its last four characters."""
    return F.concat(F.lit("******"), F.right(phone, F.lit(4)))
