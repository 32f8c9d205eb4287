"""Strict reading of the ISO-8601 hire time that employee files carry as text.

A hire time is valid only as exactly ``yyyy-MM-ddTHH:mm:ssZ`` naming a real
date and time.  Unpadded, date-only, fractional, offset-suffixed and
impossible values are invalid.  The trailing ``Z`` is read as UTC, so the
result does not depend on the session time zone, and year and quarter are
taken from the text as written.

Because valid values all share one fixed-width layout, comparing the text
orders them chronologically; range filters on valid times therefore run on the
raw string and need no parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIRE_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
# 'X' reads the literal Z as the zero offset, so the instant is UTC.
HIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def parse_hire_time(text: Column) -> Column:
    """Timestamp of a valid hire time; NULL for anything else."""
    return F.when(
        text.rlike(HIRE_TIME_REGEX), F.try_to_timestamp(text, F.lit(HIRE_TIME_FORMAT))
    )


def is_valid_hire_time(text: Column) -> Column:
    """True only for a well-formed hire time naming a real instant (never NULL)."""
    return F.coalesce(parse_hire_time(text).isNotNull(), F.lit(False))


def hire_year(text: Column) -> Column:
    """Calendar year of a valid hire time as written; NULL when invalid."""
    return F.when(is_valid_hire_time(text), F.substring(text, 1, 4).cast("int"))


def hire_quarter(text: Column) -> Column:
    """Calendar quarter 1..4 of a valid hire time as written; NULL when invalid."""
    month = F.substring(text, 6, 2).cast("int")
    return F.when(is_valid_hire_time(text), F.floor((month - 1) / 3).cast("int") + 1)


def hire_text_bound(year: int, month: int, day: int, clock: str = "00:00:00") -> str:
    """The hire-time text of an instant, for range filters on valid values."""
    return f"{year:04d}-{month:02d}-{day:02d}T{clock}Z"


def in_hire_range(text: Column, low: str, high: str) -> Column:
    """Valid hire time within [low, high], both given as hire-time text."""
    return is_valid_hire_time(text) & text.between(F.lit(low), F.lit(high))
