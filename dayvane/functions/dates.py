"""Date and time expressions over a report's ``year``, ``month``, ``day`` and ``hour`` columns.

Times are represented as hours since the Unix epoch in UTC, so results are independent of the
session's time zone and ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_VALID_DATE_SQL = """
    year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day >= 1 AND day <= CASE
        WHEN month IN (4, 6, 9, 11) THEN 30
        WHEN month != 2 THEN 31
        WHEN year % 4 = 0 AND (year % 100 != 0 OR year % 400 = 0) THEN 29
        ELSE 28
    END"""


def has_valid_date() -> Column:
    """Return a predicate for rows with a valid Gregorian date in the years 1 to 9999."""
    return expr(_VALID_DATE_SQL)


def date_or_null() -> Column:
    """Return the row's date, or null if a component is missing or the date is invalid."""
    return expr(f"CASE WHEN {_VALID_DATE_SQL} THEN make_date(year, month, day) END")


def has_invalid_date() -> Column:
    """Check whether year, month and day are all non-null but form an invalid date. Never null."""
    return expr(
        f"isnotnull(year) AND isnotnull(month) AND isnotnull(day) AND NOT ({_VALID_DATE_SQL})"
    )


def hour_number(hour: str = "hour") -> Column:
    """Convert the row's ``date`` and the given hour of day to hours since the Unix epoch."""
    return expr(f"unix_date(date) * 24L + {hour}")


def hour_date(epoch_hour: str) -> Column:
    """Convert an epoch hour to its UTC date."""
    return expr(f"date_from_unix_date(int(floor(({epoch_hour}) / 24)))")


def hour_timestamp(epoch_hour: str) -> Column:
    """Convert an epoch hour to the timestamp at the start of that hour."""
    return expr(f"timestamp_seconds(({epoch_hour}) * 3600L)")
