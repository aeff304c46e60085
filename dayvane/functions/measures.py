"""Column expressions for station ids and measurements."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, greatest, length, lit, when

from dayvane.schema import (
    DECIMAL,
    MAX_ID_LENGTH,
    MEASURES,
    MIN_ID_LENGTH,
    PLAUSIBLE_RANGES,
)


def has_valid_id_length(
    station_id: Column | str = "station_id", max_length: int = MAX_ID_LENGTH
) -> Column:
    """Return whether a station id has a valid length. False, not null, for a null id."""
    return coalesce(length(station_id).between(MIN_ID_LENGTH, max_length), lit(False))


def exact_mean(total: str, count: str, data_type: str = DECIMAL) -> Column:
    """Return the mean of integers as an 'int' or to five decimal places; null if the count is 0.

    Halves round away from zero. Integer division truncates the mean after the sixth decimal place,
    which determines the rounding. This is several times faster than decimal division. Only the
    remainder is scaled up before dividing, so nothing overflows below 10**12 values.
    """
    millionths = (
        f"{total} div {count} * 1000000 + {total} % {count} * 1000000 div {count}"
    )
    mean = f"CAST({millionths} AS decimal(16,0)) * 0.000001"
    if data_type == "int":
        mean = f"round({mean})"
    return expr(f"if({count} > 0, CAST({mean} AS {data_type}), NULL)")


def is_plausible(column: str) -> Column:
    """Return whether a measure, or its daily avg, min or max, is within its physical range."""
    return col(column).between(*PLAUSIBLE_RANGES[re.sub("_(avg|min|max)$", "", column)])


def plausible_or_null(column: str) -> Column:
    """Return the column with implausible values replaced by null."""
    return when(is_plausible(column), col(column))


def is_wet_day() -> Column:
    """Return whether a daily row had more than trace precipitation; null if none was measured."""
    return greatest("one_hour_precipitation_max", "six_hour_precipitation_max") > 0


def unpivot_measures(*stats: str) -> Column:
    """Unpivot the ``<measure>_<stat>`` columns into one row per ``measure`` with its statistics."""
    rows = (
        ", ".join(
            [
                f"'{measure}' AS measure",
                *(f"{measure}_{name} AS {name}" for name in stats),
            ]
        )
        for measure in MEASURES
    )
    return expr(f"inline(array({', '.join(f'struct({row})' for row in rows)}))")
