"""Parse station ids and years from object keys and file names.

A key is *regular* if it matches ``<prefix>YYYY/STATION-YYYY.gz``, where both years are equal and
the station contains only ASCII letters, digits and hyphens. Any other key is a *stray*.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    overlay,
    position,
    regexp_replace,
    replace,
    right,
    substring,
    substring_index,
)

DATA_PREFIX = "hourly/data/"


def is_regular_key(prefix: str = DATA_PREFIX) -> Column:
    """Check whether ``object_key`` is regular. The prefix check enables predicate pushdown."""
    key = col("object_key")
    pattern = rf"\A{re.escape(prefix)}([0-9]{{4}})/[A-Za-z0-9-]+-\1\.gz\z"
    return key.startswith(prefix) & key.rlike(pattern)


def key_year(prefix: str = DATA_PREFIX, key: str = "object_key") -> Column:
    """Extract the year from a key under a year directory."""
    return substring(key, len(prefix) + 1, 4).try_cast("int")


def key_file_name() -> Column:
    """Extract the file name after the last slash of ``object_key``."""
    return substring_index("object_key", "/", -1)


def file_station(file_name: Column | str) -> Column:
    """Strip a trailing ``-YYYY.gz`` or ``-YYYY`` from a file name; other names are unchanged."""
    return regexp_replace(file_name, r"-[0-9]{4}(?:\.gz)?\z", "")


def file_stem(file_name: Column | str) -> Column:
    """Strip the ``.gz`` extension from a regular file name."""
    return substring_index(file_name, ".", 1)


def legacy_station(file_name: Column | str) -> Column:
    """Derive the legacy station id by removing the *first* ``-YYYY`` from a regular file name.

    The result is wrong for station ids that contain the year: ``618033-20248-2024.gz`` gives
    ``6180338-2024``. Loads never use it; audits use it to find rows stored under such ids.
    """
    stem = file_stem(file_name)
    return overlay(stem, lit(""), position(right(stem, lit(5)), stem), 5)


def natural_sort_key(name: Column) -> Column:
    """Build a string sort key for ``name`` that orders digit sequences numerically.

    Each number is stripped of leading zeros and prefixed with one ``#`` per digit, as in
    ``##!42``. Shorter numbers therefore sort first at any length, and all numbers sort before
    letters. Hyphens sort after letters.
    """
    doubled = regexp_replace(name, "0*([0-9]+)", "$1!$1")
    return replace(regexp_replace(doubled, "[0-9](?=[0-9]*!)", "#"), lit("-"), lit("~"))
