"""Parse text lines into the 13 typed staging columns.

The station ID comes from the file name, not the line. A *normalised* line is prefixed with the
station ID and a space, and has each run of ASCII whitespace collapsed to one space. Lines are not
trimmed, so trailing whitespace produces an extra field. ``fault`` names the first check that a
line fails, or is null for a valid line:

``fields``   the line does not have exactly 13 fields
``integer``  one of the last 12 fields is not a 32-bit integer (optional sign, ASCII digits)
``station``  the first field is missing or has an invalid length
``date``     year, month and day do not form a valid date

Nearly all lines are *aligned*: they follow the source's fixed-width layout. A single regex checks
that such a line is well-formed, and only the fields a query uses are then extracted by position.
Only the remaining lines are split on whitespace.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    regexp_replace,
    replace,
    when,
)

from dayvane.functions.dates import has_valid_date
from dayvane.functions.keys import file_station, key_file_name
from dayvane.functions.measures import has_valid_id_length
from dayvane.schema import (
    INTEGER_FIELDS,
    MAX_ID_LENGTH,
    MEASURES,
    MISSING,
    STAGING_COLUMNS,
)
from dayvane.sources.archives import block_lines
from dayvane.sources.gzip_text import OK

LINE_KEY = ["file_name", "snapshot_date", "line_no"]

# The (1-based start, width) of each field in an aligned line. Fields are separated by one space.
_FIELD_POSITIONS = {
    "year": (1, 4),
    "month": (6, 2),
    "day": (9, 2),
    "hour": (12, 2),
    **{measure: (15 + 6 * n, 5) for n, measure in enumerate(MEASURES)},
}
_FIXED_WIDTH_INT_PATTERN = r"(?:[-0-9]\d\d\d|   [- 0-9]|  [-0-9]\d| [-0-9]\d\d)\d"
_ALIGNED_LINE_PATTERN = (
    r"\A\d\d\d\d \d\d \d\d \d\d"
    + f" {_FIXED_WIDTH_INT_PATTERN}" * len(MEASURES)
    + r"\z"
)

# Matches a normalised line whose integers all have too few digits to overflow.
_SHORT_NUMBERS_PATTERN = r"\A[^ ]*+" + r" -?+\d{1,9}+" * len(INTEGER_FIELDS) + r"\z"

# Both checks are needed: a cast ignores surrounding control characters, and the regex cannot
# detect overflow. Values that fail the cast become null, which sorts first.
_NUMERIC_FIELDS_SQL = f"slice(fields, 2, {len(INTEGER_FIELDS)})"
_FIELD_FAULT_SQL = rf"""CASE
    WHEN size(fields) != {len(STAGING_COLUMNS)} THEN 'fields'
    WHEN array_join({_NUMERIC_FIELDS_SQL}, ' ') NOT RLIKE r'\A[+-]?\d++(?: [+-]?\d++)*+\z' THEN 'integer'
    WHEN sort_array(try_cast({_NUMERIC_FIELDS_SQL} AS array<int>))[0] IS NULL THEN 'integer'
END"""


def normalized_line(station: Column | str) -> Column:
    """Prefix the ``value`` column with the station ID and collapse its whitespace."""
    return regexp_replace(concat(station, lit(" "), "value"), r"\s+", " ")


def normalized_block(station: Column) -> Column:
    """Normalise each line in the ``text`` column and terminate it with LF."""
    prefix = concat(station, lit(" "))
    prefixed = concat(
        prefix, replace("text", lit("\n"), concat(lit("\n"), prefix)), lit("\n")
    )
    return regexp_replace(prefixed, r"[ \t\x0B\f\r]+", " ")


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Normalise all raw lines, including invalid ones."""
    return lines.select(
        *LINE_KEY, normalized_line(file_station("file_name")).alias("line")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the staging columns and ``fault`` to rows with ``file_name`` and ``value``."""
    return _validate_raw_lines(
        lines.withColumn("station", file_station("file_name")), MAX_ID_LENGTH
    )


def validate_archives(
    blocks: DataFrame, max_id_length: int = MAX_ID_LENGTH
) -> DataFrame:
    """Split decompressed archives into validated lines with their ``source`` and ``line_no``.

    An archive without lines produces one row with a null ``line_no``. Its ``fault`` is the reason
    the archive was skipped, or null if the archive is valid but empty.
    """
    station = when(col("text").isNotNull(), file_station(key_file_name()))
    lines = block_lines(blocks.withColumn("station", station))
    return _validate_raw_lines(lines, max_id_length).selectExpr(
        "object_key AS source",
        "line_no",
        "value",
        f"if(line_no IS NULL, nullif(status, '{OK}'), fault) AS fault",
        *STAGING_COLUMNS,
    )


def validate_combined_lines(lines: DataFrame, max_id_length: int) -> DataFrame:
    """Parse and validate already normalised lines using the bulk load rules.

    Every space is a field delimiter. Short IDs are allowed and dates are not validated: the
    staging table accepts them, and the daily table's constraints are enforced later.
    """
    fault_sql = f"if(value RLIKE r'{_SHORT_NUMBERS_PATTERN}', NULL, {_FIELD_FAULT_SQL}) AS fault"
    integer_exprs = (
        _parse_int_sql(f"if(fault IS NULL, get(fields, {index}), NULL)", name)
        for index, name in enumerate(INTEGER_FIELDS, start=1)
    )
    return (
        lines.selectExpr("*", _projection_barrier("split(value, ' ', -1) AS fields"))
        .selectExpr(
            "*",
            _projection_barrier(
                fault_sql, f"nullif(fields[0], '{MISSING}') AS station_id"
            ),
        )
        .selectExpr(
            *lines.columns,
            "station_id",
            *integer_exprs,
            f"nvl(fault, if(length(station_id) <= {max_id_length}, NULL, 'station')) AS fault",
        )
    )


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse valid lines into typed columns. With ``strict``, an invalid line fails the job.

    Validation runs as a filter, so every field is checked regardless of which columns the caller
    selects, even for a plain count.
    """
    is_valid = col("fault").isNull()
    if strict:
        error_message = format_string(
            "faulty line (%s): %s:%s", "fault", "file_name", "line_no"
        )
        is_valid = assert_true(is_valid, error_message).isNull()
    return (
        validate_lines(lines).filter(is_valid).selectExpr(*LINE_KEY, *STAGING_COLUMNS)
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that :func:`parse_lines` rejects, with their ``fault``."""
    return (
        validate_lines(lines)
        .filter("fault IS NOT NULL")
        .select(*LINE_KEY, "value", "fault")
    )


def report_fault(max_id_length: int = MAX_ID_LENGTH) -> Column:
    """Return why the daily table rejects a parsed report: 'station', 'date', or null if valid."""
    return (
        when(~has_valid_id_length(max_length=max_id_length), "station")
        .when(has_valid_date(), None)
        .otherwise("date")
    )


def _validate_raw_lines(lines: DataFrame, max_id_length: int) -> DataFrame:
    """Replace ``station`` with the staging columns and ``fault``. Aligned lines skip the split."""
    is_aligned_sql = (
        rf"value RLIKE r'{_ALIGNED_LINE_PATTERN}' AND station NOT RLIKE r'\s'"
    )
    fields_sql = rf"if({is_aligned_sql}, NULL, split(concat(station, ' ', value), r'\s+', -1)) AS fields"
    station_id = f"nullif(nvl(fields[0], station), '{MISSING}') AS station_id"
    year, month, day, *hour_and_measures = (
        _parse_int_sql(
            f"""CASE
                WHEN fields IS NULL THEN string(substring(bytes, {start}, {width}))
                WHEN fault IS NULL THEN get(fields, {index})
            END""",
            name,
        )
        for index, (name, (start, width)) in enumerate(
            _FIELD_POSITIONS.items(), start=1
        )
    )
    return (
        lines.selectExpr("*", _projection_barrier(fields_sql, "binary(value) AS bytes"))
        .selectExpr(
            "*",
            _projection_barrier(
                f"if(fields IS NULL, NULL, {_FIELD_FAULT_SQL}) AS fault"
            ),
        )
        .selectExpr(
            "*", _projection_barrier(station_id, year, month, day), *hour_and_measures
        )
        .withColumn("fault", coalesce("fault", report_fault(max_id_length)))
        .drop("station", "fields", "bytes")
    )


def _parse_int_sql(expression: str, alias: str) -> str:
    return f"try_cast(nullif({expression}, '{MISSING}') AS int) AS {alias}"


def _projection_barrier(*expressions: str) -> str:
    """Wrap expressions in a single-row generator to block predicate pushdown.

    Catalyst inlines the expressions of a plain projection into every filter that uses them. Here
    that would run the regex dozens of times per line, in a method too large for the JVM to
    compile. Catalyst cannot push a filter through a generator.
    """
    return f"inline(array(struct({', '.join(expressions)})))"
