"""Strict yearly loads: each year is either appended in full or rejected with a reason.

The result is the same as loading the years sequentially in ascending order. However, the archives
are scanned once into daily aggregates that include error counts, so valid lines are never written
out. Only the statuses, one row per year, are resolved sequentially.
"""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    isnotnull,
)

from dayvane.functions.dates import has_invalid_date
from dayvane.functions.measures import has_valid_id_length
from dayvane.operators.parsing import validate_archives
from dayvane.operators.summary import finalize_daily_rows
from dayvane.plans.backfill import build_run_name
from dayvane.plans.staging import file_year, build_lineage_columns, stage_aggregates
from dayvane.schema import DAILY_KEY, HISTORICAL_ID_LENGTH, MIN_RECORDS
from dayvane.sources.year_folders import ArchiveFiles
from dayvane.tables.daily import DailyTable

_LINE_COUNT_COLUMNS = ("n_archives", "n_lines", "bad_line", "bad_date")
_OUTCOME_TYPE = pa.struct(
    {
        "year": pa.int32(),
        "status": pa.string(),
        "n_archives": pa.int64(),
        "n_lines": pa.int64(),
        "n_inserted": pa.int64(),
    }
)


def append_years_strictly(
    spark: SparkSession, years: Collection[int], source: str, target: str
) -> DataFrame:
    """Append each year that passes validation and return one row per year with its ``status``.

    ``bad_line``    a line cannot be parsed, or its station id is missing or too long
    ``bad_date``    a line has an invalid calendar date
    ``constraint``  a day with at least four reports has a null date or too short a station id
    ``conflict``    such a day is already in the table, or was loaded from an earlier year's files
    ``loaded``      all checks passed; corrupt archives are skipped and do not fail a year
    """
    table = DailyTable(spark, target).create()
    archives = ArchiveFiles.find(spark, source, years)
    lines = _with_line_flags(validate_archives(archives.blocks(), HISTORICAL_ID_LENGTH))
    run = build_run_name("strict", years)
    count_aggs = [count_if(name).alias(name) for name in _LINE_COUNT_COLUMNS]
    with stage_aggregates(
        lines, table.quarantine, run, ["file_year"], *count_aggs
    ) as stage:
        line_stats = {
            row.file_year: row for row in _compute_line_stats(stage.rows).collect()
        }
        parseable = [
            row for row in line_stats.values() if not (row.bad_line or row.bad_date)
        ]
        aggregates = stage.rows.filter(
            col("file_year").isin([row.file_year for row in parseable])
        )
        existing = table.read(
            years={year for row in parseable for year in row.dated_in}
        )
        day_stats = {
            row.file_year: row
            for row in compute_day_stats(
                _get_days_with_min_records(aggregates), existing
            ).collect()
        }

        outcomes = _resolve_year_outcomes(years, line_stats, day_stats)
        loaded_years = [year for year, status, *_ in outcomes if status == "loaded"]
        daily_rows = finalize_daily_rows(
            stage.passed.filter(col("file_year").isin(loaded_years))
        )
        table.insert(
            daily_rows.withColumns(build_lineage_columns("historical", archives.as_of))
        )
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(outcomes, _OUTCOME_TYPE))
    )


def _with_line_flags(validated: DataFrame) -> DataFrame:
    """Add ``file_year`` and a boolean flag for each counter in ``_LINE_COUNT_COLUMNS``."""
    bad_line_sql = f"""line_no IS NOT NULL AND (fault IN ('fields', 'integer') OR station_id IS NULL
        OR length(station_id) > {HISTORICAL_ID_LENGTH})"""
    return validated.withColumns(
        {
            "file_year": file_year(),
            "n_archives": expr("nvl(line_no = 1, fault IS NULL)"),
            "n_lines": isnotnull("line_no"),
            "bad_line": expr(bad_line_sql),
            "bad_date": has_invalid_date(),
        }
    )


def _compute_line_stats(aggregates: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS)
    return aggregates.groupBy("file_year").agg(
        *counts, collect_set(F.year("date")).alias("dated_in")
    )


def _get_days_with_min_records(aggregates: DataFrame) -> DataFrame:
    """Return days that reach ``MIN_RECORDS``, counting the individually staged rejected lines."""
    counts = aggregates.groupBy(*DAILY_KEY, "file_year").agg(
        F.sum("n_records").alias("n_records")
    )
    return counts.filter(col("n_records") >= MIN_RECORDS)


def compute_day_stats(daily_rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute each file year's day count, constraint and conflict flags, and overlapping years."""
    overlapping_years = collect_set("file_year").over(Window.partitionBy(*DAILY_KEY))
    return (
        daily_rows.select(*DAILY_KEY, "file_year")
        .join(existing.selectExpr(*DAILY_KEY, "true AS is_stored"), DAILY_KEY, "left")
        .withColumn("sharing", array_sort(overlapping_years))
        .groupBy("file_year")
        .agg(
            count("*").alias("n_days"),
            bool_or(col("date").isNull() | ~has_valid_id_length()).alias("breaks_rule"),
            bool_or("is_stored").alias("repeats_stored"),
            array_distinct(flatten(collect_set("sharing"))).alias("shares_with"),
        )
    )


def _resolve_year_outcomes(
    years: Collection[int], line_stats: dict[int, Row], day_stats: dict[int, Row]
) -> list[tuple[int, str, int, int, int]]:
    outcomes, loaded_years = [], set()
    for year in sorted(set(years)):
        lines = line_stats.get(year)
        days = day_stats.get(year)
        if lines and lines.bad_line:
            status = "bad_line"
        elif lines and lines.bad_date:
            status = "bad_date"
        elif days and days.breaks_rule:
            status = "constraint"
        elif days and (
            days.repeats_stored or loaded_years.intersection(days.shares_with)
        ):
            status = "conflict"
        else:
            status = "loaded"
            loaded_years.add(year)
        input_counts = (lines.n_archives, lines.n_lines) if lines else (0, 0)
        outcomes.append(
            (
                year,
                status,
                *input_counts,
                days.n_days if days and year in loaded_years else 0,
            )
        )
    return outcomes
