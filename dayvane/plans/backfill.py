"""Historical backfill job: load closed years in a single scan instead of one job per year."""

from collections.abc import Collection
from itertools import groupby
from typing import Literal

from pyspark.sql import SparkSession

from dayvane.operators import merging
from dayvane.operators.parsing import validate_archives
from dayvane.operators.summary import summarize
from dayvane.plans.staging import (
    LoadReport,
    build_lineage_columns,
    stage_lines,
    validate_file_year,
)
from dayvane.schema import HISTORICAL_ID_LENGTH
from dayvane.sources.year_folders import ArchiveFiles
from dayvane.tables.commits import Load
from dayvane.tables.daily import DailyTable

OnConflict = Literal["fail", "replace", "keep"]

_MERGE_RULES = {
    "fail": None,
    "replace": merging.upsert(),
    "keep": merging.insert_if_absent(),
}


def load_years(
    spark: SparkSession,
    years: Collection[int],
    source: str,
    target: str,
    on_conflict: OnConflict = "fail",
    own_year_only: bool = False,
    strict: bool = False,
    load_id: str | None = None,
) -> LoadReport:
    """Aggregate all archives for the given years and commit the daily rows atomically.

    ``on_conflict`` controls how existing station-days are handled: 'fail' aborts the whole write,
    'replace' upserts the new row and 'keep' retains the existing one. Each line is aggregated
    under its own date; ``own_year_only`` quarantines lines dated outside their file's year.

    Schedulers should pass a ``load_id`` to make retries idempotent. It is committed with the rows,
    so retrying a committed run is a no-op instead of a conflict with the rows it already wrote.
    """
    merge_rule = _MERGE_RULES[on_conflict]
    table = DailyTable(spark, target).create()
    run_name = build_run_name("backfill", years)
    load = Load(load_id) if load_id else None
    if table.holds(load):
        return LoadReport(run_name, {}, table.version())

    archives = ArchiveFiles.find(spark, source, years)
    validated_lines = validate_archives(archives.blocks(), HISTORICAL_ID_LENGTH)
    if own_year_only:
        validated_lines = validate_file_year(validated_lines)
    with stage_lines(validated_lines, table.quarantine, run_name, strict) as stage:
        daily_rows = summarize(stage.passed).withColumns(
            build_lineage_columns("historical", archives.as_of)
        )
        if merge_rule:
            table.merge(daily_rows, merge_rule, load)
        else:
            table.insert(daily_rows, load)
    return LoadReport(run_name, stage.refused, table.version())


def get_pending_years(
    spark: SparkSession, years: Collection[int], target: str
) -> list[int]:
    """Return the requested years that have no rows in the table."""
    return sorted(set(years) - DailyTable(spark, target).years())


def resume(
    spark: SparkSession, years: Collection[int], source: str, target: str
) -> LoadReport:
    """Load only the years missing from the table, without listing the other year folders.

    Lines dated outside their file's year are quarantined, since they would make another year
    appear to be loaded.
    """
    pending_years = get_pending_years(spark, years, target)
    return load_years(spark, pending_years, source, target, own_year_only=True)


def build_run_name(job_name: str, years: Collection[int]) -> str:
    """Build a run name from contiguous year ranges, e.g. ``backfill_1999-2004_2010-2010``."""
    groups = groupby(enumerate(sorted(set(years))), key=lambda pair: pair[1] - pair[0])
    spans = ([year for _, year in group] for _, group in groups)
    return "_".join([job_name, *(f"{span[0]}-{span[-1]}" for span in spans)])
