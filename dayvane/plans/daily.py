"""Daily incremental job: update the daily table from recently modified files."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dayvane import periods
from dayvane.operators.parsing import validate_archives
from dayvane.operators.summary import summarize
from dayvane.plans.staging import (
    LoadReport,
    build_lineage_columns,
    stage_lines,
    validate_file_year,
)
from dayvane.sources.year_folders import ArchiveFiles
from dayvane.tables.daily import DailyTable


def load_recent_changes(
    spark: SparkSession,
    run_time: datetime,
    source: str,
    target: str,
    strict: bool = False,
) -> LoadReport:
    """Upsert daily rows from open-year archives modified in the 24 hours before the run.

    The source rewrites a station's entire yearly file on any change, so each modified file's days
    replace the existing rows. Rows are never deleted, even if a day is removed from the file or
    drops below four reports. Invalid archives and lines go to the table's quarantine; with
    ``strict`` they also fail the run before it writes to the table.
    """
    validated_lines = _read_changed_lines(
        spark, run_time, source, [periods.get_open_year(run_time)]
    )
    return _upsert(validated_lines, target, "daily", run_time, strict, few_years=True)


def load_late_changes(
    spark: SparkSession,
    run_time: datetime,
    source: str,
    target: str,
    strict: bool = False,
) -> LoadReport:
    """Upsert daily rows from closed-year archives modified in the 24 hours before the run.

    The daily job stops scanning a year on 1 January, while its last reports are still arriving.
    This job loads that late-arriving data, and corrections to older years, without a full reload.
    Lines dated outside their file's year are quarantined so they cannot overwrite a row from
    another file.
    """
    validated_lines = _read_changed_lines(
        spark, run_time, source, periods.get_closed_years(run_time)
    )
    return _upsert(
        validate_file_year(validated_lines),
        target,
        "late",
        run_time,
        strict,
        few_years=False,
    )


def _read_changed_lines(
    spark: SparkSession, run_time: datetime, source: str, years: Collection[int]
) -> DataFrame:
    changed_files = ArchiveFiles.find(
        spark, source, years, periods.get_change_cutoff(run_time)
    )
    return validate_archives(changed_files.blocks())


def _upsert(
    validated_lines: DataFrame,
    target: str,
    job_name: str,
    run_time: datetime,
    strict: bool,
    few_years: bool,
) -> LoadReport:
    table = DailyTable(validated_lines.sparkSession, target).create()
    run_name = f"{job_name}-{periods.to_utc(run_time):%Y%m%dT%H%M%S}"
    lineage_cols = build_lineage_columns(job_name, periods.to_utc(run_time).date())
    with stage_lines(validated_lines, table.quarantine, run_name, strict) as stage:
        table.merge(
            summarize(stage.passed).withColumns(lineage_cols), few_years=few_years
        )
    return LoadReport(run_name, stage.refused, table.version())
