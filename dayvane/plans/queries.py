"""Named queries that run a job end to end on a data folder and return its output.

The data folder is never modified. Each query uses a new scratch folder on the cluster's shared
storage and fetches the archives its job needs into year folders. Jobs that update the daily table
start from a copy of the data folder's ``weather`` dataset.
"""

from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayvane.operators.listing import filter_by_year_folders, recently_changed
from dayvane.periods import DEFAULT_RUN_TIME, get_change_cutoff, get_closed_years
from dayvane.plans import (
    backfill,
    dashboard,
    deployment,
    history,
    ingest,
    monthly,
    repairs,
    snapshots,
    staged_reports,
)
from dayvane.plans.daily import load_late_changes, load_recent_changes
from dayvane.plans.parallel import run_concurrently
from dayvane.plans.strict_stages import load_stages_strictly
from dayvane.plans.strict_years import append_years_strictly
from dayvane.plans.text_years import append_text_years
from dayvane.quality.coverage import summarize_yearly_coverage
from dayvane.sources.datasets import (
    ARCHIVES,
    COMBINED_LINES,
    LEGACY_WEATHER,
    OBJECT_LISTING,
    OBSERVATIONS,
    RAW_LINES,
    WEATHER,
)
from dayvane.sources.files import ManagedFolder
from dayvane.sources.scratch import create_scratch_folder, get_shared_folder
from dayvane.tables.daily import DailyTable, create_working_copy


def daily_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a backlog of snapshots and return the daily table with each row's snapshot date."""
    table = create_working_copy(spark, data_dir)
    snapshots.catch_up(spark, RAW_LINES.path(data_dir), table.uri)
    return table.read("snapshot_date")


def rebuild_from_latest_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new daily table from only the latest snapshot of each fetched file."""
    table = _create_scratch_table(spark)
    snapshots.rebuild(spark, RAW_LINES.path(data_dir), table.uri)
    return table.read()


def retract_withdrawn_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete days no longer backed by their file's latest snapshot and return the daily table."""
    table = create_working_copy(spark, data_dir)
    snapshots.retract(spark, RAW_LINES.path(data_dir), table.uri)
    return table.read()


def upsert_staged_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily aggregates of the staging table and return the daily table."""
    table = create_working_copy(spark, data_dir)
    staged_reports.upsert_reports(OBSERVATIONS.read(spark, data_dir), table.uri)
    return table.read()


def append_staged_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged years that have no conflicts and return the daily table."""
    table = create_working_copy(spark, data_dir)
    staged_reports.append_reports(OBSERVATIONS.read(spark, data_dir), table.uri)
    return table.read()


def create_weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate existing rows into a new daily table and return its yearly coverage summary."""
    table = _create_scratch_table(spark)
    deployment.migrate_rows(WEATHER.read(spark, data_dir), table.uri)
    return summarize_yearly_coverage(table.read())


def monthly_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged reports and return the refreshed monthly summary."""
    table = create_working_copy(spark, data_dir)
    monthly_path = create_scratch_folder(spark, "months")
    monthly.upsert_reports(OBSERVATIONS.read(spark, data_dir), table.uri, monthly_path)
    return monthly.read_monthly_summary(monthly.monthly_table(spark, monthly_path))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_TIME.date()
) -> DataFrame:
    """Refresh the dashboard and return one row per dataset with its row count."""
    table = create_working_copy(spark, data_dir)
    catalog = dashboard.refresh(
        spark, table.uri, create_scratch_folder(spark, "dashboard"), today
    )
    return catalog.drop("locations")


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw lines that would fail a load and return the quarantined rows."""
    lines = RAW_LINES.read(spark, data_dir)
    invalid_lines, _counts = snapshots.quarantine_invalid_lines(
        lines, create_scratch_folder(spark, "screening")
    )
    return invalid_lines


def ingest_daily_files(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_TIME.date()
) -> DataFrame:
    """Bulk-load the combined text files for ``run_date`` and return the staging table."""
    target = create_scratch_folder(spark, "staging")
    ingest.ingest_day(COMBINED_LINES.read(spark, data_dir), run_date, target)
    return ingest.staging_table(spark, target).read()


def upsert_daily_files(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_TIME.date()
) -> DataFrame:
    """Stage, aggregate and upsert the day's combined text files and return the daily table."""
    table = create_working_copy(spark, data_dir)
    staging_folder = ManagedFolder(get_shared_folder(spark), "dayvane-staging")
    ingest.ingest_day(
        COMBINED_LINES.read(spark, data_dir), run_date, staging_folder.uri
    )
    reports = ingest.staging_table(spark, staging_folder.uri).read()
    staged_reports.upsert_reports(reports, table.uri, run_date)
    staging_folder.discard()
    return table.read()


def ingest_historical_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load combined text files into yearly staging partitions and return per-file status."""
    lines = COMBINED_LINES.read(spark, data_dir)
    return ingest.ingest_years(lines, create_scratch_folder(spark, "staging"))


def backfill_text_years(
    spark: SparkSession,
    data_dir: str,
    years: Collection[int] = get_closed_years(DEFAULT_RUN_TIME),
) -> DataFrame:
    """Build a new daily table by staging and appending each closed year's text files."""
    table = _create_scratch_table(spark)
    append_text_years(COMBINED_LINES.read(spark, data_dir), years, table.uri)
    return table.read("source_year")


def strict_staged_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-year outcomes of strict (no quarantine) appends and upserts of staged reports."""

    def run_load(mode: str) -> DataFrame:
        table = create_working_copy(spark, data_dir)
        return load_stages_strictly(OBSERVATIONS.read(spark, data_dir), mode, table.uri)

    append_results, upsert_results = run_concurrently(
        spark, partial(run_load, "append"), partial(run_load, "upsert")
    )
    return append_results.unionByName(upsert_results)


def daily_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each daily row across the snapshots, with its validity range."""
    target = create_scratch_folder(spark, "history")
    history.initialize_history(WEATHER.read(spark, data_dir), target)
    history.extend_history(spark, RAW_LINES.path(data_dir), target)
    return history.read_history(spark, target)


def repair_legacy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy daily table with corrupted IDs remapped to the correct stations."""
    table = _create_scratch_table(spark).restore(LEGACY_WEATHER.read(spark, data_dir))
    repairs.repair_ids(OBJECT_LISTING.read(spark, data_dir), table.uri)
    return table.read("moved_from")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily table, replay the repairable quarantined lines and return the result."""
    table = _create_scratch_table(spark)
    landing_path = RAW_LINES.path(data_dir)
    rebuild_report = snapshots.rebuild(spark, landing_path, table.uri)
    repairs.replay_quarantine(spark, landing_path, table.uri, rebuild_report.run)
    return table.read("n_recovered").fillna({"n_recovered": 0})


def _create_scratch_table(spark: SparkSession) -> DailyTable:
    return DailyTable(spark, create_scratch_folder(spark, "weather"))


def _read_closed_and_changed_archives(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    archives = ARCHIVES.read(spark, data_dir)
    closed_year_archives = filter_by_year_folders(archives, get_closed_years(run_time))
    return closed_year_archives.unionByName(recently_changed(archives, run_time))
