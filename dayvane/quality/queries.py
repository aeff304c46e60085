"""Named data quality queries. Each takes a Spark session and a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dayvane.periods import DEFAULT_RUN_TIME
from dayvane.quality import coverage, downloads, duplicates, feeds, previews, reports
from dayvane.sources.datasets import (
    ARCHIVES,
    OBJECT_LISTING,
    OBSERVATIONS,
    RAW_LINES,
    WEATHER,
)


def fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects to fetch or drop to bring the downloads in sync with the listing."""
    return downloads.find_download_backlog(
        OBJECT_LISTING.read(spark, data_dir), ARCHIVES.read(spark, data_dir)
    )


def missed_year_end_changes(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return closed years that were modified after year end and need a reload."""
    return downloads.find_late_changes(OBJECT_LISTING.read(spark, data_dir), run_time)


def load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly drop-off at each ingestion step from archives to daily rows."""
    return downloads.compute_ingest_funnel(ARCHIVES.read(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing-value sentinels per station for the hour and each measure."""
    return feeds.count_missing_values(RAW_LINES.read(spark, data_dir))


def orphaned_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored days that no longer have enough source reports. Upserts never delete them."""
    return feeds.find_orphaned_days(
        RAW_LINES.read(spark, data_dir), WEATHER.read(spark, data_dir)
    )


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines added and removed between consecutive snapshots of each file."""
    return feeds.count_line_revisions(RAW_LINES.read(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by arrival delay in days, showing how long daily rows keep changing."""
    return feeds.compute_arrival_delays(RAW_LINES.read(spark, data_dir))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distinct stations and station-hours as of each snapshot date."""
    return feeds.estimate_cumulative_deliveries(RAW_LINES.read(spark, data_dir))


def approx_heavy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files with at least one percent of all fetched lines, which cause data skew."""
    return feeds.find_heavy_files(RAW_LINES.read(spark, data_dir))


def sparse_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged station-days that a load drops for having under ``MIN_RECORDS`` reports."""
    return previews.sparse_days(
        OBSERVATIONS.read(spark, data_dir), WEATHER.read(spark, data_dir)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the daily table's constraints in the staged data, per station."""
    return previews.count_constraint_violations(
        OBSERVATIONS.read(spark, data_dir), WEATHER.read(spark, data_dir)
    )


def append_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged station-days that would cause a key conflict on a plain insert."""
    return previews.find_key_conflicts(
        OBSERVATIONS.read(spark, data_dir), WEATHER.read(spark, data_dir)
    )


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day that an upsert would write as an insert, an update or unchanged."""
    return previews.preview_upsert_changes(
        OBSERVATIONS.read(spark, data_dir), WEATHER.read(spark, data_dir)
    )


def retry_inflated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station-days whose counts and means are distorted by duplicate staged rows."""
    return reports.find_days_with_duplicates(OBSERVATIONS.read(spark, data_dir))


def repeated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station-hours with conflicting reports."""
    return reports.find_conflicting_hours(OBSERVATIONS.read(spark, data_dir))


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values per station and measure. Loads average these unvalidated."""
    return reports.count_implausible_values(OBSERVATIONS.read(spark, data_dir))


def screened_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily summary, excluding duplicates, invalid hours and implausible values."""
    return reports.summarize_cleaned_reports(OBSERVATIONS.read(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures that spike relative to both neighbours and distort daily extremes."""
    return reports.find_spikes(OBSERVATIONS.read(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a sensor kept reporting the same temperature."""
    return reports.find_stuck_runs(OBSERVATIONS.read(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each station's daily series."""
    return coverage.find_date_gaps(WEATHER.read(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily table's completeness per station and year."""
    return coverage.yearly_coverage(WEATHER.read(spark, data_dir))


def duplicate_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same station, to avoid double counting."""
    return duplicates.find_duplicate_groups(WEATHER.read(spark, data_dir))


def merged_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows with each renumbered station's series merged under one id."""
    return duplicates.merge_duplicate_series(WEATHER.read(spark, data_dir))
