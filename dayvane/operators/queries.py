"""Named queries for individual load steps. Each takes a SparkSession and a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dayvane.operators import listing, parsing, summary
from dayvane.periods import DEFAULT_RUN_TIME
from dayvane.sources.datasets import ARCHIVES, OBJECT_LISTING, OBSERVATIONS, RAW_LINES


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all source objects under the data prefix, with metadata parsed from their keys."""
    return listing.inventory(OBJECT_LISTING.read(spark, data_dir))


def year_listing_counts(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute each year's load size using only the object listing."""
    return listing.year_counts(OBJECT_LISTING.read(spark, data_dir), run_time)


def recent_files(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List the objects that the daily run at ``run_time`` must fetch."""
    return listing.recently_changed(OBJECT_LISTING.read(spark, data_dir), run_time)


def station_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's station ID, flagging IDs that stripping the wrong year would corrupt."""
    return listing.station_keys(OBJECT_LISTING.read(spark, data_dir))


def compaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each small file to a compaction group of up to 500 files."""
    return listing.compaction_groups(OBJECT_LISTING.read(spark, data_dir))


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix each raw line with its station ID and collapse its whitespace."""
    return parsing.normalize_lines(RAW_LINES.read(spark, data_dir))


def parse_lines(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse valid raw lines into typed staging columns. ``strict`` fails on an invalid line."""
    return parsing.parse_lines(RAW_LINES.read(spark, data_dir), strict)


def daily_summary(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Aggregate station-days with at least four reports. ``strict`` fails on an invalid date."""
    return summary.summarize(OBSERVATIONS.read(spark, data_dir), strict=strict)


def daily_measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that contribute to each daily aggregate, per measure."""
    return summary.compute_measure_stats(OBSERVATIONS.read(spark, data_dir))
