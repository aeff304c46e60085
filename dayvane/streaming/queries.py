"""Named queries that run a stream over a data folder to completion and return its output.

Each query uses the dataset's files as the landing folder and a new shared folder as the target.
"""

from pyspark.sql import DataFrame, SparkSession

from dayvane.sources.datasets import ARCHIVES, OBSERVATIONS, RAW_LINES
from dayvane.sources.scratch import create_scratch_folder
from dayvane.streaming import archives, live_days, new_lines, outages, snapshots
from dayvane.tables.daily import create_working_copy


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fetched file copies into a working copy of the daily table and return its rows."""
    table = create_working_copy(spark, data_dir)
    snapshots.follow_snapshots(
        spark, RAW_LINES.pattern(data_dir), table.uri
    ).awaitTermination()
    return table.read()


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all archives through decompression, validation and staging, and return the ledger."""
    target = create_scratch_folder(spark, "archives")
    archives.follow_archives(
        spark, ARCHIVES.pattern(data_dir), target
    ).awaitTermination()
    return archives.read_ledger(spark, target)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reports and return the live daily summaries."""
    target = create_scratch_folder(spark, "live-days")
    live_days.follow_reports(
        spark, OBSERVATIONS.pattern(data_dir), target
    ).awaitTermination()
    return live_days.read_live_days(spark, target)


def stream_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fetched lines and return the deduplicated report feed."""
    target = create_scratch_folder(spark, "feed")
    new_lines.follow_lines(
        spark, RAW_LINES.pattern(data_dir), target
    ).awaitTermination()
    return new_lines.feed_table(spark, target).read()


def stream_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reports and return the station outages longer than 24 hours."""
    target = create_scratch_folder(spark, "outages")
    outages.follow_silences(
        spark, OBSERVATIONS.pattern(data_dir), target
    ).awaitTermination()
    return outages.outage_table(spark, target).read()
