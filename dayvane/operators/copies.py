"""Snapshots of fetched files. A *copy* is all lines of one ``file_name`` and ``snapshot_date``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayvane.operators.lookup import Lookup

COPY_KEY = ["file_name", "snapshot_date"]


def latest_snapshots(lines: DataFrame) -> Lookup:
    """Build a lookup of the latest ``snapshot_date`` for each file."""
    latest_df = lines.groupBy("file_name").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    return Lookup(latest_df, COPY_KEY)


def filter_latest_copies(lines: DataFrame) -> DataFrame:
    """Keep only the lines from each file's latest snapshot, before any parsing."""
    return latest_snapshots(lines).join_to(lines, "left_semi")
