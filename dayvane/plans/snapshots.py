"""Land and load snapshots, each holding the raw lines of the files fetched on one day.

A landing folder has one Parquet partition, ``snapshot_date=YYYY-MM-DD``, per fetch. Unpartitioned
Parquet files with a ``snapshot_date`` column are also supported.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from dayvane import periods
from dayvane.functions.keys import key_file_name
from dayvane.operators import merging
from dayvane.operators.copies import filter_latest_copies
from dayvane.operators.parsing import LINE_KEY, validate_lines, find_invalid_lines
from dayvane.operators.summary import (
    finalize_daily_rows,
    filter_valid_dates,
    compute_daily_aggregates,
)
from dayvane.plans.extract import skipped_archives
from dayvane.plans.staging import (
    LoadReport,
    derive_run_name,
    stage_lines,
    stage_aggregates,
)
from dayvane.quality.feeds import find_orphaned_days
from dayvane.schema import DAILY_KEY
from dayvane.sources import files
from dayvane.sources.archives import sound_lines, unpack
from dayvane.sources.datasets import RAW_LINES
from dayvane.sources.scratch import qualify_path, temporary_copy
from dayvane.sources.year_folders import ArchiveFiles
from dayvane.tables.daily import DailyTable, to_quarantine_rows
from dayvane.tables.quarantine import Quarantine
from dayvane.tables.stored import StoredTable

_FAULT_COUNT_COLUMNS = {"snapshot_date": "date", "fault": "string", "n_lines": "bigint"}


def land_snapshot(archives: DataFrame, snapshot_date: date, landing: str) -> bool:
    """Unpack one fetch and publish it atomically as a snapshot partition.

    Snapshots are immutable: returns ``False`` if one already exists for the date.
    """
    gzip_archives = archives.filter(col("object_key").endswith(".gz"))
    return _land(unpack(gzip_archives, split_large=False), snapshot_date, landing)


def land_recent_changes(
    spark: SparkSession, run_time: datetime, source: str, landing: str
) -> bool:
    """Land a snapshot of the open year's archives modified in the 24 hours before the run.

    Only those files are read. Corrupt archives and unexpected files go to the landing quarantine.
    """
    year = periods.get_open_year(run_time)
    cutoff = periods.get_change_cutoff(run_time)
    changed_files = ArchiveFiles.find(spark, source, [year], cutoff)
    return _land(changed_files.blocks(), periods.to_utc(run_time).date(), landing)


def _land(unpacked: DataFrame, snapshot_date: date, landing: str) -> bool:
    spark = unpacked.sparkSession
    landing = qualify_path(spark, landing)
    partition_path = f"{landing}/snapshot_date={snapshot_date}"
    if files.list_names(partition_path):
        return False
    temp_dir = files.ManagedFolder(landing, "_draft")
    try:
        with temporary_copy(unpacked, "blocks") as blocks:
            Quarantine(spark, landing).record(
                f"snapshot-{snapshot_date}", skipped_archives(blocks)
            )
            file_name = key_file_name().alias("file_name")
            sound_lines(blocks).select(file_name, "line_no", "value").write.parquet(
                temp_dir.uri
            )
        return temp_dir.publish_as(partition_path)
    finally:
        temp_dir.discard()


def check_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Validate snapshot lines and add the ``source`` column required for staging."""
    return validate_lines(lines).withColumn("source", col("file_name"))


def catch_up(
    spark: SparkSession,
    landing: str,
    target: str,
    since: date | None = None,
    strict: bool = False,
) -> LoadReport:
    """Upsert a backlog of snapshots in one batch, with the same result as running each daily load.

    Snapshots are aggregated separately, and each station-day comes from the latest snapshot with
    at least four reports for it. Existing rows from a newer snapshot are not overwritten.
    Snapshots dated before ``since`` are not read.
    """
    table = DailyTable(spark, target).create()
    lines = RAW_LINES.read_path(spark, landing)
    run = derive_run_name(f"catch-up-{since or 'all'}", lines)
    if since:
        lines = lines.filter(col("snapshot_date") >= since)
    validated = check_snapshot_lines(lines)
    snapshot_cols = ["snapshot_date"]
    with stage_aggregates(
        validated, table.quarantine, run, snapshot_cols, strict=strict
    ) as stage:
        daily_rows = merging.deduplicate_by_rank(
            finalize_daily_rows(stage.passed, snapshot_cols), *snapshot_cols
        )
        merge_rule = merging.upsert_unless_older(*snapshot_cols)
        table.merge(
            daily_rows.withColumn("loaded_by", lit("daily")), merge_rule, few_years=True
        )
    return LoadReport(run, stage.refused, table.version())


def rebuild(
    spark: SparkSession, landing: str, target: str, strict: bool = False
) -> LoadReport:
    """Overwrite the table with daily aggregates from the latest copy of each file.

    Unlike an upsert, this also removes days that were deleted from the source.
    """
    table = DailyTable(spark, target)
    lines = filter_latest_copies(RAW_LINES.read_path(spark, landing))
    with stage_lines(
        check_snapshot_lines(lines), table.quarantine, "rebuild", strict
    ) as stage:
        aggregates = compute_daily_aggregates(
            filter_valid_dates(stage.passed),
            (),
            F.max("snapshot_date").alias("snapshot_date"),
        )
        daily_rows = finalize_daily_rows(aggregates, ["snapshot_date"])
        table.replace(daily_rows.withColumn("loaded_by", lit("rebuild")))
    return LoadReport("rebuild", stage.refused, table.version())


def retract(
    spark: SparkSession, landing: str, target: str, dry_run: bool = False
) -> LoadReport:
    """Delete daily rows that are no longer backed by the latest copy of their source file.

    An upsert never deletes, and a rebuild requires a copy of every file. This job keeps rows whose
    file has no copy, and rows loaded from a newer source than the one in ``landing``. Deleted rows
    are saved to the table's quarantine. With ``dry_run``, they are only counted.
    """
    table = DailyTable(spark, target)
    existing = table.read("snapshot_date")
    run = f"retraction-{table.version()}"
    orphans = find_orphaned_days(RAW_LINES.read_path(spark, landing), existing)
    to_delete = (
        existing.join(
            orphans.selectExpr(*DAILY_KEY, "snapshot_date AS newest_copy"), DAILY_KEY
        )
        .filter("snapshot_date IS NULL OR snapshot_date < newest_copy")
        .withColumn("fault", lit("withdrawn"))
    )
    if dry_run:
        return LoadReport(
            run, dict(to_delete.groupBy("fault").count().collect()), table.version()
        )
    with temporary_copy(to_delete, "withdrawn") as rows:
        fault_counts = table.quarantine.record(run, to_quarantine_rows(rows))
        table.delete(rows)
    return LoadReport(run, fault_counts, table.version())


def quarantine_invalid_lines(
    lines: DataFrame, target: str
) -> tuple[DataFrame, DataFrame]:
    """Quarantine invalid snapshot lines without loading any data.

    Returns the invalid lines and their counts by snapshot and fault, as stored under ``target``.
    """
    quarantine = Quarantine(lines.sparkSession, target)
    quarantine.record(
        "screening", find_invalid_lines(lines).withColumnRenamed("file_name", "source")
    )
    invalid = quarantine.lines("screening").withColumnRenamed("source", "file_name")
    counts_table = StoredTable(
        lines.sparkSession, f"{target}/_fault_counts", _FAULT_COUNT_COLUMNS
    )
    counts_table.replace(
        invalid.groupBy("snapshot_date", "fault").agg(count("*").alias("n_lines"))
    )
    return invalid.select(*LINE_KEY, "value", "fault"), counts_table.read()
