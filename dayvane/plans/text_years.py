"""Yearly loads from combined text files: stage, aggregate, append and clean up."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dayvane.operators.summary import summarize
from dayvane.plans import ingest
from dayvane.plans.backfill import build_run_name
from dayvane.plans.staged_reports import (
    filter_loadable_reports,
    quarantine_rejected_reports,
)
from dayvane.plans.staging import build_lineage_columns
from dayvane.plans.strict_years import compute_day_stats
from dayvane.schema import HISTORICAL_ID_LENGTH, STAGING_COLUMNS
from dayvane.sources.files import ManagedFolder
from dayvane.sources.scratch import temporary_copy
from dayvane.tables.daily import DailyTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TextBackfillResult:
    """Per-file outcomes (``files``) and years that conflicted with existing rows (``failed``)."""

    files: DataFrame
    failed: list[int]


def append_text_years(
    lines: DataFrame, years: Collection[int], target: str, strict: bool = False
) -> TextBackfillResult:
    """Append the daily aggregates of each year folder atomically, in ascending year order.

    A file with a malformed line is rejected entirely. Rows with an invalid date or id are
    quarantined; with ``strict``, they fail the job before it writes to the table. A year fails if
    any of its days is already in the table or was loaded from an earlier year's files. Staging
    partitions of failed years are kept under ``_stages``; the others are deleted. All years share
    one scan and one commit, so retries and reruns are idempotent.
    """
    spark = lines.sparkSession
    run = build_run_name("text", years)
    table = DailyTable(spark, target).create()
    staging_dir = ManagedFolder(f"{table.uri}/_stages", "text")
    selected_lines = ingest.filter_by_folder_years(lines, years)
    with ingest.accepted_lines(
        selected_lines, table.uri, f"{run}-lines", HISTORICAL_ID_LENGTH
    ) as accepted:
        parsed = accepted.selectExpr(
            *STAGING_COLUMNS, f"{ingest.FOLDER_YEAR_EXPR} AS file_year"
        )
        parsed.write.partitionBy("file_year").parquet(staging_dir.uri)
    reports = spark.read.schema(parsed.schema).parquet(staging_dir.uri)
    quarantine_rejected_reports(reports, table, run, HISTORICAL_ID_LENGTH, strict)

    summary = summarize(
        filter_loadable_reports(reports, HISTORICAL_ID_LENGTH), ["file_year"]
    )
    with temporary_copy(summary, "days") as daily_rows:
        loaded_years, failed_years = set(), []
        existing = table.read(years=table.store.partitions_of(daily_rows))
        for year in sorted(compute_day_stats(daily_rows, existing).collect()):
            if year.repeats_stored or loaded_years.intersection(year.shares_with):
                failed_years.append(year.file_year)
            else:
                loaded_years.add(year.file_year)
        new_rows = daily_rows.filter(col("file_year").isin(loaded_years)).withColumns(
            build_lineage_columns("historical")
        )
        table.insert(new_rows.withColumnRenamed("file_year", "source_year"))

    for year in loaded_years:
        staging_dir.discard(f"file_year={year}")
    if failed_years:
        logger.warning(
            "%s repeat stored days; their stages are in %s",
            failed_years,
            staging_dir.uri,
        )
    else:
        staging_dir.discard()
    return TextBackfillResult(
        ingest.file_report_table(spark, table.uri).read(), failed_years
    )
