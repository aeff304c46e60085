"""Load typed reports from a staging table into the daily table."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from dayvane.errors import InvalidInputError
from dayvane.functions.measures import has_valid_id_length
from dayvane.operators.parsing import report_fault
from dayvane.operators.summary import summarize
from dayvane.plans.staging import LoadReport, build_lineage_columns, derive_run_name
from dayvane.schema import HISTORICAL_ID_LENGTH, MAX_ID_LENGTH, MISSING, STAGING_COLUMNS
from dayvane.tables.daily import DailyTable

logger = logging.getLogger(__name__)


def filter_loadable_reports(
    reports: DataFrame, max_id_length: int = MAX_ID_LENGTH
) -> DataFrame:
    """Keep reports whose station id has a valid length for the daily table."""
    return reports.filter(has_valid_id_length(max_length=max_id_length))


def summarize_loadable_days(
    reports: DataFrame, max_id_length: int = MAX_ID_LENGTH
) -> DataFrame:
    """Aggregate reports with a valid station id and date into daily rows."""
    return summarize(filter_loadable_reports(reports, max_id_length))


def get_rejected_reports(
    reports: DataFrame, max_id_length: int = MAX_ID_LENGTH
) -> DataFrame:
    """Return invalid reports, serialized in the raw line format for the quarantine."""
    fields_sql = ", ".join(
        f"nvl(string({name}), '{MISSING}')" for name in STAGING_COLUMNS
    )
    return (
        reports.withColumn("fault", report_fault(max_id_length))
        .filter("fault IS NOT NULL")
        .selectExpr(
            "station_id AS source", f"concat_ws(' ', {fields_sql}) AS value", "fault"
        )
    )


def quarantine_rejected_reports(
    reports: DataFrame, table: DailyTable, run: str, max_id_length: int, strict: bool
) -> dict[str, int]:
    """Quarantine invalid reports and count them by fault. With ``strict``, raise if any exist."""
    fault_counts = table.quarantine.record(
        run, get_rejected_reports(reports, max_id_length)
    )
    if strict and fault_counts:
        raise InvalidInputError(f"{run} met bad input: {fault_counts}")
    return fault_counts


def upsert_reports(
    reports: DataFrame, target: str, run_date: date | None = None, strict: bool = False
) -> LoadReport:
    """Aggregate staged reports and upsert the daily rows, quarantining invalid ids and dates.

    ``run_date`` is the date the reports were fetched; older snapshots cannot overwrite the rows.
    """
    table = DailyTable(reports.sparkSession, target).create()
    run = derive_run_name("staged-upsert", reports)
    fault_counts = quarantine_rejected_reports(
        reports, table, run, MAX_ID_LENGTH, strict
    )
    table.merge(
        summarize_loadable_days(reports).withColumns(
            build_lineage_columns("daily", run_date)
        )
    )
    return LoadReport(run, fault_counts, table.version())


def append_reports(
    reports: DataFrame, target: str, run_date: date | None = None, strict: bool = False
) -> dict[int, int]:
    """Aggregate staged reports for closed years and insert each calendar year atomically.

    Returns a mapping from each rejected year to the number of its daily rows that already exist.
    """
    table = DailyTable(reports.sparkSession, target).create()
    run = derive_run_name("staged-append", reports)
    quarantine_rejected_reports(reports, table, run, HISTORICAL_ID_LENGTH, strict)
    daily_rows = summarize_loadable_days(reports, HISTORICAL_ID_LENGTH)
    conflicts = table.insert_years(
        daily_rows.withColumns(build_lineage_columns("historical", run_date))
    )
    if conflicts:
        logger.warning("%s refused years that repeat stored days: %s", run, conflicts)
    return conflicts
