"""Materialized monthly summary, maintained incrementally from the daily table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dayvane.climate.rollups import MONTH_KEY, month_start, station_months
from dayvane.operators.merging import upsert
from dayvane.plans.staged_reports import summarize_loadable_days, get_rejected_reports
from dayvane.plans.staging import LoadReport, build_lineage_columns, derive_run_name
from dayvane.schema import DAILY_KEY, DECIMAL
from dayvane.sources.scratch import temporary_copy
from dayvane.tables.commits import Load
from dayvane.tables.daily import DailyTable
from dayvane.tables.stored import StoredTable

COLUMNS = {
    "station_id": "string",
    "month_start": "date",
    "n_days": "bigint",
    "mean_temperature": "double",
    "lowest_temperature": DECIMAL,
    "highest_temperature": DECIMAL,
}

# Daily columns needed to compute the monthly aggregates.
_SOURCE_COLUMNS = (
    *DAILY_KEY,
    "air_temperature_avg",
    "air_temperature_min",
    "air_temperature_max",
)

# Load ID whose sequence number records the daily table version that the summary reflects.
_UPSTREAM_KEY = "daily-table"


def monthly_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the summary table. Months with no days left keep a tombstone with null ``n_days``."""
    columns = COLUMNS | {"refreshed_in": "int"}
    return StoredTable(spark, path, columns, "year(month_start)", cluster_by=MONTH_KEY)


def read_monthly_summary(monthly: StoredTable) -> DataFrame:
    """Read one row per station and month; ``refreshed`` flags those in the latest upsert batch."""
    manifest = monthly.log.latest()
    monthly_rows = monthly.read(at=manifest).filter("n_days IS NOT NULL")
    return monthly_rows.selectExpr(
        *COLUMNS, f"refreshed_in <=> {manifest.version} AS refreshed"
    )


def build_monthly_summary(daily: DailyTable, monthly: StoredTable) -> None:
    """Rebuild the monthly table from all daily rows."""
    version = daily.version()
    monthly_rows = station_months(daily.read(version=version)).withColumn(
        "refreshed_in", lit(None)
    )
    monthly.replace(monthly_rows, load=Load(_UPSTREAM_KEY, version))


def upsert_reports(
    reports: DataFrame, target: str, monthly_path: str, run_date: date | None = None
) -> LoadReport:
    """Upsert staged reports and refresh the summary at ``monthly_path``, building it if needed."""
    daily = DailyTable(reports.sparkSession, target).create()
    monthly = monthly_table(reports.sparkSession, monthly_path)
    run_name = derive_run_name("staged-upsert", reports)
    if not monthly.version():
        build_monthly_summary(daily, monthly)
    rejected_counts = daily.quarantine.record(run_name, get_rejected_reports(reports))
    daily_rows = summarize_loadable_days(reports).withColumns(
        build_lineage_columns("daily", run_date)
    )
    upsert_and_refresh(daily_rows, daily, monthly)
    return LoadReport(run_name, rejected_counts, daily.version())


def upsert_and_refresh(
    daily_rows: DataFrame, daily: DailyTable, monthly: StoredTable
) -> None:
    """Upsert daily rows, then recompute their station-months and any changed by other jobs.

    Months are recomputed from the daily table instead of from deltas, since a replaced row may
    have held the monthly min or max. If interrupted between the two steps, both are safe to rerun.
    """
    with daily.checked(daily_rows) as batch:
        pre_merge_manifest = daily.store.log.latest()
        daily.store.merge(batch, upsert())
        monthly_manifest = monthly.log.latest()
        daily_manifest = daily.store.log.latest()
        synced_manifest = daily.store.log.at(monthly_manifest.loads[_UPSTREAM_KEY])
        if synced_manifest == daily_manifest:
            monthly.commit([])
            return
        upserted_rows = daily.store.read_draft(batch).withColumn(
            "refreshed_in", lit(monthly_manifest.version + 1)
        )
        # The batch contains every key changed by this upsert, so the files it rewrote only need to
        # be diffed if another job committed concurrently. An empty batch creates no commit.
        is_only_writer = daily_manifest.version == pre_merge_manifest.version + bool(
            batch.folders
        )
        changed_rows = daily.store.differences(
            synced_manifest,
            pre_merge_manifest if is_only_writer else daily_manifest,
            _SOURCE_COLUMNS,
        )
        affected_months = (
            upserted_rows.unionByName(changed_rows, allowMissingColumns=True)
            .groupBy("station_id", month_start())
            .agg(F.max("refreshed_in").alias("refreshed_in"))
        )
        source_rows = daily.store.read(
            daily_manifest.changed_since(synced_manifest), daily_manifest
        ).select("*", month_start())
        with temporary_copy(affected_months, "touched-months") as stale_months:
            recomputed = station_months(
                source_rows.join(stale_months, MONTH_KEY, "left_semi")
            )
            with monthly.draft(
                stale_months.join(recomputed, MONTH_KEY, "left"), shuffle=False
            ) as monthly_batch:
                monthly.merge(
                    monthly_batch,
                    upsert(MONTH_KEY),
                    Load(_UPSTREAM_KEY, daily_manifest.version),
                )
