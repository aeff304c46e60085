"""Set up the daily table and orchestrate its load jobs."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dayvane import periods
from dayvane.operators.merging import find_invalid_keys
from dayvane.plans.backfill import load_years
from dayvane.plans.daily import load_recent_changes
from dayvane.plans.parallel import run_concurrently
from dayvane.plans.staging import LoadReport
from dayvane.sources.scratch import temporary_copy
from dayvane.tables.daily import DailyTable, to_quarantine_rows


def migrate_rows(df: DataFrame, target: str) -> LoadReport:
    """Create the daily table if it does not exist and migrate existing daily rows into it.

    Rows with a null key or an invalid ID length are quarantined. So are all rows with a duplicate
    key, since there is no way to tell which is correct. The remaining rows are upserted.
    """
    table = DailyTable(df.sparkSession, target).create()
    with temporary_copy(
        find_invalid_keys(df).toDF("bad_id", "bad_date", "fault"), "keys"
    ) as invalid_keys:
        join_condition = expr("station_id <=> bad_id AND date <=> bad_date")
        rejected_counts = table.quarantine.record(
            "migration", to_quarantine_rows(df.join(invalid_keys, join_condition))
        )
        table.merge(df.join(invalid_keys, join_condition, "left_anti"))
    return LoadReport("migration", rejected_counts, table.version())


def initial_load(
    spark: SparkSession, run_time: datetime, source: str, target: str
) -> list[LoadReport]:
    """Create the table, backfill the closed years, then run the first daily load.

    Safe to rerun after an interruption: a backfill that already committed is skipped.
    """
    years = periods.get_closed_years(run_time)
    return [
        load_years(spark, years, source, target, load_id="initial-backfill"),
        load_recent_changes(spark, run_time, source, target),
    ]


def load_concurrently(
    spark: SparkSession,
    run_time: datetime,
    source: str,
    target: str,
    n_backfills: int = 3,
) -> list[LoadReport]:
    """Run the daily job concurrently with insert-only backfills that split the closed years.

    The runs are independent and could also be separate applications. Each commits atomically and
    retries the merge for any year that was modified concurrently. The backfills write disjoint
    years and never overwrite a row, so the result does not depend on commit order.
    """
    years = periods.get_closed_years(run_time)
    run_backfill = partial(load_years, spark, on_conflict="keep", own_year_only=True)
    return run_concurrently(
        spark,
        partial(load_recent_changes, spark, run_time, source, target),
        *(
            partial(run_backfill, years[i::n_backfills], source, target)
            for i in range(n_backfills)
        ),
    )
