"""Version history of daily rows (SCD Type 2), supporting point-in-time reads of any past run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    nvl,
    sort_array,
    struct,
    unix_date,
)

from dayvane.operators.merging import MergeRule
from dayvane.operators.summary import finalize_daily_rows
from dayvane.plans.snapshots import check_snapshot_lines
from dayvane.plans.staging import LoadReport, derive_run_name, stage_aggregates
from dayvane.schema import DAILY_COLUMNS, DAILY_KEY, DAILY_VALUES
from dayvane.sources.datasets import RAW_LINES
from dayvane.tables.quarantine import Quarantine
from dayvane.tables.stored import StoredTable

_VALIDITY_COLUMNS = {"version_no": "int", "valid_from": "date", "valid_to": "date"}

# Sentinel ``seen_on`` value for rows that predate the first snapshot.
_INITIAL_SNAPSHOT_DAY = -(1 << 31)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """Read all row versions with their version number and validity range (null if unbounded)."""
    return _table(spark, history).read().drop("seen_on")


def read_as_of(spark: SparkSession, history: str, snapshot_date: date) -> DataFrame:
    """Read the daily rows that were current after the ``snapshot_date`` snapshot was loaded."""
    after_snapshot = {
        bound: col(bound) > snapshot_date for bound in ("valid_from", "valid_to")
    }
    is_effective = ~nvl(after_snapshot["valid_from"], lit(False)) & nvl(
        after_snapshot["valid_to"], lit(True)
    )
    return read_history(spark, history).filter(is_effective).select(*DAILY_COLUMNS)


def initialize_history(daily_rows: DataFrame, history: str) -> None:
    """Seed the history with daily rows that predate the first snapshot."""
    _merge_into_history(
        daily_rows.withColumn("seen_on", lit(_INITIAL_SNAPSHOT_DAY)), history
    )


def extend_history(
    spark: SparkSession, landing: str, history: str, since: date | None = None
) -> LoadReport:
    """Merge each snapshot's daily summary into the history, optionally from ``since`` onwards.

    A new version starts whenever a station-day's values change. Each version tracks the snapshots
    it appeared in, so the merge is idempotent and snapshots can be loaded in any order.
    """
    lines = RAW_LINES.read_path(spark, landing)
    run_name = derive_run_name(f"history-{since or 'all'}", lines)
    group_cols = ["snapshot_date"]
    if since:
        lines = lines.filter(col("snapshot_date") >= since)
    with stage_aggregates(
        check_snapshot_lines(lines), Quarantine(spark, history), run_name, group_cols
    ) as stage:
        _merge_into_history(
            finalize_daily_rows(stage.passed, group_cols).withColumn(
                "seen_on", unix_date(*group_cols)
            ),
            history,
        )
    return LoadReport(run_name, stage.refused, _table(spark, history).version())


def _table(spark: SparkSession, history: str) -> StoredTable:
    columns = DAILY_COLUMNS | _VALIDITY_COLUMNS | {"seen_on": "array<int>"}
    return StoredTable(spark, history, columns, "year(date)", DAILY_KEY)


def _merge_into_history(snapshot_rows: DataFrame, history: str) -> None:
    def merge_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return _build_versions(
            existing.unionByName(incoming).withColumn("seen_on", explode("seen_on"))
        )

    table = _table(snapshot_rows.sparkSession, history)
    with table.draft(_build_versions(snapshot_rows), shuffle=False) as batch:
        table.merge(batch, MergeRule(merge_versions, DAILY_KEY))


def _build_versions(snapshot_rows: DataFrame) -> DataFrame:
    """Collapse consecutive unchanged snapshot rows into versions, using a single shuffle.

    The input is deduplicated to one row per station-day and snapshot.
    """
    key_window = Window.partitionBy(*DAILY_KEY)
    values = struct(*DAILY_VALUES)
    snapshot_window = key_window.orderBy("seen_on")
    return (
        snapshot_rows.select(*DAILY_COLUMNS, "seen_on")
        .repartition(*DAILY_KEY)
        .dropDuplicates([*DAILY_KEY, "seen_on"])
        .withColumn("begins", ~values.eqNullSafe(lag(values).over(snapshot_window)))
        .withColumn("version_no", count_if("begins").over(snapshot_window))
        .groupBy(*DAILY_COLUMNS, "version_no")
        .agg(sort_array(collect_list("seen_on")).alias("seen_on"))
        .withColumn(
            "valid_from",
            expr(f"date_from_unix_date(nullif(seen_on[0], {_INITIAL_SNAPSHOT_DAY}))"),
        )
        .withColumn(
            "valid_to", lead("valid_from").over(key_window.orderBy("version_no"))
        )
    )
