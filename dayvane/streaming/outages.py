"""Detect station outages from a stream of reports.

Instead of individual report times, the job stores each station's *active intervals*: periods with
no long reporting gap. Outages are the gaps between them. Merging intervals is order-independent
and idempotent, so late reports and replays need no special handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from dayvane.functions.dates import hour_number, hour_timestamp
from dayvane.operators import series
from dayvane.operators.lookup import Lookup
from dayvane.operators.merging import MergeRule
from dayvane.operators.summary import filter_valid_times
from dayvane.sources.datasets import OBSERVATIONS
from dayvane.streaming import runner
from dayvane.tables.commits import Load
from dayvane.tables.stored import StoredTable

MAX_SILENT_HOURS = 24

_END_YEAR_EXPR = "year(date_from_unix_date(int(floor(unix_seconds(back_at) / 86400))))"
_ACTIVE_INTERVAL_COLUMNS = {
    "station_id": "string",
    "year": "int",
    "first": "bigint",
    "last": "bigint",
}
_OUTAGE_COLUMNS = {
    "station_id": "string",
    "last_seen": "timestamp",
    "back_at": "timestamp",
    "silent_hours": "bigint",
}


def outage_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the outage table: one row per gap of more than 24 hours, partitioned by end year."""
    return StoredTable(
        spark, f"{target}/outages", _OUTAGE_COLUMNS, _END_YEAR_EXPR, ["station_id"]
    )


def follow_silences(
    spark: SparkSession,
    landing: str,
    target: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a stream that updates the outage table under ``target`` as reports arrive."""
    intervals = StoredTable(
        spark,
        f"{target}/spells",
        _ACTIVE_INTERVAL_COLUMNS,
        "year",
        ["station_id", "first"],
    )
    outages = outage_table(spark, target)

    def load_batch(reports_df: DataFrame, load: Load) -> None:
        with intervals.draft(
            _merge_active_intervals(
                _get_daily_active_intervals(filter_valid_times(reports_df))
            )
        ) as batch:
            if not batch.folders:
                return
            station_ids_df = intervals.read_draft(batch).select("station_id").distinct()
            stations = Lookup(station_ids_df, ["station_id"])
            rule = MergeRule(
                lambda stored_df, new_df: _merge_active_intervals(
                    stored_df.unionByName(new_df)
                ),
                ["station_id"],
            )
            intervals.merge(batch, rule, load)
        # A report cannot affect other stations' outages, or outages that ended before it.
        min_year = min(map(int, batch.folders))
        years = [
            year for year in intervals.log.latest().partitions if int(year) >= min_year
        ]
        outages_df = _find_outages(stations.join_to(intervals.read(), "left_semi"))
        new_df = outages_df.filter(f"{_END_YEAR_EXPR} >= {min_year}")
        outages.rewrite(
            years,
            lambda df: stations.join_to(df, "left_anti").union(new_df),
            load,
            holding=stations,
        )

    return runner.start(
        "outages",
        OBSERVATIONS,
        landing,
        target,
        [intervals, outages],
        load_batch,
        interval,
        max_files,
    )


def _get_daily_active_intervals(reports_df: DataFrame) -> DataFrame:
    """Reduce each station-day to its first and last report, since no outage fits within a day."""
    daily_df = reports_df.groupBy("station_id", "year", "date").agg(
        F.min(hour_number()).alias("first"), F.max(hour_number()).alias("last")
    )
    return daily_df.drop("date")


def _merge_active_intervals(intervals_df: DataFrame) -> DataFrame:
    return series.merge_intervals(intervals_df, "year", MAX_SILENT_HOURS)


def _find_outages(intervals_df: DataFrame) -> DataFrame:
    return series.find_gaps(intervals_df, MAX_SILENT_HOURS).select(
        "station_id",
        hour_timestamp("before").alias("last_seen"),
        hour_timestamp("after").alias("back_at"),
        expr("after - before AS silent_hours"),
    )
