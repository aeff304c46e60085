"""Incrementally update daily summaries from a stream of individual reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dayvane.operators.merging import MergeRule
from dayvane.operators.summary import (
    AGGREGATE_COLUMNS,
    filter_valid_dates,
    compute_daily_aggregates,
    merge_aggregates,
    with_means,
)
from dayvane.schema import DAILY_COLUMNS, DAILY_KEY, MIN_RECORDS
from dayvane.sources.datasets import OBSERVATIONS
from dayvane.streaming import runner
from dayvane.tables.commits import Load
from dayvane.tables.stored import StoredTable

_ACCUMULATE_RULE = MergeRule(
    lambda stored, incoming: with_means(merge_aggregates(stored.unionByName(incoming))),
    DAILY_KEY,
)


def read_live_days(spark: SparkSession, target: str) -> DataFrame:
    """Read the daily summary of all reports processed so far, without validating station ids."""
    return (
        _table(spark, target)
        .read()
        .filter(f"n_records >= {MIN_RECORDS}")
        .select(*DAILY_COLUMNS)
    )


def follow_reports(
    spark: SparkSession,
    landing: str,
    target: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a stream that merges each micro-batch of reports into the stored daily aggregates.

    The table stores the counts and sums used to compute the means, even for days still below
    ``MIN_RECORDS``. This keeps the stream stateless no matter how late a report arrives.
    """
    table = _table(spark, target)

    def load_batch(reports: DataFrame, load: Load) -> None:
        with table.draft(
            with_means(compute_daily_aggregates(filter_valid_dates(reports)))
        ) as batch:
            table.merge(batch, _ACCUMULATE_RULE, load)

    return runner.start(
        "live-days",
        OBSERVATIONS,
        landing,
        target,
        [table],
        load_batch,
        interval,
        max_files,
    )


def _table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(
        spark, target, AGGREGATE_COLUMNS | DAILY_COLUMNS, "year(date)", DAILY_KEY
    )
