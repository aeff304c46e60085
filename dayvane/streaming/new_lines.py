"""Deduplicate overlapping file snapshots into a feed that contains each distinct report once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dayvane.operators.merging import insert_if_absent
from dayvane.operators.parsing import parse_lines
from dayvane.schema import STAGING_COLUMNS
from dayvane.sources.datasets import RAW_LINES
from dayvane.streaming import runner
from dayvane.tables.commits import Load
from dayvane.tables.stored import StoredTable


def feed_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the append-only table of distinct reports, partitioned by report month."""
    return StoredTable(
        spark, target, STAGING_COLUMNS, "year * 100 + month", STAGING_COLUMNS
    )


def follow_lines(
    spark: SparkSession,
    landing: str,
    target: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a stream that appends valid lines to the feed, deduplicated on all 13 parsed columns.

    Duplicates can arrive arbitrarily late, so streaming deduplication would need unbounded state.
    The feed table already contains every report, so each micro-batch is instead checked against
    the month partitions that it touches.
    """
    table = feed_table(spark, target)

    def load_batch(lines: DataFrame, load: Load) -> None:
        reports = parse_lines(lines).selectExpr(*STAGING_COLUMNS).distinct()
        with table.draft(reports, shuffle=False) as batch:
            table.merge(batch, insert_if_absent(STAGING_COLUMNS), load)

    return runner.start(
        "new-lines",
        RAW_LINES,
        landing,
        target,
        [table],
        load_batch,
        interval,
        max_files,
    )
