"""Streaming version of the daily job: upsert daily rows from file copies as snapshots arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from dayvane.operators import merging
from dayvane.operators.copies import COPY_KEY
from dayvane.operators.lookup import Lookup
from dayvane.operators.parsing import LINE_KEY
from dayvane.operators.summary import finalize_daily_rows
from dayvane.plans.snapshots import check_snapshot_lines
from dayvane.plans.staging import stage_aggregates
from dayvane.sources.datasets import RAW_LINES
from dayvane.streaming import runner
from dayvane.tables.commits import Load
from dayvane.tables.daily import DailyTable

# When several copies contain a station-day, keep the highest by these columns, compared in order.
PRECEDENCE = ("snapshot_date", "n_records", "file_name")


def follow_snapshots(
    spark: SparkSession, landing: str, target: str, interval: str | None = None
) -> StreamingQuery:
    """Stream the snapshot folders in ``landing`` into the daily table at ``target``.

    Each copy must land atomically, which :func:`~dayvane.plans.snapshots.land_snapshot` ensures.
    A batch reads all available files, so it never sees a partial copy. The only state is the
    source copy recorded with each row: a late, older copy or a redelivered one either ranks below
    the stored row or reproduces it.
    """
    table = DailyTable(spark, target).create()

    def load_batch(lines_df: DataFrame, load: Load) -> None:
        checked_df = check_snapshot_lines(_deduplicate_lines(lines_df))
        with stage_aggregates(
            checked_df, table.quarantine, str(load), COPY_KEY
        ) as stage:
            daily_df = merging.deduplicate_by_rank(
                finalize_daily_rows(stage.passed, COPY_KEY), *PRECEDENCE
            )
            rule = merging.upsert_unless_older(*PRECEDENCE)
            table.merge(
                daily_df.withColumn("loaded_by", lit("stream")),
                rule,
                load,
                few_years=True,
            )

    tables = [table.store]
    return runner.start(
        "snapshots", RAW_LINES, landing, target, tables, load_batch, interval
    )


def _deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Keep each line of a copy from one input file, even if the copy was redelivered or split.

    Only copies that span multiple files are shuffled for deduplication.
    """
    tagged_df = lines_df.withColumn("file", xxhash64("_metadata.file_path"))
    is_multi_file = expr("min(file) < max(file) AS in_several")
    multi_file_copies = Lookup(
        tagged_df.groupBy(*COPY_KEY).agg(is_multi_file).filter("in_several"), COPY_KEY
    )
    if not multi_file_copies.n_rows:
        return lines_df
    rank = F.rank().over(Window.partitionBy(*LINE_KEY).orderBy("file"))
    deduped_df = (
        multi_file_copies.join_to(tagged_df, "left_semi")
        .withColumn("rank", rank)
        .filter("rank = 1")
    )
    return multi_file_copies.join_to(lines_df, "left_anti").unionByName(
        deduped_df.select(*lines_df.columns)
    )
