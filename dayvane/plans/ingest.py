"""Bulk-load combined text files into staging tables. Loading is all-or-nothing per file.

The input has one row per line, with columns ``file_path`` (``raw/YYYY/NAME.txt``) and ``value``.
"""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from dayvane.operators.listing import filter_by_year_folders
from dayvane.operators.lookup import Lookup
from dayvane.operators.parsing import validate_combined_lines
from dayvane.plans.backfill import build_run_name
from dayvane.plans.mirror import RAW_FOLDER
from dayvane.plans.staging import derive_run_name, stage_lines
from dayvane.schema import HISTORICAL_ID_LENGTH, MAX_ID_LENGTH, STAGING_COLUMNS
from dayvane.tables.quarantine import Quarantine
from dayvane.tables.stored import StoredTable

logger = logging.getLogger(__name__)

_TEXT_FILE_PATTERN = rf"\A{RAW_FOLDER}/[0-9]{{4}}/[^/]*\.txt\z"
FOLDER_YEAR_EXPR = f"int(substring(source, {len(RAW_FOLDER) + 2}, 4))"

_REPORT_COLUMNS = {
    "file_path": "string",
    "year": "int",
    "n_lines": "bigint",
    "n_bad_lines": "bigint",
    "loaded": "boolean",
    "n_staged": "bigint",
}


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all text files in the year folders under ``folder``, splitting lines on LF only."""
    lines = spark.read.text(f"{folder}/[0-9][0-9][0-9][0-9]/*.txt", lineSep="\n")
    path_expr = f"concat('{RAW_FOLDER}/', substring_index(_metadata.file_path, '/', -2)) AS file_path"
    return lines.selectExpr(path_expr, "value")


def staging_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the staging table of typed reports, partitioned by source folder year."""
    return StoredTable(spark, path, STAGING_COLUMNS, partition_by=FOLDER_YEAR_EXPR)


def file_report_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the per-file status table for the latest load of the staging table at ``path``."""
    return StoredTable(spark, f"{path}/_files", _REPORT_COLUMNS)


def ingest_day(lines: DataFrame, run_date: date, target: str) -> DataFrame:
    """Overwrite the staging table with the combined files from one daily run."""
    path = col("file_path")
    is_run_file = path.startswith(f"{RAW_FOLDER}/{run_date.year:04d}/") & path.contains(
        str(run_date)
    )
    with accepted_lines(
        lines.filter(is_run_file), target, f"ingest-{run_date}", MAX_ID_LENGTH
    ) as rows:
        staging_table(lines.sparkSession, target).replace(rows)
    return file_report_table(lines.sparkSession, target).read()


def ingest_years(
    lines: DataFrame, target: str, years: Collection[int] | None = None
) -> DataFrame:
    """Stage the files for ``years`` (default: all), overwriting the matching year partitions."""
    spark = lines.sparkSession
    run_name = (
        derive_run_name("ingest", lines)
        if years is None
        else build_run_name("ingest", years)
    )
    selected_lines = lines if years is None else filter_by_folder_years(lines, years)
    with accepted_lines(selected_lines, target, run_name, HISTORICAL_ID_LENGTH) as rows:
        report = file_report_table(spark, target).read()
        years_with_files = [
            row.year for row in report.select("year").distinct().collect()
        ]
        staging_table(spark, target).replace(rows, years_with_files)
    return report


def filter_by_folder_years(lines: DataFrame, years: Collection[int]) -> DataFrame:
    """Filter to lines from files in the given year folders."""
    keyed_lines = lines.withColumnRenamed("file_path", "object_key")
    return filter_by_year_folders(keyed_lines, years, f"{RAW_FOLDER}/").toDF(
        *lines.columns
    )


@contextmanager
def accepted_lines(
    lines: DataFrame, target: str, run: str, max_id_length: int
) -> Iterator[DataFrame]:
    """Yield the parsed rows from files that contain no invalid lines.

    Invalid lines go to the quarantine of ``target``; its file report records every file's status.
    """
    spark = lines.sparkSession
    selected_lines = lines.filter(col("file_path").rlike(_TEXT_FILE_PATTERN))
    validated_lines = validate_combined_lines(
        selected_lines.selectExpr("file_path AS source", "value"), max_id_length
    )
    with stage_lines(
        validated_lines, Quarantine(spark, target), run, keep=["source"]
    ) as stage:
        file_report_table(spark, target).replace(_compute_file_outcomes(stage.rows))
        report = file_report_table(spark, target).read()
        rejected_files = Lookup(
            report.filter("NOT loaded").selectExpr("file_path AS source"), ["source"]
        )
        if rejected_files.n_rows:
            logger.warning(
                "%s refused %d files with bad lines", run, rejected_files.n_rows
            )
        yield rejected_files.join_to(stage.rows, "left_anti")


def _compute_file_outcomes(validated_lines: DataFrame) -> DataFrame:
    counts = validated_lines.groupBy("source").agg(
        count("*").alias("n_lines"), count("fault").alias("n_bad_lines")
    )
    return counts.selectExpr(
        "source AS file_path",
        f"{FOLDER_YEAR_EXPR} AS year",
        "n_lines",
        "n_bad_lines",
        "n_bad_lines = 0 AS loaded",
        "if(n_bad_lines = 0, n_lines, 0) AS n_staged",
    )
