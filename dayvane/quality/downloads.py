"""Audits of the ingestion pipeline, from the source object store to daily rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from dayvane import periods
from dayvane.functions import keys
from dayvane.functions.keys import DATA_PREFIX
from dayvane.operators.listing import filter_by_year_folders, regular_objects
from dayvane.operators.parsing import validate_archives
from dayvane.schema import MIN_RECORDS
from dayvane.sources.archives import unpack


def find_download_backlog(
    listing: DataFrame, archives: DataFrame, prefix: str = DATA_PREFIX
) -> DataFrame:
    """Find regular objects whose download is missing, stale, the wrong size or no longer listed."""
    listed = listing.filter(keys.is_regular_key(prefix)).selectExpr(
        "object_key", "last_modified AS listed_at", "size_bytes AS listed_bytes"
    )
    fetched = archives.filter(keys.is_regular_key(prefix)).selectExpr(
        "object_key",
        "last_modified AS fetched_at",
        "bigint(length(content)) AS fetched_bytes",
    )
    status_sql = """CASE
        WHEN fetched_at IS NULL THEN 'missing'
        WHEN listed_at IS NULL THEN 'withdrawn'
        WHEN listed_at > fetched_at THEN 'stale'
        WHEN listed_bytes != fetched_bytes THEN 'size_mismatch'
    END AS status"""
    return (
        listed.join(fetched, "object_key", "full")
        .selectExpr("object_key", status_sql, "listed_bytes", "fetched_bytes")
        .filter("status IS NOT NULL")
    )


def find_late_changes(
    listing: DataFrame, run_time: datetime, prefix: str = DATA_PREFIX
) -> DataFrame:
    """Summarize each closed year's objects modified after year end, which daily runs miss."""
    closed_listing = filter_by_year_folders(
        listing, periods.get_closed_years(run_time), prefix
    )
    modified_at = col("last_modified")
    is_late = modified_at >= expr("make_timestamp_ltz(year + 1, 1, 1, 0, 0, 0, 'UTC')")
    return (
        regular_objects(closed_listing, prefix)
        .groupBy("year")
        .agg(
            count("*").alias("n_objects"),
            count_if(is_late).alias("n_late"),
            F.sum(when(is_late, col("size_bytes")).otherwise(0)).alias("late_bytes"),
            count_if(modified_at > periods.get_change_cutoff(run_time)).alias(
                "n_last_day"
            ),
            F.max(modified_at).alias("newest_change"),
        )
    )


def compute_ingest_funnel(archives: DataFrame, prefix: str = DATA_PREFIX) -> DataFrame:
    """Count archives, lines and days at each ingestion step per file year, decoding only once."""
    validated = validate_archives(unpack(archives.filter(keys.is_regular_key(prefix))))
    is_valid = "line_no IS NOT NULL AND fault IS NULL"
    # Rows other than valid lines share one group per year, which is reduced by map-side aggregation.
    daily_counts = validated.groupBy(
        keys.key_year(prefix, "source").alias("file_year"),
        expr(f"if({is_valid}, station_id, NULL) AS station"),
        expr(f"if({is_valid}, make_date(year, month, day), NULL) AS date"),
    ).agg(
        expr("count_if(nvl(line_no, 1) = 1) AS n_archives"),
        expr("count_if(line_no IS NULL AND fault IS NOT NULL) AS n_unsound"),
        expr("count(line_no) AS n_lines"),
        expr("count(hour) AS n_records"),
    )
    return daily_counts.groupBy(col("file_year").alias("year")).agg(
        expr("sum(n_archives) AS n_archives"),
        expr("sum(n_unsound) AS n_unsound"),
        expr("sum(n_lines) AS n_lines"),
        expr("sum(if(date IS NULL, n_lines, 0)) AS n_faulty"),
        expr("sum(if(date IS NULL, 0, n_lines)) AS n_good"),
        expr("count(date) AS n_days"),
        expr(
            f"count_if(date IS NOT NULL AND n_records >= {MIN_RECORDS}) AS n_days_kept"
        ),
    )
