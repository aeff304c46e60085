"""Data quality checks on file snapshots: missing values, revisions and late-arriving reports.

Line counts can be heavily skewed by file, so lines are either partially aggregated or partitioned
by their text. Other windows and sets run over a file's snapshot dates, at most one per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    max_by,
    when,
    xxhash64,
)

from dayvane.functions.dates import date_or_null
from dayvane.operators.copies import COPY_KEY, filter_latest_copies, latest_snapshots
from dayvane.operators.parsing import parse_lines
from dayvane.schema import DAILY_KEY, MEASURES, MIN_RECORDS

# Sketches of 2**15 buckets have a standard error below 0.6 percent.
_SKETCH_LG_BUCKETS = 15

# A file holds a year of hourly reports, so a normal snapshot has at most this many lines.
_HOURS_PER_YEAR = 366 * 24

_TEXT_KEY = ["file_name", "half_1", "half_2"]


def count_missing_values(lines: DataFrame) -> DataFrame:
    """Count missing values per station and field in the valid lines of the latest snapshots."""
    fields = ("hour", *MEASURES)
    counts = (
        parse_lines(filter_latest_copies(lines))
        .groupBy("station_id")
        .agg(expr("count(*) AS n_lines"), *(expr(f"count({f}) AS {f}") for f in fields))
    )
    return counts.unpivot(
        ["station_id", "n_lines"], list(fields), "field", "n_present"
    ).selectExpr(
        "station_id",
        "field",
        "n_lines",
        "n_lines - n_present AS n_missing",
        "(n_lines - n_present) / n_lines AS missing_share",
    )


def find_orphaned_days(lines: DataFrame, weather: DataFrame) -> DataFrame:
    """Return stored days with fewer than ``MIN_RECORDS`` reports in the latest file snapshot."""
    latest = latest_snapshots(lines)
    source_counts = (
        parse_lines(latest.join_to(lines, "left_semi"))
        .groupBy("file_name", date_or_null().alias("date"))
        .agg(count("hour").alias("n_hours"))
    )
    stored = weather.selectExpr(
        *DAILY_KEY,
        "n_records AS stored_records",
        "format_string('%s-%04d.gz', station_id, year(date)) AS file_name",
    )
    return (
        stored.join(latest.rows, "file_name")
        .join(source_counts, ["file_name", "date"], "left")
        .selectExpr(
            *DAILY_KEY,
            "stored_records",
            "int(nvl(n_hours, 0)) AS source_records",
            "snapshot_date",
        )
        .filter(f"source_records < {MIN_RECORDS}")
    )


def count_line_revisions(lines: DataFrame) -> DataFrame:
    """Count the lines added and removed between consecutive snapshots of each file.

    Snapshots are compared as multisets of line text. Each text is matched to the last snapshot
    that contained it and counts as retained only if that was the file's previous snapshot, which
    avoids a self-join. Per-snapshot counts are derived from differences in a running total, so
    counting and comparing share one shuffle and one sort.
    """
    text_window = Window.partitionBy(*_TEXT_KEY).orderBy("snapshot_date")
    cumulative_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_next = lead("n").over(text_window).isNotNull()
    next_in_same_snapshot = (
        lead("snapshot_date").over(text_window).eqNullSafe(col("snapshot_date"))
    )
    totals = _hash_line_texts(lines).withColumns(
        {
            "total": F.sum("n").over(cumulative_window),
            "ends_copy": ~(has_next & next_in_same_snapshot),
        }
    )
    total_lag_1, total_lag_2 = (
        lag("total", offset, 0).over(text_window) for offset in (1, 2)
    )
    n_occurrences = col("total") - total_lag_1
    text_counts = totals.filter("ends_copy").select(
        *COPY_KEY,
        n_occurrences.alias("n"),
        lag("snapshot_date").over(text_window).alias("last_seen"),
        least(n_occurrences, total_lag_1 - total_lag_2).alias("n_kept"),
    )
    snapshot_counts = (
        text_counts.groupBy(*COPY_KEY, "last_seen")
        .agg(F.sum("n").alias("n"), F.sum("n_kept").alias("n_kept"))
        .groupBy(*COPY_KEY)
        .agg(
            F.sum("n").alias("n_lines"),
            F.max("last_seen").alias("last_seen"),
            max_by("n_kept", "last_seen").alias("n_kept"),
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("snapshot_date")
    previous_date = lag("snapshot_date").over(file_window)
    n_retained = when(col("last_seen") == previous_date, col("n_kept")).otherwise(0)
    return snapshot_counts.select(
        *COPY_KEY,
        previous_date.alias("previous_date"),
        "n_lines",
        (col("n_lines") - n_retained).alias("n_added"),
        (lag("n_lines", default=0).over(file_window) - n_retained).alias("n_removed"),
    )


def compute_arrival_delays(lines: DataFrame) -> DataFrame:
    """Compute the distribution of report arrival delays in days.

    A delay runs from the first fetch that could have contained a report to its first appearance.
    Hours are encoded as a bitmask to shuffle one row per snapshot and day instead of per line.
    """
    prior_snapshots_window = (
        Window.partitionBy("file_name", "date")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    arrivals = (
        _parse_lines_with_valid_hour(lines)
        .groupBy(*COPY_KEY, "date")
        .agg(expr("bit_or(shiftleft(1, hour)) AS hours"))
        .withColumn("known", bit_or("hours").over(prior_snapshots_window))
        .withColumn("n_new", expr("bit_count(hours & ~nvl(known, 0))"))
        .filter("n_new > 0")
    )
    fetch_dates = (
        lines.select(*COPY_KEY)
        .distinct()
        .groupBy("file_name")
        .agg(collect_list("snapshot_date").alias("fetched"))
    )
    expected_date_expr = "array_min(filter(fetched, day -> day > date))"
    delays = (
        arrivals.join(fetch_dates, "file_name")
        .groupBy(
            "file_name",
            expr(
                f"greatest(datediff(snapshot_date, {expected_date_expr}), 0) AS delay_days"
            ),
        )
        .agg(F.sum("n_new").alias("n_reports"))
        .groupBy("delay_days")
        .agg(F.sum("n_reports").alias("n_reports"), count("*").alias("n_files"))
    )
    return delays.selectExpr("*", "n_reports / sum(n_reports) OVER () AS share")


def estimate_cumulative_deliveries(lines: DataFrame) -> DataFrame:
    """Estimate the cumulative distinct stations and station-hours as of each snapshot date.

    Each snapshot date is aggregated map-side into two HyperLogLog sketches. The running totals
    are unions of those sketches, computed over one row per day.
    """
    station_hour = xxhash64("station_id", "date", "hour")
    sketches = (
        _parse_lines_with_valid_hour(lines)
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("station_id", _SKETCH_LG_BUCKETS).alias("stations"),
            hll_sketch_agg(station_hour, _SKETCH_LG_BUCKETS).alias("hours"),
        )
    )
    cumulative_window = Window.orderBy("snapshot_date")
    estimates = (
        hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
            f"{name}_so_far"
        )
        for name in ("stations", "hours")
    )
    return sketches.select("snapshot_date", "n_lines", *estimates)


def find_heavy_files(lines: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the files that account for at least ``min_percent`` percent of all lines.

    A file's lines are colocated, so an exact count shuffles about one row per file and a
    frequent-items sketch would be no cheaper. The total comes from the Parquet footers.
    """
    return (
        lines.groupBy("file_name")
        .agg(count("*").alias("estimated_lines"))
        .withColumn("total_lines", lines.select(count("*")).scalar())
        .filter(f"100 * estimated_lines >= {min_percent} * total_lines")
    )


def _parse_lines_with_valid_hour(lines: DataFrame) -> DataFrame:
    return (
        parse_lines(lines)
        .filter("hour BETWEEN 0 AND 23")
        .withColumn("date", date_or_null())
    )


def _hash_line_texts(lines: DataFrame) -> DataFrame:
    """Hash line text to 128 bits. Each output row represents ``n`` identical lines of a snapshot.

    Duplicates within a snapshot are rare, so pre-aggregating every line would waste a shuffle.
    Only lines beyond the normal snapshot length are aggregated, which bounds the rows per text.
    """
    hash_columns = (
        xxhash64(lit(seed), "value").alias(f"half_{seed}") for seed in (1, 2)
    )
    key_columns = [*COPY_KEY, *hash_columns]
    regular_lines = lines.filter(f"line_no <= {_HOURS_PER_YEAR}").select(
        *key_columns, lit(1).alias("n")
    )
    overflow_lines = lines.filter(f"line_no > {_HOURS_PER_YEAR} OR line_no IS NULL")
    return regular_lines.unionByName(
        overflow_lines.groupBy(*key_columns).agg(count("*").alias("n"))
    )
