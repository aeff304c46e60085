"""Data quality checks on staged hourly reports: duplicates, conflicts and faulty sensors."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, when

from dayvane.functions.dates import hour_date, hour_timestamp
from dayvane.functions.measures import exact_mean, plausible_or_null, unpivot_measures
from dayvane.operators import series
from dayvane.operators.lookup import Lookup
from dayvane.operators.summary import (
    filter_valid_dates,
    aggregate_hourly_temperatures,
    summarize,
    filter_valid_times,
)
from dayvane.schema import DAILY_KEY, MEASURES, MIN_RECORDS, PLAUSIBLE_RANGES


def find_days_with_duplicates(reports: DataFrame) -> DataFrame:
    """Return days with exact duplicate reports and their metrics before and after deduplication."""
    daily_stats = (
        _count_report_copies(filter_valid_dates(reports))
        .groupBy(*DAILY_KEY)
        .agg(
            expr("sum(n_rows - 1) AS n_surplus"),
            expr("int(sum(if(hour IS NULL, 0, n_rows))) AS n_records"),
            expr("int(count(hour)) AS clean_records"),
            expr("sum(n_rows * air_temperature) AS total"),
            expr("sum(if(air_temperature IS NULL, 0, n_rows)) AS n_values"),
            expr("sum(air_temperature) AS clean_total"),
            expr("count(air_temperature) AS clean_values"),
        )
    )
    passes_only_with_duplicates = (
        f"n_records >= {MIN_RECORDS} AND clean_records < {MIN_RECORDS}"
    )
    return daily_stats.filter("n_surplus > 0").select(
        *DAILY_KEY,
        "n_surplus",
        "n_records",
        "clean_records",
        expr(passes_only_with_duplicates).alias("passes_only_by_copies"),
        exact_mean("total", "n_values").alias("temperature_avg"),
        exact_mean("clean_total", "clean_values").alias("clean_temperature_avg"),
    )


def find_conflicting_hours(reports: DataFrame) -> DataFrame:
    """Return station-hours with multiple distinct reports and the number of differing measures."""
    n_conflicts_expr = " + ".join(
        f"if(min({name}) < max({name}), 1, 0)" for name in MEASURES
    )
    return (
        _count_report_copies(filter_valid_times(reports))
        .groupBy(*DAILY_KEY, "hour")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("count(*) AS n_versions"),
            expr(f"{n_conflicts_expr} AS n_disputed"),
            expr(
                "bigint(max(air_temperature)) - min(air_temperature) AS temperature_spread"
            ),
        )
        .filter("n_versions > 1")
    )


def count_implausible_values(reports: DataFrame) -> DataFrame:
    """Count values below and above the physically plausible range, per station and measure."""
    aggregations = (
        expr(count_expr)
        for name, (low, high) in PLAUSIBLE_RANGES.items()
        for count_expr in (
            f"count({name}) AS {name}_n_values",
            f"count_if({name} < {low}) AS {name}_n_low",
            f"count_if({name} > {high}) AS {name}_n_high",
        )
    )
    return (
        reports.groupBy("station_id")
        .agg(*aggregations)
        .select("station_id", unpivot_measures("n_values", "n_low", "n_high"))
        .filter("n_low + n_high > 0")
    )


def find_spikes(
    reports: DataFrame, min_jump: int = 80, max_hours: int = 3
) -> DataFrame:
    """Return hourly temperatures more than ``min_jump`` above or below both neighbouring readings.

    Both neighbours must be within ``max_hours`` of the reading.
    """

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        def get_temperature_at(offset: int) -> Column:
            gap_hours = F.abs(lead("hour_no", offset).over(window) - col("hour_no"))
            return when(
                gap_hours <= max_hours, lead("air_temperature", offset).over(window)
            )

        return {
            "previous_value": get_temperature_at(-1),
            "next_value": get_temperature_at(1),
        }

    hourly_temps = aggregate_hourly_temperatures(reports, "max")
    prev_diff = expr("bigint(air_temperature) - previous_value")
    next_diff = expr("bigint(air_temperature) - next_value")
    return (
        series.with_bounded_window(
            hourly_temps,
            "hour_no",
            build_neighbour_columns,
            before=max_hours,
            after=max_hours,
        )
        .filter(
            ((prev_diff > min_jump) & (next_diff > min_jump))
            | ((prev_diff < -min_jump) & (next_diff < -min_jump))
        )
        .select(
            "station_id",
            hour_date("hour_no").alias("date"),
            expr("int(pmod(hour_no, 24)) AS hour"),
            "air_temperature",
            "previous_value",
            "next_value",
        )
    )


def find_stuck_runs(
    reports: DataFrame, min_hours: int = 8, max_step: int = 6
) -> DataFrame:
    """Return runs of at least ``min_hours`` reported hours with a constant temperature."""
    hourly_temps = aggregate_hourly_temperatures(reports, "max")
    return series.find_consecutive_runs(
        hourly_temps, "hour_no", max_step, min_hours, same=["air_temperature"]
    ).select(
        "station_id",
        hour_timestamp("first").alias("start_time"),
        hour_timestamp("last").alias("end_time"),
        "air_temperature",
        col("n_rows").alias("n_hours"),
    )


def summarize_cleaned_reports(reports: DataFrame) -> DataFrame:
    """Compute the daily summary from deduplicated and validated reports.

    Exact duplicates and reports without an hour from 0 to 23 are dropped, and implausible values
    are set to null. A day still requires ``MIN_RECORDS`` reports.
    """
    cleaned_measures = {name: plausible_or_null(name) for name in MEASURES}
    return summarize(
        reports.filter("hour BETWEEN 0 AND 23").distinct().withColumns(cleaned_measures)
    )


def _count_report_copies(reports: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct report on days that may have duplicate hours.

    A bitmask of hours filters out most days first, so their reports are never compared.
    """
    n_hours_expr = "bit_count(bit_or(shiftleft(1L, nvl(hour, 63))))"
    days = reports.groupBy(*DAILY_KEY).agg(
        expr(f"count(*) > {n_hours_expr} AS suspect")
    )
    candidate_days = Lookup(days.filter("suspect").select(*DAILY_KEY), DAILY_KEY)
    return (
        candidate_days.join_to(reports, "left_semi")
        .groupBy(*DAILY_KEY, "hour", *MEASURES)
        .agg(count("*").alias("n_rows"))
    )
