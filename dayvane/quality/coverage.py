"""Completeness metrics for each station's daily time series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, year

from dayvane.operators import series

FULL_DAY_RECORDS = 24


def find_date_gaps(weather: DataFrame) -> DataFrame:
    """Find ranges of missing dates between each station's consecutive daily rows."""
    intervals = weather.selectExpr(
        "station_id", "unix_date(date) AS first", "unix_date(date) AS last"
    )
    return series.find_gaps(intervals, max_step=1).selectExpr(
        "station_id",
        "date_from_unix_date(before + 1) AS gap_start",
        "date_from_unix_date(after - 1) AS gap_end",
        "after - before - 1 AS n_days",
    )


def yearly_coverage(weather: DataFrame) -> DataFrame:
    """Compute the day count, coverage ratio and per-measure day counts by station and year."""
    precipitation = "nvl(one_hour_precipitation_avg, six_hour_precipitation_avg)"
    days_in_year = "dayofyear(make_date(year(min(date)), 12, 31))"
    return weather.groupBy("station_id", year("date").alias("year")).agg(
        expr("count(*) AS n_days"),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr(f"count(*) / {days_in_year} AS coverage"),
        expr(f"count_if(n_records >= {FULL_DAY_RECORDS}) AS n_full_days"),
        expr("count(air_temperature_avg) AS n_temperature_days"),
        expr("count(sea_lvl_pressure_avg) AS n_pressure_days"),
        expr(f"count({precipitation}) AS n_precipitation_days"),
    )


def summarize_yearly_coverage(weather: DataFrame) -> DataFrame:
    """Summarize the daily table by year across all stations."""
    return weather.groupBy(year("date").alias("year")).agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT station_id) AS n_stations"),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr("sum(n_records) AS total_records"),
        expr("max(air_temperature_max) AS highest_temperature"),
    )
