"""Per-station temperature anomalies, rolling means, frost spells and trends."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    month,
    stddev_samp,
    struct,
    year,
)

from dayvane.functions.measures import is_plausible
from dayvane.operators import series
from dayvane.schema import DAILY_KEY

# Number of days preceding the current day in the longest rolling window.
LOOKBACK_DAYS = 29


def anomalies(weather: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute each day's departure from its station's normal for that calendar month.

    Each window partition holds one station and calendar month: at most 31 rows per year of history.
    """
    baseline_window = Window.partitionBy("station_id", "month")
    days = weather.filter("air_temperature_avg IS NOT NULL").selectExpr(
        *DAILY_KEY,
        "air_temperature_avg",
        "double(air_temperature_avg) AS value",
        "month(date) AS month",
    )
    return (
        days.withColumns(
            {
                "n_days": count("*").over(baseline_window),
                "normal": avg("value").over(baseline_window),
                "spread": stddev_samp("value").over(baseline_window),
            }
        )
        .filter(col("n_days") >= min_days)
        .selectExpr(
            *DAILY_KEY,
            "air_temperature_avg",
            "normal",
            "value - normal AS anomaly",
            "try_divide(value - normal, spread) AS z_score",
        )
    )


def rolling_means(weather: DataFrame) -> DataFrame:
    """Compute rolling means over 7 and 30 calendar days, and the day-over-day change."""

    def rolling_columns(window: WindowSpec) -> dict[str, Column]:
        window_7d = window.rangeBetween(-6, 0)
        window_30d = window.rangeBetween(-LOOKBACK_DAYS, 0)
        return {
            "mean_7d": avg("value").over(window_7d),
            "mean_30d": avg("value").over(window_30d),
            "n_values_30d": count("value").over(window_30d),
            "day_change": col("value")
            - F.max("value").over(window.rangeBetween(-1, -1)),
        }

    days = weather.selectExpr(
        *DAILY_KEY, "unix_date(date) AS day_no", "double(air_temperature_avg) AS value"
    )
    return series.with_bounded_window(
        days, "day_no", rolling_columns, before=LOOKBACK_DAYS
    ).drop("day_no", "value")


def frost_spells(weather: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days with a minimum below zero, and each run's coldest day."""
    days = _frost_days(weather)
    return _format_frost_spells(
        series.find_consecutive_runs(
            days, "day_no", max_step=1, min_rows=min_days, least=["coldest"]
        )
    )


def yearly_frost(weather: DataFrame) -> DataFrame:
    """Find runs of frost days within each ``year``, with no minimum length."""
    days = _frost_days(weather).selectExpr(
        "*", "day_no AS first", "day_no AS last", "1 AS n_rows"
    )
    return _merge_frost_runs(days, "year")


def spells_across_years(runs: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute :func:`frost_spells` by merging :func:`yearly_frost` runs across year boundaries."""
    at_boundary = (
        "year(date_from_unix_date(first - 1)) != year(date_from_unix_date(last + 1))"
    )
    candidates = runs.filter(f"n_rows >= {min_days} OR {at_boundary}")
    merged = _merge_frost_runs(
        candidates.selectExpr("*", f"if({at_boundary}, NULL, year) AS scope"), "scope"
    )
    return _format_frost_spells(merged.filter(f"n_rows >= {min_days}"))


def compute_trends(weather: DataFrame, min_days: int = 10) -> DataFrame:
    """Estimate each station's yearly trend with the seasonal Kendall slope (Hirsch et al., 1982).

    A month needs at least ``min_days`` plausible daily means. It is paired with the same calendar
    month of every later year to remove seasonality, and the median slope is robust to outliers.
    The number of pairs is bounded because a station has one value per month and year.
    """
    monthly_totals = (
        weather.filter(is_plausible("air_temperature_avg"))
        .groupBy("station_id", month("date").alias("month"), year("date").alias("year"))
        .agg(
            expr("CAST(sum(air_temperature_avg) AS decimal(15, 5)) AS total"),
            count("*"),
        )
        .toDF("station_id", "month", "year", "total", "n")
        .filter(col("n") >= min_days)
    )
    window = Window.partitionBy("station_id", "month").orderBy(desc("year"))
    later_years = collect_list(struct("year", "total", "n"))
    pairs = (
        monthly_totals.repartition("station_id")
        .withColumn(
            "later", later_years.over(window.rowsBetween(Window.unboundedPreceding, -1))
        )
        .selectExpr("*", "inline(later) AS (end_year, end_total, end_n)")
        .withColumn("rise", expr("end_total * n - total * end_n"))
    )
    return pairs.groupBy("station_id").agg(
        F.min("year").alias("first_year"),
        F.max("end_year").alias("last_year"),
        count("*").alias("n_pairs"),
        expr("count_if(rise > 0) AS n_rising"),
        expr("count_if(rise < 0) AS n_falling"),
        expr("median(double(rise) / (n * end_n * (end_year - year))) AS trend"),
    )


def _frost_days(weather: DataFrame) -> DataFrame:
    return weather.filter("air_temperature_min < 0").selectExpr(
        "station_id",
        "year(date) AS year",
        "unix_date(date) AS day_no",
        "struct(air_temperature_min, date) AS coldest",
    )


def _merge_frost_runs(runs: DataFrame, group_col: str) -> DataFrame:
    aggregations = [F.sum("n_rows").alias("n_rows"), F.min("coldest").alias("coldest")]
    return series.merge_intervals(runs, group_col, max_step=1, totals=aggregations)


def _format_frost_spells(runs: DataFrame) -> DataFrame:
    return runs.selectExpr(
        "station_id",
        "date_from_unix_date(first) AS start_date",
        "date_from_unix_date(last) AS end_date",
        "int(n_rows) AS n_days",
        "coldest.air_temperature_min AS lowest_temperature",
        "coldest.date AS coldest_date",
    )
