"""Rollups of the daily table over stations, months and years."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    max_by,
    month,
    trunc,
    year,
)

from dayvane.functions.measures import is_wet_day

MONTH_KEY = ["station_id", "month_start"]

_MEANS = {
    "mean_temperature": "air_temperature_avg",
    "mean_pressure": "sea_lvl_pressure_avg",
    "mean_wind_speed": "wind_speed_avg",
}
_CONDITIONS = (
    "n_records",
    "air_temperature_avg",
    "sea_lvl_pressure_avg",
    "wind_speed_avg",
    "sky_condition",
)


def latest_days(weather: DataFrame, today: date) -> DataFrame:
    """Return each station's latest conditions, their age, and the last non-null temperature."""
    with_temperature = "FILTER (WHERE air_temperature_avg IS NOT NULL)"
    return weather.groupBy("station_id").agg(
        F.max("date").alias("last_date"),
        datediff(lit(today), F.max("date")).alias("days_silent"),
        *(expr(f"max_by({name}, date) AS {name}") for name in _CONDITIONS),
        expr(
            f"max_by(air_temperature_avg, date) {with_temperature} AS last_known_temperature"
        ),
        expr(f"max(date) {with_temperature} AS last_known_date"),
    )


def closing_days(weather: DataFrame) -> DataFrame:
    """Return the latest rows with and without a temperature for each station and ``year``.

    :func:`latest_days` returns the same result for this subset as for the full table.
    """
    group_cols = (
        year("date").alias("year"),
        isnull("air_temperature_avg").alias("is_unknown"),
    )
    latest_values = (
        max_by(name, "date").alias(name) for name in ("date", *_CONDITIONS)
    )
    return (
        weather.groupBy("station_id", *group_cols)
        .agg(*latest_values)
        .drop("is_unknown")
    )


def network_days(weather: DataFrame) -> DataFrame:
    """Aggregate the whole network by date, weighting each station equally."""
    return weather.groupBy("date").agg(
        count("*").alias("n_stations"),
        F.sum("n_records").alias("total_records"),
        _mean_expr("mean_temperature"),
        _mean_expr("mean_wind_speed"),
        *_temperature_extremes(),
        count_if(is_wet_day()).alias("n_wet_stations"),
    )


def station_months(weather: DataFrame) -> DataFrame:
    """Compute day counts and mean and extreme temperatures per station and month."""
    return weather.groupBy("station_id", month_start()).agg(
        count("*").alias("n_days"),
        _mean_expr("mean_temperature"),
        *_temperature_extremes(),
    )


def station_periods(weather: DataFrame) -> DataFrame:
    """Compute monthly, yearly and all-time aggregates for each station.

    Rolling up from monthly sums and counts avoids tripling the daily rows, while keeping each
    yearly mean equal to the mean of its daily values.
    """
    return periods_of_months(month_sums(weather))


def month_sums(weather: DataFrame) -> DataFrame:
    """Compute sums, counts and extremes per station, ``year`` and ``month``."""
    partial_aggregations = (
        expr(f"{agg_func}(double({source})) AS {name}_{agg_func}")
        for name, source in _MEANS.items()
        for agg_func in ("sum", "count")
    )
    return weather.groupBy(
        "station_id", year("date").alias("year"), month("date").alias("month")
    ).agg(
        count("*").alias("n_days"),
        F.sum("n_records").alias("total_records"),
        *partial_aggregations,
        *_temperature_extremes(),
    )


def periods_of_months(months: DataFrame) -> DataFrame:
    """Compute :func:`station_periods` from the output of :func:`month_sums`."""
    periods = "array(format_string('%04d-%02d', year, month), format_string('%04d', year), 'all')"
    return (
        months.selectExpr("*", f"explode({periods}) AS period")
        .groupBy("station_id", "period")
        .agg(
            F.sum("n_days").alias("n_days"),
            F.sum("total_records").alias("total_records"),
            *(
                expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}")
                for name in _MEANS
            ),
            F.min("lowest_temperature").alias("lowest_temperature"),
            F.max("highest_temperature").alias("highest_temperature"),
        )
    )


def month_start() -> Column:
    """Truncate ``date`` to the first day of its month."""
    return trunc("date", "month").alias("month_start")


def _mean_expr(name: str) -> Column:
    return expr(f"avg(double({_MEANS[name]})) AS {name}")


def _temperature_extremes() -> list[Column]:
    return [
        F.min("air_temperature_min").alias("lowest_temperature"),
        F.max("air_temperature_max").alias("highest_temperature"),
    ]
