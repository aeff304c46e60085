"""Aggregate hourly reports into one row per station and day.

Uses a single hash aggregate of counts, integer sums, minimums and maximums. These support map-side
partial aggregation, so even a heavily skewed station shuffles only one row per day per task.
Means are computed afterwards with exact arithmetic and rounded once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, format_string, raise_error, when

from dayvane.functions.dates import (
    has_invalid_date,
    has_valid_date,
    hour_number,
    date_or_null,
)
from dayvane.functions.measures import exact_mean, unpivot_measures
from dayvane.schema import DAILY_COLUMNS, DAILY_KEY, DAILY_VALUES, MEASURES, MIN_RECORDS

# Maps each daily aggregate column to its (aggregate function, source column).
_AGGREGATES = {
    "n_records": ("count", "hour"),
    **{
        f"{measure}_{func}": (func, measure)
        for measure in MEASURES
        for func in ("count", "sum")
    },
    **{
        f"{measure}_{func}": (func, measure)
        for measure in MEASURES
        for func in ("min", "max")
    },
}
AGGREGATE_COLUMNS = dict.fromkeys(_AGGREGATES, "bigint")


def filter_valid_dates(reports: DataFrame, strict: bool = False) -> DataFrame:
    """Filter to reports with a valid date and add it as a ``date`` column.

    With ``strict``, an invalid date such as 30 February fails the job; a missing date does not.
    """
    condition = has_valid_date()
    if strict:
        error_message = format_string(
            "impossible date %s-%s-%s at %s", "year", "month", "day", "station_id"
        )
        condition = when(has_invalid_date(), raise_error(error_message)).otherwise(
            condition
        )
    return reports.filter(condition).withColumn("date", date_or_null())


def filter_valid_times(reports: DataFrame) -> DataFrame:
    """Filter to reports with a valid date and an hour from 0 to 23."""
    return filter_valid_dates(reports.filter("hour BETWEEN 0 AND 23"))


def hourly_agg_array(agg_expr: str) -> Column:
    """Build an array column that evaluates a SQL aggregate for each hour from 0 to 23.

    This lets callers group by day instead of by hour, shuffling only one row per day.
    """
    hourly_exprs = (f"{agg_expr} FILTER (WHERE hour = {hour})" for hour in range(24))
    return expr(f"array({', '.join(hourly_exprs)})")


def aggregate_hourly_temperatures(reports: DataFrame, agg_func: str) -> DataFrame:
    """Aggregate ``air_temperature`` per station and ``hour_no`` using 'max' or 'avg'."""
    return (
        filter_valid_times(reports.filter("air_temperature IS NOT NULL"))
        .groupBy(*DAILY_KEY)
        .agg(hourly_agg_array(f"{agg_func}(air_temperature)").alias("hours"))
        .selectExpr(*DAILY_KEY, "posexplode(hours) AS (hour, air_temperature)")
        .filter("air_temperature IS NOT NULL")
        .select("station_id", hour_number().alias("hour_no"), "air_temperature")
    )


def compute_daily_aggregates(
    reports: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute count, sum, min and max of each measure per station, ``date`` and ``group_cols``."""
    aggs = (
        expr(f"{func}({source}) AS {name}")
        for name, (func, source) in _AGGREGATES.items()
    )
    return reports.groupBy(*DAILY_KEY, *group_cols).agg(*aggs, *extra_aggs)


def merge_aggregates(
    aggregates: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge partial aggregates computed from disjoint sets of reports."""
    merge_exprs = (
        expr(f"{'sum' if func == 'count' else func}({name}) AS {name}")
        for name, (func, _) in _AGGREGATES.items()
    )
    return aggregates.groupBy(*DAILY_KEY, *group_cols).agg(*merge_exprs)


def finalize_daily_rows(
    aggregates: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the 23 daily columns, then ``group_cols``, for days that meet ``MIN_RECORDS``."""
    return aggregates.filter(f"n_records >= {MIN_RECORDS}").select(
        *DAILY_KEY, *(_daily_value_column(name) for name in DAILY_VALUES), *group_cols
    )


def with_means(aggregates: DataFrame) -> DataFrame:
    """Add the daily value columns to the aggregates, without applying ``MIN_RECORDS``."""
    return aggregates.withColumns(
        {name: _daily_value_column(name) for name in DAILY_VALUES}
    )


def summarize(
    reports: DataFrame, group_cols: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Aggregate staged reports into one row per station, date and ``group_cols``.

    ``n_records`` counts reports with a non-null hour, including duplicates, and must be at least
    four. Measures use all of the day's reports, in raw units. Wind direction uses an arithmetic
    mean, not a circular one, and sky condition is the mean rounded to an integer code.
    """
    return finalize_daily_rows(
        compute_daily_aggregates(filter_valid_dates(reports, strict), group_cols),
        group_cols,
    )


def compute_measure_stats(reports: DataFrame) -> DataFrame:
    """Compute count, sum, mean, min and max per station-day and measure, ignoring MIN_RECORDS."""
    return (
        compute_daily_aggregates(filter_valid_dates(reports))
        .select(*DAILY_KEY, unpivot_measures("count", "sum", "min", "max"))
        .toDF(*DAILY_KEY, "measure", "n_values", "total", "min_value", "max_value")
        .filter("n_values > 0")
        .withColumn("avg_value", exact_mean("total", "n_values"))
        .select(
            *DAILY_KEY,
            "measure",
            "n_values",
            "total",
            "avg_value",
            "min_value",
            "max_value",
        )
    )


def _daily_value_column(name: str) -> Column:
    data_type = DAILY_COLUMNS[name]
    if name in _AGGREGATES:
        return expr(f"CAST({name} AS {data_type}) AS {name}")
    measure = name.removesuffix("_avg")
    return exact_mean(f"{measure}_sum", f"{measure}_count", data_type).alias(name)
