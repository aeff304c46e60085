"""Analyses of hourly reports that cannot be derived from daily means."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, hypot, lead, lit, when

from dayvane.functions.dates import hour_date, hour_number, hour_timestamp
from dayvane.functions.measures import is_plausible, unpivot_measures
from dayvane.operators import series
from dayvane.operators.summary import (
    filter_valid_dates,
    hourly_agg_array,
    aggregate_hourly_temperatures,
    filter_valid_times,
)
from dayvane.schema import DAILY_KEY, MEASURES

# Clockwise from north, 45 degrees each.
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

PERCENTILES = (1, 25, 50, 75, 99)

_VALID_WIND_CONDITION = (
    "wind_speed = 0 OR (wind_speed > 0 AND wind_direction BETWEEN 1 AND 360)"
)

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def interpolate_temperatures(reports: DataFrame, max_gap: int = 6) -> DataFrame:
    """Return hourly mean temperatures, interpolating between hours up to ``max_gap`` apart."""

    def deltas_to_next(window: WindowSpec) -> dict[str, Column]:
        return {
            "distance": lead("hour_no").over(window) - col("hour_no"),
            "rise": lead("air_temperature").over(window) - col("air_temperature"),
        }

    hourly_means = aggregate_hourly_temperatures(reports, "avg")
    steps_sql = f"sequence(0, if(distance <= {max_gap}, distance - 1, 0))"
    return (
        series.with_bounded_window(
            hourly_means, "hour_no", deltas_to_next, after=max_gap
        )
        .selectExpr("*", f"explode({steps_sql}) AS step")
        .select(
            "station_id",
            hour_timestamp("hour_no + step").alias("observed_at"),
            expr(
                "air_temperature + if(step = 0, 0, rise * step / distance) AS air_temperature"
            ),
            expr("step > 0 AS filled"),
        )
    )


def wind_sectors(reports: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per station and compass sector, counting calm separately."""
    sector_index = expr("int((wind_direction + 22) div 45 % 8)")
    sector = when(col("wind_speed") == 0, "calm").otherwise(
        lit(list(SECTORS))[sector_index]
    )
    sectors = (
        reports.filter(_VALID_WIND_CONDITION)
        .groupBy("station_id", sector.alias("sector"))
        .agg(
            count("*").alias("n_reports"),
            avg("wind_speed").alias("mean_speed"),
            F.max("wind_speed").alias("max_speed"),
        )
    )
    share = "n_reports / sum(n_reports) OVER (PARTITION BY station_id) AS share"
    return sectors.selectExpr(
        "station_id", "sector", "n_reports", share, "mean_speed", "max_speed"
    )


def wind_vectors(reports: DataFrame) -> DataFrame:
    """Compute the vector mean wind per station-day from reports with a plausible speed.

    The daily table uses the arithmetic mean of directions, so 350 and 10 degrees give a south
    wind; the vector mean gives a north wind. ``direction`` is where the wind blows from, in whole
    degrees from 1 to 360, or null if the vectors cancel out. ``steadiness`` ranges from 0 when
    they cancel out to 1 for a constant direction, and is null for a calm day.
    """
    valid_reports = filter_valid_dates(
        reports.filter(is_plausible("wind_speed")).filter(_VALID_WIND_CONDITION)
    )
    daily_means = valid_reports.groupBy(*DAILY_KEY).agg(
        expr("count(*) AS n_reports"),
        expr("avg(wind_speed) AS mean_speed"),
        expr("avg(wind_speed * sin(radians(nvl(wind_direction, 0)))) AS from_east"),
        expr("avg(wind_speed * cos(radians(nvl(wind_direction, 0)))) AS from_north"),
    )
    # The inner round removes floating-point error so that exact half degrees round consistently.
    degrees_sql = "int(floor(round(degrees(atan2(from_east, from_north)), 6) + 0.5))"
    return daily_means.withColumn(
        "vector_speed", hypot("from_east", "from_north")
    ).selectExpr(
        *DAILY_KEY,
        "n_reports",
        f"if(vector_speed > 1e-6, pmod({degrees_sql} - 1, 360) + 1, NULL) AS direction",
        "vector_speed",
        "mean_speed",
        "try_divide(vector_speed, mean_speed) AS steadiness",
    )


def temperature_by_hour(reports: DataFrame) -> DataFrame:
    """Compute mean, exact median and mean departure from the daily mean per station and hour.

    The median is computed from value counts. Only 1,501 temperatures are plausible, which bounds
    the aggregation state regardless of report volume. For the departure, each daily mean is
    weighted by its report count at that hour, which avoids joining reports to their daily means.
    """
    valid_reports = filter_valid_times(reports.filter(is_plausible("air_temperature")))
    hourly_stats = (
        valid_reports.groupBy("station_id", "hour", "air_temperature")
        .agg(count("*").alias("n"))
        .groupBy("station_id", "hour")
        .agg(
            expr("sum(n) AS n_values"),
            expr("sum(n * air_temperature) / sum(n) AS mean_temperature"),
            expr("percentile(air_temperature, 0.5, n) AS median_temperature"),
        )
    )
    weighted_daily_means = (
        valid_reports.groupBy(*DAILY_KEY)
        .agg(
            avg("air_temperature").alias("day_mean"),
            hourly_agg_array("count(*)").alias("counts"),
        )
        .selectExpr("station_id", "day_mean", "posexplode(counts) AS (hour, n)")
        .filter("n > 0")
        .groupBy("station_id", "hour")
        .agg(expr("sum(n * day_mean) / sum(n) AS day_mean"))
    )
    return hourly_stats.join(weighted_daily_means, ["station_id", "hour"]).selectExpr(
        *hourly_stats.columns, "mean_temperature - day_mean AS mean_departure"
    )


def precipitation_totals(reports: DataFrame) -> DataFrame:
    """Sum daily precipitation over four six-hour blocks without double counting.

    Each block uses the six-hour amount reported at its end, falling back to the sum of its
    one-hour amounts. An amount covers the period before its report, so hour 0 belongs to the
    previous day. Trace amounts count as zero; an hour with several reports uses the maximum.
    """

    def amount_sql(column: str) -> str:
        return f"if({column} >= -1, greatest({column}, 0), NULL)"

    amounts = (
        filter_valid_times(
            reports.filter(
                "one_hour_precipitation >= -1 OR six_hour_precipitation >= -1"
            )
        )
        .withColumn("began", hour_number() - 1)
        .selectExpr(
            "station_id",
            "began - pmod(began, 6) AS block_start",
            "pmod(began, 6) AS slot",
            f"{amount_sql('one_hour_precipitation')} AS one_hour",
            f"{amount_sql('six_hour_precipitation')} AS six_hours",
        )
    )
    hourly_sum = " + ".join(
        f"nvl(max(one_hour) FILTER (WHERE slot = {n}), 0L)" for n in range(6)
    )
    blocks = amounts.groupBy("station_id", "block_start").agg(
        expr("max(six_hours) FILTER (WHERE slot = 5) AS reported"),
        expr(f"if(count(one_hour) > 0, {hourly_sum}, NULL) AS summed"),
    )
    return (
        blocks.filter("nvl(reported, summed) IS NOT NULL")
        .groupBy("station_id", hour_date("block_start").alias("date"))
        .agg(
            expr("sum(nvl(reported, summed)) AS total"),
            expr("int(count(*)) AS n_blocks"),
            expr("int(count(reported)) AS n_six_hour_blocks"),
        )
    )


def yearly_quantiles(
    reports: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles per measure and year using mergeable sketches."""
    fractions = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    aggregations = (
        expr(agg_sql)
        for name in MEASURES
        for agg_sql in (
            f"count({name}) AS {name}_n_values",
            f"percentile_approx({name}, array({fractions}), {_QUANTILE_ACCURACY}) AS {name}_cuts",
        )
    )
    return (
        filter_valid_dates(reports)
        .groupBy("year")
        .agg(*aggregations)
        .select("year", unpivot_measures("n_values", "cuts"))
        .selectExpr("*", "posexplode(cuts) AS (place, estimate)")
        .withColumn("pct", lit(list(percentiles))[col("place")])
        .select("year", "measure", "pct", "n_values", "estimate")
    )
