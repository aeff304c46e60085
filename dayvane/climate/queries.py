"""Named climate queries. Each takes a session and a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dayvane.climate import extremes, hourly, rollups, temperature
from dayvane.periods import DEFAULT_RUN_TIME
from dayvane.sources.datasets import OBSERVATIONS, WEATHER


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperatures hourly to compare stations with different reporting intervals."""
    return hourly.interpolate_temperatures(OBSERVATIONS.read(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's wind distribution by compass sector, which a mean direction hides."""
    return hourly.wind_sectors(OBSERVATIONS.read(spark, data_dir))


def daily_wind_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vector mean wind direction and steadiness for each station-day."""
    return hourly.wind_vectors(OBSERVATIONS.read(spark, data_dir))


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical temperature per station and hour, showing the bias of sparse days."""
    return hourly.temperature_by_hour(OBSERVATIONS.read(spark, data_dir))


def daily_precipitation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily precipitation from one-hour and six-hour reports without double counting."""
    return hourly.precipitation_totals(OBSERVATIONS.read(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's yearly quantiles, for chart scales and plausibility limits."""
    return hourly.yearly_quantiles(OBSERVATIONS.read(spark, data_dir))


def latest_conditions(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_TIME.date()
) -> DataFrame:
    """Return each station's latest daily conditions and the days since it last reported."""
    return rollups.latest_days(WEATHER.read(spark, data_dir), today)


def network_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station counts, temperature, wind and rain across the network by date."""
    return rollups.network_days(WEATHER.read(spark, data_dir))


def station_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, yearly and all-time rollups per station for drill-down."""
    return rollups.station_periods(WEATHER.read(spark, data_dir))


def station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's all-time extremes and when they occurred."""
    return extremes.records(WEATHER.read(spark, data_dir))


def yearly_top_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's ten hottest, coldest and windiest station-days."""
    return extremes.yearly_top(WEATHER.read(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature anomalies relative to each station's monthly normal."""
    return temperature.anomalies(WEATHER.read(spark, data_dir))


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's 7-day and 30-day rolling mean temperature and day-over-day change."""
    return temperature.rolling_means(WEATHER.read(spark, data_dir))


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of three or more consecutive frost days."""
    return temperature.frost_spells(WEATHER.read(spark, data_dir))


def station_temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's long-term temperature trend, adjusted for seasonality."""
    return temperature.compute_trends(WEATHER.read(spark, data_dir))
