"""Named model-fitting and iterative queries. Each takes a SparkSession and a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dayvane.models import (
    clipping,
    clusters,
    dew_point,
    forecasts,
    network_index,
    seasonal,
)
from dayvane.models.forecasts import DEFAULT_SPLIT
from dayvane.sources.datasets import OBSERVATIONS, WEATHER


def clipped_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature baselines per station that are robust to spikes and outliers."""
    return clipping.clipped_baselines(OBSERVATIONS.read(spark, data_dir))


def network_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's monthly anomaly, adjusted for stations opening and closing."""
    return network_index.temperature_index(WEATHER.read(spark, data_dir))


def station_seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's annual cycle, which gives an expected temperature for any day."""
    return seasonal.fit_seasonal_cycles(WEATHER.read(spark, data_dir))


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station to one of five climate clusters."""
    return clusters.cluster_stations(WEATHER.read(spark, data_dir))


def next_day_temperature(
    spark: SparkSession, data_dir: str, split: date = DEFAULT_SPLIT
) -> DataFrame:
    """Predict daily mean temperatures from ``split`` onwards and log the error."""
    return forecasts.forecast_temperature(WEATHER.read(spark, data_dir), split).rows


def next_day_rain(
    spark: SparkSession, data_dir: str, split: date = DEFAULT_SPLIT
) -> DataFrame:
    """Predict daily precipitation probability from ``split`` onwards and log the score."""
    return forecasts.forecast_rain(WEATHER.read(spark, data_dir), split).rows


def dew_point_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing and holdout dew points and log the holdout error."""
    return dew_point.estimate_dew_points(OBSERVATIONS.read(spark, data_dir)).rows
