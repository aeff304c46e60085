"""Impute missing dew points in weather reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit, try_divide

from dayvane.functions.measures import is_plausible, plausible_or_null
from dayvane.models.learning import Estimates, fit, evaluate_estimates
from dayvane.operators.lookup import Lookup
from dayvane.operators.summary import filter_valid_times
from dayvane.schema import DAILY_KEY
from dayvane.sources.scratch import materialize

HOLDOUT_INTERVAL_DAYS = 5

_FEATURES = [
    "usual_depression",
    "usual_depression IS NULL",
    "air_temperature - day_temperature",
    "cloud",
    "day_cloud",
    "wet",
    "day_wet",
    "NOT day_wet",
]


def estimate_dew_points(reports: DataFrame) -> Estimates:
    """Estimate missing dew points and those in the holdout set (every fifth day of the month).

    The model predicts the dew point *depression* (air temperature minus dew point) from the
    station's mean depression, the temperature's deviation from the daily mean, cloud cover and
    precipitation. Holdout dew points are excluded from both labels and features to avoid leakage.
    The loss is the absolute error on the holdout set; the baseline subtracts the mean training
    depression from the air temperature.
    """
    valid_df = _usable_reports(reports)
    features_df = materialize(
        Lookup(_daily_features(valid_df), DAILY_KEY).join_to(valid_df), "examples"
    )
    model = fit(features_df.filter("depression IS NOT NULL"), _FEATURES, "depression")
    depression = greatest(model.prediction, lit(0.0))
    estimates_df = features_df.filter("depression IS NULL").select(
        *DAILY_KEY,
        "hour",
        "air_temperature",
        "dew_point",
        (col("air_temperature") - depression).alias("estimate"),
    )
    baseline_loss = f"abs(air_temperature - {model.mean_label}D - dew_point)"
    return evaluate_estimates(
        "dew point", estimates_df, "abs(estimate - dew_point)", baseline_loss
    )


def _usable_reports(reports: DataFrame) -> DataFrame:
    """Return reports with a valid time and a plausible temperature.

    ``depression`` is non-null only for training rows.
    """
    return (
        filter_valid_times(reports.filter(is_plausible("air_temperature")))
        .withColumns(
            {name: plausible_or_null(name) for name in ("dew_point", "sky_condition")}
        )
        .selectExpr(
            *DAILY_KEY,
            "hour",
            "air_temperature",
            "dew_point",
            f"if(day % {HOLDOUT_INTERVAL_DAYS} = 0, NULL, air_temperature - dew_point) AS depression",
            "if(sky_condition > 8, 8, sky_condition) - 4 AS cloud",
            "greatest(one_hour_precipitation, six_hour_precipitation) > 0 AS wet",
        )
    )


def _daily_features(reports: DataFrame) -> DataFrame:
    """Compute weather features per station-day and the station's mean depression on *other* days.

    Aggregating first limits each window partition to one row per day, regardless of report count.
    """
    daily_df = reports.groupBy(*DAILY_KEY).agg(
        avg("air_temperature").alias("day_temperature"),
        avg("cloud").alias("day_cloud"),
        F.max("wet").alias("day_wet"),
        expr("nvl(sum(depression), 0) AS day_total"),
        F.count("depression").alias("day_count"),
    )
    window = Window.partitionBy("station_id")
    total, count = (
        F.sum(c).over(window) - daily_df[c] for c in ("day_total", "day_count")
    )
    mean_depression = try_divide(total, count).alias("usual_depression")
    return daily_df.select(
        *DAILY_KEY, "day_temperature", "day_cloud", "day_wet", mean_depression
    )
