"""One-day-ahead forecasts that provide expected values for validating each new load.

A single model covers the whole network. Its features use only a station's recent history, so it
also applies to unseen stations. It is trained on days before a split date and evaluated on days
on or after that date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, unix_date

from dayvane.functions.measures import is_wet_day, plausible_or_null
from dayvane.models.learning import Estimates, fit, evaluate_estimates
from dayvane.operators import series
from dayvane.schema import DAILY_KEY
from dayvane.sources.scratch import materialize

DEFAULT_SPLIT = date(2023, 11, 1)

# Features are centred on typical values so that imputing a null as 0 is neutral.
_RAIN_FEATURES = [
    "was_wet",
    "NOT was_wet",
    "wet_share - 0.3",
    "(pressure - 10132) / 100",
    "(if(sky > 8, 8, sky) - 4) / 4",
]


def forecast_temperature(weather: DataFrame, split: date = DEFAULT_SPLIT) -> Estimates:
    """Predict daily mean temperature from the previous day's, reverting towards recent averages.

    The loss is the absolute error; the persistence baseline repeats the previous day's value.
    """

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": F.max("actual").over(window.rangeBetween(-1, -1)),
            **{
                f"mean_{n}": avg("value").over(window.rangeBetween(-n, -1))
                for n in (2, 7, 30)
            },
        }

    daily_df = (
        weather.select(
            *DAILY_KEY, plausible_or_null("air_temperature_avg").alias("actual")
        )
        .filter("actual IS NOT NULL")
        .selectExpr("*", "unix_date(date) AS day_no", "double(actual) AS value")
    )
    features_df = materialize(
        series.with_bounded_window(
            daily_df, "day_no", build_lag_features, before=30
        ).filter("previous IS NOT NULL"),
        "examples",
    )
    features = [f"previous - mean_{n}" for n in (2, 7, 30)]
    delta = fit(
        features_df.filter(col("date") < split), features, "actual - previous"
    ).prediction
    forecasts_df = features_df.filter(col("date") >= split).select(
        *DAILY_KEY, "actual", "previous", (col("previous") + delta).alias("predicted")
    )
    return evaluate_estimates(
        "temperature", forecasts_df, "abs(predicted - actual)", "abs(previous - actual)"
    )


def forecast_rain(weather: DataFrame, split: date = DEFAULT_SPLIT) -> Estimates:
    """Predict daily precipitation probability from lagged rain, pressure and cloud cover.

    The loss is the Brier score; the baseline always predicts the fraction of wet training days.
    """

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        previous_day = window.rangeBetween(-1, -1)
        return {
            "follows_a_day": count("*").over(previous_day) > 0,
            "was_wet": F.max("wet").over(previous_day),
            "pressure": F.max("own_pressure").over(previous_day),
            "sky": F.max("own_sky").over(previous_day),
            "wet_share": avg(col("wet").cast("int")).over(window.rangeBetween(-14, -1)),
        }

    daily_df = weather.select(
        *DAILY_KEY,
        unix_date("date").alias("day_no"),
        is_wet_day().alias("wet"),
        plausible_or_null("sea_lvl_pressure_avg").cast("double").alias("own_pressure"),
        plausible_or_null("sky_condition").alias("own_sky"),
    )
    features_df = materialize(
        series.with_bounded_window(daily_df, "day_no", build_lag_features, before=14)
        .filter("follows_a_day AND wet IS NOT NULL")
        .drop("own_pressure", "own_sky"),
        "examples",
    )
    model = fit(
        features_df.filter(col("date") < split), _RAIN_FEATURES, "wet", "binomial"
    )
    forecasts_df = features_df.filter(col("date") >= split).select(
        *DAILY_KEY, "wet", model.prediction.alias("probability")
    )
    baseline_loss = f"pow({model.mean_label}D - int(wet), 2)"
    return evaluate_estimates(
        "rain", forecasts_df, "pow(probability - int(wet), 2)", baseline_loss
    )
