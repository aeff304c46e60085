"""Model each station's annual temperature cycle as an intercept plus one harmonic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dayvane.functions.measures import is_plausible

_ANGLE = "2 * pi() * unix_date(date) / 365.25"


def fit_seasonal_cycles(weather: DataFrame) -> DataFrame:
    """Fit ``level + sin_term * sin(x) + cos_term * cos(x)`` per station by least squares.

    ``x`` is the phase angle of the annual cycle. Only stations with data in all twelve calendar
    months are fitted. The normal equations require only covariances, so a single hash aggregate
    fits all stations.
    """
    moments_df = (
        weather.filter(is_plausible("air_temperature_avg"))
        .selectExpr(
            "station_id",
            "date",
            f"sin({_ANGLE}) AS s",
            f"cos({_ANGLE}) AS c",
            "double(air_temperature_avg) AS y",
        )
        .groupBy("station_id")
        .agg(
            expr("count(*) AS n_days"),
            expr("bit_count(bit_or(shiftleft(1, month(date)))) AS n_months"),
            *(expr(f"avg({a}) AS mean_{a}") for a in "scy"),
            *(
                expr(f"covar_pop({a}, {b}) AS {a}{b}")
                for a, b in "ss sc cc sy cy yy".split()
            ),
        )
    )
    fitted_df = moments_df.filter("n_months = 12").selectExpr(
        "*",
        "(sy * cc - cy * sc) / (ss * cc - sc * sc) AS sin_term",
        "(cy * ss - sy * sc) / (ss * cc - sc * sc) AS cos_term",
    )
    return fitted_df.selectExpr(
        "station_id",
        "n_days",
        "mean_y - sin_term * mean_s - cos_term * mean_c AS level",
        "sin_term",
        "cos_term",
        "sqrt(greatest(yy - sin_term * sy - cos_term * cy, 0)) AS rmse",
    )
