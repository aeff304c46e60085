"""Record extremes and rankings of daily values.

Both filter on a rank, which Spark pushes down as a per-group limit before the shuffle. Each task
emits only its top rows, so no single partition receives all rows for a year or station.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, row_number, year

from dayvane.schema import DAILY_KEY

# Maps each extreme type to its column and the sign that gives the most extreme value the top score.
EXTREME_TYPES = {
    "hottest": ("air_temperature_max", "+"),
    "coldest": ("air_temperature_min", "-"),
    "windiest": ("wind_speed_max", "+"),
    "wettest": ("six_hour_precipitation_max", "+"),
}


def records(weather: DataFrame) -> DataFrame:
    """Return each station's all-time extremes, with the first and last dates they occurred."""
    return overall_records(_daily_record_candidates(weather))


def yearly_records(weather: DataFrame) -> DataFrame:
    """Compute :func:`records` per ``year``, including the ``score`` used for ranking."""
    return _select_top_records(_daily_record_candidates(weather), "year")


def overall_records(parts: DataFrame) -> DataFrame:
    """Merge extremes of disjoint periods, such as :func:`yearly_records`, into :func:`records`."""
    return _select_top_records(parts).drop("score")


def yearly_top(weather: DataFrame, places: int = 10) -> DataFrame:
    """Rank each year's hottest, coldest and windiest station-days; earlier dates win ties."""
    rank_window = Window.partitionBy("year", "kind").orderBy(
        desc("score"), "date", "station_id"
    )
    return (
        _unpivot_extremes(weather, ["hottest", "coldest", "windiest"])
        .withColumn("year", year("date"))
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= places)
        .selectExpr("year", "kind", "rank_no", *DAILY_KEY, "value AS ranked_value")
    )


def _daily_record_candidates(weather: DataFrame) -> DataFrame:
    return _unpivot_extremes(weather, list(EXTREME_TYPES)).selectExpr(
        "station_id",
        "kind",
        "score",
        "year(date) AS year",
        "value AS record_value",
        "date AS first_date",
        "date AS last_date",
        "1L AS n_days",
    )


def _select_top_records(parts: DataFrame, *keys: str) -> DataFrame:
    rank_window = Window.partitionBy("station_id", "kind", *keys).orderBy(desc("score"))
    return (
        parts.withColumn("place", rank().over(rank_window))
        .filter("place = 1")
        .groupBy("station_id", "kind", *keys, "score")
        .agg(
            F.max("record_value").alias("record_value"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_days").alias("n_days"),
        )
    )


def _unpivot_extremes(weather: DataFrame, kinds: list[str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{kind}', {column}, {sign}{column}"
        for kind, (column, sign) in EXTREME_TYPES.items()
        if kind in kinds
    )
    stacked = weather.selectExpr(
        *DAILY_KEY, f"stack({len(kinds)}, {stack_args}) AS (kind, value, score)"
    )
    return stacked.filter("value IS NOT NULL")
