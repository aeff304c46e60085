"""Network-wide monthly temperature anomaly that is robust to stations opening and closing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, broadcast, col, count, expr, lit

from dayvane.climate.rollups import month_start


def temperature_index(
    weather: DataFrame, iterations: int = 10, min_days: int = 10
) -> DataFrame:
    """Model each station-month as a seasonal station offset plus a network-wide monthly anomaly.

    Offsets and anomalies are estimated alternately, so adding a warm station raises only its own
    offset. The station-months are shuffled once and every iteration reuses that shuffle output.
    After that, only the anomalies are exchanged, and there are at most twelve per year.
    """
    season_key = ["station_id", "calendar_month"]
    station_months_df = (
        weather.filter("air_temperature_avg IS NOT NULL")
        .groupBy("station_id", month_start())
        .agg(
            expr("avg(double(air_temperature_avg)) AS value"),
            count("*").alias("n_days"),
        )
        .filter(f"n_days >= {min_days} AND month_start IS NOT NULL")
        .selectExpr(
            "station_id", "month(month_start) AS calendar_month", "month_start", "value"
        )
        .repartition(*season_key)
    )
    offset = avg(col("value") - col("anomaly")).over(Window.partitionBy(*season_key))
    monthly_aggs = [
        count("*").alias("n_stations"),
        expr("avg(value - offset) AS anomaly"),
    ]

    def update_anomalies(df: DataFrame) -> DataFrame:
        return df.withColumn("offset", offset).groupBy("month_start").agg(*monthly_aggs)

    anomalies_df = update_anomalies(station_months_df.withColumn("anomaly", lit(0.0)))
    for _ in range(iterations - 1):
        anomalies_df = update_anomalies(
            station_months_df.join(broadcast(anomalies_df), "month_start")
        )
    return anomalies_df
