"""Test iterative statistics against plain Python references and models against holdout data."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from dayvane.models import queries
from dayvane.models.clipping import clipped_baselines
from dayvane.models.clusters import FEATURES, cluster_stations
from dayvane.models.dew_point import estimate_dew_points
from dayvane.models.forecasts import DEFAULT_SPLIT, forecast_rain, forecast_temperature
from dayvane.sources.datasets import OBSERVATIONS, WEATHER
from tests.brute_force import index_by_key, date_of, group_rows
from tests.support import assert_same_rows, make_df, read_rows, report, collect_rows

DAY = timedelta(1)


def is_plausible(temperature) -> bool:
    return temperature is not None and -900 <= temperature <= 600


def expected_clipped_baseline(reports):
    valid_rows = [
        row for row in reports if date_of(row) and row["air_temperature"] is not None
    ]
    for (station_id, month), rows in group_rows(
        valid_rows, "station_id", "month"
    ).items():
        values, n_rounds = [row["air_temperature"] for row in rows], 0
        for _ in range(10):
            mean = Fraction(sum(values), len(values))
            variance = (
                Fraction(sum(value**2 for value in values), len(values)) - mean**2
            )
            inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
            values, n_rounds = inliers, n_rounds + (len(inliers) < len(values))
        yield {
            "station_id": station_id,
            "month": month,
            "n_values": len(rows),
            "n_kept": len(values),
            "n_rounds": n_rounds,
            "mean_temperature": fmean(values),
            "stddev_temperature": pstdev(values),
        }


def test_sigma_clipping_matches_reference(spark, data_dir):
    expected = expected_clipped_baseline(read_rows(OBSERVATIONS, data_dir))
    assert_same_rows(queries.clipped_temperature_baseline(spark, data_dir), expected)


def test_sigma_clipping_edge_cases(spark):
    rng = random.Random(3)
    groups = {
        "exactly three deviations": [0] * 9 + [10],
        "just beyond": [0] * 10 + [10],
        "single": [-(2**31)],
        "more than ten passes": [0] * 30 + [4**n for n in range(1, 16)],
        "cuts inside shared bins": [
            10**9 + round(rng.paretovariate(0.7)) for _ in range(400)
        ],
        "both tails wild": [
            round(5000 * math.tan(rng.uniform(-1.56, 1.56))) for _ in range(900)
        ],
    }
    reports = [
        report(station_id=name, air_temperature=v)
        for name in groups
        for v in groups[name]
    ]
    expected = list(expected_clipped_baseline(reports))
    assert [row["n_rounds"] for row in expected[:4]] == [0, 1, 0, 10]
    assert_same_rows(clipped_baselines(make_df(spark, OBSERVATIONS, reports)), expected)


def test_network_index_matches_reference(spark, data_dir):
    days = [
        row | {"month": row["date"].replace(day=1)}
        for row in read_rows(WEATHER, data_dir)
        if row["air_temperature_avg"] is not None
    ]
    cells = [
        {
            "season": (station_id, month.month),
            "month": month,
            "value": fmean(row["air_temperature_avg"] for row in rows),
            "anomaly": 0.0,
        }
        for (station_id, month), rows in group_rows(days, "station_id", "month").items()
        if len(rows) >= 10
    ]
    for group_key, fitted_term, fixed_term in [
        ("season", "offset", "anomaly"),
        ("month", "anomaly", "offset"),
    ] * 10:
        for group in group_rows(cells, group_key).values():
            mean = fmean(cell["value"] - cell[fixed_term] for cell in group)
            for cell in group:
                cell[fitted_term] = mean
    expected = [
        {"month_start": month, "n_stations": len(group), "anomaly": group[0]["anomaly"]}
        for (month,), group in group_rows(cells, "month").items()
    ]
    assert_same_rows(queries.network_temperature_index(spark, data_dir), expected)


def test_seasonal_fit_matches_numpy_least_squares(spark, data_dir):
    days = (
        row
        for row in read_rows(WEATHER, data_dir)
        if is_plausible(row["air_temperature_avg"])
    )
    expected = []
    for (station_id,), rows in group_rows(days, "station_id").items():
        if len({row["date"].month for row in rows}) == 12:
            x = (
                np.array([(row["date"] - date(1970, 1, 1)).days for row in rows])
                / 365.25
            )
            y = np.array([float(row["air_temperature_avg"]) for row in rows])
            design_matrix = np.c_[
                np.ones(len(x)), np.sin(math.tau * x), np.cos(math.tau * x)
            ]
            coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, y)
            rmse = (rss / len(y)) ** 0.5
            fit = dict(zip(("level", "sin_term", "cos_term"), coefficients), rmse=rmse)
            expected.append({"station_id": station_id, "n_days": len(rows), **fit})
    assert expected
    assert_same_rows(queries.station_seasonal_model(spark, data_dir), expected)


def assert_good_clustering(rows):
    rows = sorted(rows, key=lambda row: (row["mean_temperature"], row["station_id"]))
    points = np.array([[row[name] for name in FEATURES] for row in rows])
    points = points[:, points.std(axis=0) > 1e-9]
    points /= points.std(axis=0)
    labels = np.array([row["cluster_id"] for row in rows])
    assert set(labels) == set(range(5))

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    baseline_inertia = sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in np.array_split(points, 5)
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.99
    assert assigned_sq_distances.sum() <= baseline_inertia + 1e-9


def test_climate_clusters(spark, sample_dir):
    rows = collect_rows(queries.station_climate_clusters(spark, sample_dir))
    assert_good_clustering(rows)

    valid_days = [
        day
        for day in read_rows(WEATHER, sample_dir)
        if day["wind_speed_avg"] is not None
        and all(
            is_plausible(day[f"air_temperature_{stat}"])
            for stat in ("avg", "min", "max")
        )
    ]
    expected = [
        {
            "station_id": station_id,
            "mean_temperature": fmean(day["air_temperature_avg"] for day in days),
            "mean_range": fmean(
                d["air_temperature_max"] - d["air_temperature_min"] for d in days
            ),
            "mean_wind_speed": fmean(day["wind_speed_avg"] for day in days),
            "cluster_id": None,
        }
        for (station_id,), days in group_rows(valid_days, "station_id").items()
        if len(days) >= 20
    ]
    assert_same_rows([row | {"cluster_id": None} for row in rows], expected)


def make_weather_df(spark, temperatures):
    days = [
        {
            "station_id": f"{n:012d}",
            "date": date(2020, 1, day),
            "wind_speed_avg": Decimal("0.1"),
        }
        | {f"air_temperature_{stat}": temperature for stat in ("avg", "min", "max")}
        for n, temperature in enumerate(temperatures)
        for day in range(1, 21 + n % 7)
    ]
    return make_df(spark, WEATHER, days)


def test_clusters_use_all_labels_when_most_stations_are_identical(spark):
    weather_df = make_weather_df(spark, [0] * 80 + list(range(10, 510, 20)))
    assert_good_clustering(collect_rows(cluster_stations(weather_df)))


@pytest.mark.parametrize("temperatures", [[5], [1, 2, 3], [7] * 12, [0] * 9 + [50] * 3])
def test_clusters_with_too_few_distinct_stations(spark, temperatures):
    rows = collect_rows(cluster_stations(make_weather_df(spark, temperatures)))
    assert len(rows) == len(temperatures)
    assert len(group_rows(rows, "cluster_id", "mean_temperature")) == len(
        group_rows(rows, "cluster_id")
    )


def test_temperature_forecast_covers_every_example(spark, data_dir):
    days = index_by_key(
        r
        for r in read_rows(WEATHER, data_dir)
        if is_plausible(r["air_temperature_avg"])
    )
    expected = [
        (
            station,
            day,
            row["air_temperature_avg"],
            days[station, day - DAY]["air_temperature_avg"],
        )
        for (station, day), row in days.items()
        if day >= DEFAULT_SPLIT and (station, day - DAY) in days
    ]
    actual = queries.next_day_temperature(spark, data_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert all(math.isfinite(row.predicted) for row in actual)


def test_rain_forecast_covers_every_example(spark, data_dir):
    days = index_by_key(read_rows(WEATHER, data_dir))
    expected = [
        (station, day, any((amount or 0) > 0 for amount in amounts))
        for (station, day), row in days.items()
        for amounts in [
            (row["one_hour_precipitation_max"], row["six_hour_precipitation_max"])
        ]
        if day >= DEFAULT_SPLIT
        and (station, day - DAY) in days
        and amounts != (None, None)
    ]
    actual = queries.next_day_rain(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert all(0 <= row.probability <= 1 for row in actual)


def test_temperature_forecast_beats_persistence_baseline(spark, sample_dir):
    forecast = forecast_temperature(WEATHER.read(spark, sample_dir))
    rows = forecast.rows.collect()
    mae = fmean(abs(row.predicted - float(row.actual)) for row in rows)
    baseline_mae = fmean(abs(row.previous - row.actual) for row in rows)
    assert mae < 0.97 * baseline_mae
    assert (forecast.score.loss, forecast.score.baseline_loss) == pytest.approx(
        (mae, baseline_mae)
    )


def test_rain_forecast_beats_best_constant_baseline(spark, sample_dir):
    forecast = forecast_rain(WEATHER.read(spark, sample_dir))
    rows = forecast.rows.collect()
    brier = fmean((row.probability - row.wet) ** 2 for row in rows)
    best_constant_brier = np.var([row.wet for row in rows])
    assert brier < 0.8 * best_constant_brier
    assert forecast.score.loss == pytest.approx(brier)
    assert forecast.score.baseline_loss >= best_constant_brier


@pytest.mark.parametrize(
    ("forecast", "output"),
    [(forecast_temperature, "predicted"), (forecast_rain, "probability")],
)
def test_forecasts_do_not_leak_future_data(spark, sample_dir, forecast, output):
    weather_df = WEATHER.read(spark, sample_dir)
    cutoff = date(2023, 12, 10)
    shift = when(col("date") >= cutoff, 1).otherwise(0)
    perturbed_df = weather_df.withColumns(
        {name: col(name) + shift for name in weather_df.columns[2:]}
    )

    def predict_through_cutoff(df):
        return (
            forecast(df)
            .rows.filter(col("date") <= cutoff)
            .select("station_id", "date", output)
        )

    assert_same_rows(
        predict_through_cutoff(perturbed_df), predict_through_cutoff(weather_df)
    )


def read_dew_point_reports(data_dir):
    return [
        row
        | {
            "dew_point": (
                row["dew_point"] if row["dew_point"] in range(-1000, 401) else None
            )
        }
        for row in read_rows(OBSERVATIONS, data_dir)
        if date_of(row)
        and row["hour"] in range(24)
        and is_plausible(row["air_temperature"])
    ]


def test_dew_points_are_estimated_where_missing_or_held_out(spark, data_dir):
    passthrough_columns = ("station_id", "hour", "air_temperature", "dew_point")
    expected = [
        {"date": date_of(row), **{name: row[name] for name in passthrough_columns}}
        for row in read_dew_point_reports(data_dir)
        if row["dew_point"] is None or row["day"] % 5 == 0
    ]
    actual = collect_rows(queries.dew_point_imputation(spark, data_dir))
    assert all(
        -math.inf < row.pop("estimate") <= row["air_temperature"] for row in actual
    )
    assert_same_rows(actual, expected)


def test_dew_point_estimates_beat_constant_depression_baseline(spark, sample_dir):
    labeled_rows = [
        row
        for row in read_dew_point_reports(sample_dir)
        if row["dew_point"] is not None
    ]
    mean_depression = fmean(
        row["air_temperature"] - row["dew_point"]
        for row in labeled_rows
        if row["day"] % 5
    )
    result = estimate_dew_points(OBSERVATIONS.read(spark, sample_dir))
    holdout_rows = result.rows.dropna().collect()
    mae = fmean(abs(row.estimate - row.dew_point) for row in holdout_rows)
    baseline_mae = fmean(
        abs(row.air_temperature - mean_depression - row.dew_point)
        for row in holdout_rows
    )
    assert mae < 0.7 * baseline_mae
    assert (result.score.loss, result.score.baseline_loss) == pytest.approx(
        (mae, baseline_mae)
    )


def test_dew_point_estimates_ignore_held_out_values(spark, sample_dir):
    reports_df = OBSERVATIONS.read(spark, sample_dir)
    masked_df = reports_df.withColumn(
        "dew_point", expr("if(day % 5 = 0, NULL, dew_point)")
    )
    assert_same_rows(
        *(
            estimate_dew_points(df).rows.drop("dew_point")
            for df in (reports_df, masked_df)
        )
    )
