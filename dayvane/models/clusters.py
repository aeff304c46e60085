"""Cluster stations into climate types by mean temperature, daily range and wind speed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stddev_pop, struct

from dayvane.functions.measures import is_plausible
from dayvane.operators.numbering import number_rows

FEATURES = {
    "mean_temperature": "air_temperature_avg",
    "mean_range": "air_temperature_max - air_temperature_min",
    "mean_wind_speed": "wind_speed_avg",
}

_CONVERGENCE_FRACTION = 0.01
_EPSILON = 1e-9

Centres = dict[int, tuple[float, ...]]


def cluster_stations(
    weather: DataFrame, n_clusters: int = 5, min_days: int = 20
) -> DataFrame:
    """Return each station's features and ``cluster_id``, using k-means on standardised features.

    Clusters are initialised from equal-sized temperature bands, which MLlib's k-means does not
    support. This makes the result deterministic, roughly orders the labels from cold to warm, and
    guarantees a fit no worse than the bands, since no iteration can increase the cost.
    """
    ranked = number_rows(
        _station_features(weather, min_days).withColumn("network", lit(0)),
        "network",
        ["mean_temperature", "station_id"],
        "place",
    )
    n_stations, *stddevs = ranked.select(count("*"), *map(stddev_pop, FEATURES)).first()
    features = [
        f"{name} * {1 / stddev if stddev and stddev > _EPSILON else 0}D"
        for name, stddev in zip(FEATURES, stddevs)
    ]
    label = _run_kmeans(
        ranked,
        features,
        _assign_bands(n_stations, n_clusters),
        n_stations * _CONVERGENCE_FRACTION,
    )
    return ranked.select("station_id", *FEATURES, label.alias("cluster_id"))


def _station_features(weather: DataFrame, min_days: int) -> DataFrame:
    valid_days = weather.filter("wind_speed_avg IS NOT NULL")
    for statistic in ("avg", "min", "max"):
        valid_days = valid_days.filter(is_plausible(f"air_temperature_{statistic}"))
    means = (
        F.expr(f"double(sum({expr})) / count(*) AS {name}")
        for name, expr in FEATURES.items()
    )
    stations = valid_days.groupBy("station_id").agg(count("*").alias("n_days"), *means)
    return stations.filter(col("n_days") >= min_days).drop("n_days")


def _assign_bands(n_stations: int, n_bands: int) -> Column:
    """Bucket the ``place`` rank into equal-sized bands, giving any remainder to the first bands."""
    band_size, remainder = divmod(n_stations, n_bands)
    upper_bounds = (
        band * band_size + min(band, remainder) for band in range(1, n_bands + 1)
    )
    return F.expr(" + ".join(f"int(place > {bound})" for bound in upper_bounds))


def _run_kmeans(
    stations: DataFrame, features: list[str], label: Column, tolerance: float
) -> Column:
    """Run Lloyd's algorithm until at most ``tolerance`` stations would be reassigned.

    The loop terminates because every iteration improves the fit.
    """
    centres, _ = _compute_centres(stations, features, label, label)
    n_clusters = len(centres)
    while centres:
        new_label = _nearest_centre(features, centres)["label"]
        new_centres, n_reassigned = _compute_centres(
            stations, features, new_label, label
        )
        if n_reassigned <= tolerance:
            break
        while len(new_centres) < n_clusters and _reseed_empty_cluster(
            stations, features, centres, new_centres
        ):
            new_label = _nearest_centre(features, centres)["label"]
            new_centres, _ = _compute_centres(stations, features, new_label, label)
        label, centres = new_label, new_centres
    return label


def _compute_centres(
    stations: DataFrame, features: list[str], label: Column, prev_label: Column
) -> tuple[Centres, int]:
    """Return each cluster's centre and the number of stations whose label changed."""
    means = (F.expr(f"avg({feature})") for feature in features)
    clusters = (
        stations.groupBy(label).agg(count_if(label != prev_label), *means).collect()
    )
    return {row[0]: row[2:] for row in clusters}, sum(row[1] for row in clusters)


def _reseed_empty_cluster(
    stations: DataFrame, features: list[str], centres: Centres, non_empty: Centres
) -> bool:
    """Move an empty cluster's centre to the station farthest from its nearest centre."""
    empty_labels = centres.keys() - non_empty.keys()
    distance = _nearest_centre(features, centres)["distance"].alias("distance")
    farthest = stations.select(F.max(struct(distance, *map(F.expr, features)))).first()[
        0
    ]
    if not empty_labels or farthest.distance <= _EPSILON**2:
        return False
    centres[min(empty_labels)] = farthest[1:]
    return True


def _nearest_centre(features: list[str], centres: Centres) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and its ``label``."""

    def build_candidate_sql(label: int, centre: tuple[float, ...]) -> str:
        distance = " + ".join(
            f"pow({feature} - {coord}D, 2)" for feature, coord in zip(features, centre)
        )
        return f"struct({distance} AS distance, {label} AS label)"

    return F.expr(
        f"array_min(array({', '.join(build_candidate_sql(*item) for item in centres.items())}))"
    )
