"""Minimum covariance determinant (MCD) estimates per group (Rousseeuw and Van Driessen, 1999).

The estimate is the mean and covariance of the most concentrated ``support`` fraction of a group's
points, so outliers cannot mask themselves by inflating it. Each concentration step (C-step) refits
on the points nearest to the current estimate, until the determinant stops decreasing. C-steps only
find a local minimum, so several initialisations run two steps each and the best one continues.

Every step uses all points without collecting a group into one task. Spark aggregates their moments
into narrow distance bins (``shell``), then sums the nearest bins that cover the support fraction.
"""

import math
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    log1p,
    percentile,
    rint,
    row_number,
    sqrt,
    xxhash64,
)

from dayvane.functions.tally import WriteMetrics
from dayvane.operators.lookup import Lookup

# Group size at which the ridge term is doubled, since small samples give unreliable variances.
SMALL_GROUP = 20
RANDOM_STARTS = 6

_SHELLS_PER_E_FOLD = 16
_MIN_IMPROVEMENT = 0.01
_ESTIMATE_SCHEMA = (
    "group string, start int, centre array<double>, whitening array<double>, "
    "log_det double, settled boolean"
)


def with_robust_distance(
    points: DataFrame, noise_floors: dict[str, float], support: float
) -> DataFrame:
    """Add ``distance``: each point's Mahalanobis distance under the estimate for its ``group``.

    ``noise_floors`` maps each feature column to the standard deviation treated as noise in any
    group. Its square is added to the variance, keeping the covariance non-singular when most points
    are identical. Only ``usable`` points are used for fitting; groups with none get null distances.
    """
    usable_df = points.where("usable").select("group", *noise_floors)
    distance_bin = F.floor(
        log1p(_squared_distance(list(noise_floors))) * _SHELLS_PER_E_FOLD
    )

    def refine(current: Lookup) -> DataFrame:
        active_df = (
            current.join_to(usable_df)
            .where("NOT settled")
            .withColumn("shell", distance_bin)
        )
        return _concentration_step(active_df, noise_floors, support).unionByName(
            current.rows.where("settled")
        )

    candidates = _init_from_medians(usable_df, noise_floors).unionByName(
        _init_from_random_subsets(usable_df, noise_floors, support)
    )
    initial_df = candidates.selectExpr(
        "*", "double('Infinity') AS log_det", "false AS settled"
    )
    estimates = Lookup(refine(Lookup(initial_df, ["group"])), ["group"])
    rank = row_number().over(Window.partitionBy("group").orderBy("log_det", "start"))
    n_unconverged = estimates.n_rows
    while n_unconverged:
        best_df = (
            refine(estimates).withColumn("place", rank).where("place = 1").drop("place")
        )
        metrics = WriteMetrics(n_moving="count_if(NOT settled)")
        estimates = Lookup(metrics.over(best_df), ["group"])
        n_unconverged = metrics["n_moving"]
    distance = sqrt(_squared_distance(list(noise_floors))).alias("distance")
    return estimates.join_to(points, "left").select(*points.columns, distance)


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the CDF using the series expansion of the lower incomplete gamma function."""
    powers = (dof / 2 + n for n in range(math.ceil(value) + 100))
    return sum(
        math.exp(p * math.log(value / 2) - value / 2 - math.lgamma(p + 1))
        for p in powers
    )


def _init_from_medians(points: DataFrame, noise_floors: dict[str, float]) -> DataFrame:
    """Initialise from each feature's median and IQR. Rounding bounds the aggregate's memory use."""
    quartiles = points.groupBy("group").agg(
        *(
            percentile(
                rint(col(name) * 8 / floor) * floor / 8, [0.25, 0.5, 0.75]
            ).alias(name)
            for name, floor in noise_floors.items()
        )
    )
    whitening = [
        f"1 / hypot(({row}[2] - {row}[0]) / 1.349, {floor})" if row == column else "0D"
        for row, floor in noise_floors.items()
        for column in noise_floors
    ]
    return quartiles.selectExpr(
        "group",
        "-1 AS start",
        f"array({', '.join(f'{name}[1]' for name in noise_floors)}) AS centre",
        f"array({', '.join(whitening)}) AS whitening",
    )


def _init_from_random_subsets(
    points: DataFrame, noise_floors: dict[str, float], support: float
) -> DataFrame:
    """Initialise from minimal subsets (n_features + 1 points), the likeliest to be outlier-free."""
    subset_size = len(noise_floors) + 1
    window = Window.partitionBy("group").orderBy(xxhash64(*noise_floors))
    ranked_df = points.withColumn("draw", row_number().over(window))
    subsets = ranked_df.where(col("draw") <= RANDOM_STARTS * subset_size).selectExpr(
        "*",
        f"int((draw - 1) div {subset_size}) AS start",
        "0 AS shell",
        "0D AS log_det",
    )
    return _concentration_step(subsets, noise_floors, support).drop(
        "log_det", "settled"
    )


def _squared_distance(feature_cols: list[str]) -> Column:
    """Return the squared Mahalanobis distance.

    ``whitening`` holds the inverse of the covariance's Cholesky factor in row-major order.
    """

    def whiten(row: int) -> Column:
        terms = (
            f"whitening[{row * len(feature_cols) + i}] * ({name} - centre[{i}])"
            for i, name in enumerate(feature_cols[: row + 1])
        )
        return expr(" + ".join(terms))

    return reduce(add, (whiten(row) ** 2 for row in range(len(feature_cols))))


def _concentration_step(
    points: DataFrame, noise_floors: dict[str, float], support: float
) -> DataFrame:
    """Refit each (group, start) estimate on the ``support`` fraction with the lowest ``shell``."""
    feature_cols = list(noise_floors)
    n_features = len(noise_floors)
    ridge = np.diag(np.square(list(noise_floors.values())))
    # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
    consistency = support / _chi_squared_cdf(
        chi_squared_quantile(support, n_features), n_features + 2
    )
    products = [
        f"{a} * {b}" for a, b in combinations_with_replacement(["1D", *feature_cols], 2)
    ]

    def fit_group(bins: pd.DataFrame) -> pd.DataFrame:
        bin_sums = bins.sort_values("shell").iloc[:, -len(products) :].to_numpy()
        counts = bin_sums[:, 0]
        weights = np.clip((support * counts.sum() - counts.cumsum()) / counts + 1, 0, 1)
        moments = np.zeros((n_features + 1, n_features + 1))
        upper = np.triu_indices(n_features + 1)
        moments[upper] = moments.T[upper] = weights @ bin_sums / (weights @ counts)
        mean = moments[0, 1:]
        covariance = consistency * (moments[1:, 1:] - np.outer(mean, mean))
        cholesky = np.linalg.cholesky(
            covariance + ridge * (1 + SMALL_GROUP / counts.sum())
        )
        log_det = 2 * np.log(np.diag(cholesky)).sum()
        group, start, prev_log_det = bins.loc[0, ["group", "start", "log_det"]]
        whitening = np.linalg.inv(cholesky).ravel()
        converged = prev_log_det - log_det < _MIN_IMPROVEMENT
        return pd.DataFrame([(group, start, mean, whitening, log_det, converged)])

    moment_sums = (
        expr(f"sum({product}) AS moment_{i}") for i, product in enumerate(products)
    )
    binned_df = points.groupBy("group", "start", "log_det", "shell").agg(*moment_sums)
    return binned_df.groupBy("group", "start").applyInPandas(
        fit_group, _ESTIMATE_SCHEMA
    )
