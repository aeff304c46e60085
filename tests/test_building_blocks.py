"""Test that skew-safe operators return the same results as their naive equivalents."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from dayvane.operators import lookup, series
from dayvane.operators.components import connected_components
from dayvane.operators.lookup import Lookup
from dayvane.quality import duplicates
from dayvane.quality.queries import duplicate_station_groups
from dayvane.sources.datasets import WEATHER
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    get_query_plan,
    settings,
    write_rows,
)


@pytest.fixture
def too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 50)


def skewed_rows(spark):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 97 = 0 THEN NULL ELSE id % 101 END AS k"
    )
    return spark.range(6000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, too_large_to_broadcast, how):
    skewed_df = skewed_rows(spark)
    lookup_df = spark.range(60).selectExpr("id AS k", "string(id) AS label")
    assert_same_rows(
        Lookup(lookup_df, ["k"]).join_to(skewed_df, how),
        skewed_df.join(lookup_df, "k", how),
    )


def copies_of_one_row(spark):
    return spark.range(6000, numPartitions=100).selectExpr("id div 6000 AS k")


@pytest.mark.parametrize("many", [skewed_rows, copies_of_one_row])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, too_large_to_broadcast, many
):
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_settings):
        joined_df = Lookup(spark.range(101).toDF("k"), ["k"]).join_to(many(spark))
        partition_sizes = Counter(joined_df.select(spark_partition_id()).collect())
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_small_lookup_is_broadcast_without_shuffle(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            Lookup(spark.range(9).toDF("k"), ["k"]).join_to(skewed_rows(spark))
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.fixture(params=[2, 7, 40])
def points(request, monkeypatch):
    """Generate irregular series and shrink slices so most runs and gaps cross a slice boundary."""
    monkeypatch.setattr(series, "SLICE", request.param)
    rng, rows = random.Random(request.param), []
    for station in "abc":
        position, value = -300, 0
        for _ in range(400):
            position += rng.choice([1, 1, 1, 1, 1, 1, 2, 3, 4, 50])
            value = rng.choice([0, 1]) if rng.random() < 0.3 else value
            rows.append((station, position, value))
    return rows


def make_series_df(spark, points):
    return spark.createDataFrame(points, "station_id string, at bigint, value int")


def test_finds_runs_across_slice_boundaries(spark, points):
    runs = [[points[0]]]
    for prev, curr in pairwise(points):
        if (prev[0], prev[2]) == (curr[0], curr[2]) and curr[1] - prev[1] <= 3:
            runs[-1].append(curr)
        else:
            runs.append([curr])
    expected = [
        (r[0][0], r[0][2], r[0][1], r[-1][1], len(r)) for r in runs if len(r) >= 4
    ]
    runs_df = series.find_consecutive_runs(
        make_series_df(spark, points), "at", max_step=3, min_rows=4, same=["value"]
    )
    assert sorted(runs_df.collect()) == sorted(expected)


def test_finds_gaps_across_slice_boundaries(spark, points):
    expected = [
        (prev[0], prev[1], curr[1])
        for prev, curr in pairwise(points)
        if prev[0] == curr[0] and curr[1] - prev[1] > 2
    ]
    spans_df = make_series_df(spark, points).selectExpr(
        "station_id", "at AS first", "at AS last"
    )
    assert sorted(series.find_gaps(spans_df, max_step=2).collect()) == expected


def test_bounded_window_spans_slice_boundaries(spark, points):
    def build_window_columns(window):
        return {"total": F.sum("value").over(window.rangeBetween(-9, 3))}

    df = make_series_df(spark, points)
    window_sql = (
        "PARTITION BY station_id ORDER BY at RANGE BETWEEN 9 PRECEDING AND 3 FOLLOWING"
    )
    expected = df.selectExpr("*", f"sum(value) OVER ({window_sql}) AS total")
    assert_same_rows(
        series.with_bounded_window(df, "at", build_window_columns, before=9, after=3),
        expected,
    )


@pytest.mark.parametrize("batch_size", ["1", "10000"])
def test_connected_components_of_chain_star_and_self_loop(spark, batch_size):
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (5000, 5000),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        components_df = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        )
    actual = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .collect()
    )
    assert sorted(row[1:] for row in actual) == [
        (0, 299, 300),
        (1000, 1199, 200),
        (5000, 5000, 1),
    ]


def make_near_duplicate_stations(rng):
    """Generate exact and near-duplicate stations, a transitive chain, and coincidental matches."""

    def make_station_rows(station, values_by_day):
        return [
            dict.fromkeys(duplicates.SIGNATURE_COLUMNS, value)
            | {"station_id": station, "date": date(2020, 1, 1) + timedelta(day)}
            for day, value in values_by_day.items()
        ]

    rows = []
    for n in range(40):
        rows += make_station_rows(f"copy-{n}", dict.fromkeys(range(8), 100))
        rows += make_station_rows(
            f"near-{n}", dict.fromkeys(rng.sample(range(16), 7), 100)
        )
        rows += make_station_rows(
            f"elsewhere-{n}", dict.fromkeys(rng.sample(range(9), 6), 200)
        )
    for n in range(12):
        rows += make_station_rows(
            f"chain-{n}", dict.fromkeys(range(5 * n, 5 * n + 10), 300)
        )
    for n in range(90):
        values_by_day = {
            day: rng.choice([0] * 6 + list(range(1, 12))) for day in range(12)
        }
        rows += make_station_rows(f"chance-{n}", values_by_day)
    return rows


def test_duplicate_groups_are_exact_with_many_similar_stations(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(duplicates, "UNITS_PER_BLOCK", 9)
    write_rows(
        WEATHER.path(tmp_path), WEATHER, make_near_duplicate_stations(random.Random(5))
    )
    expected = run_reference_sql("duplicate_station_groups", tmp_path).to_pylist()
    assert len({row["group_id"] for row in expected}) > 3
    assert_same_rows(duplicate_station_groups(spark, str(tmp_path)), expected)


def test_tokens_shared_by_all_units_do_not_collapse_blocking_keys(spark):
    units = [(f"unit-{n}", [100 + n // 3, 1, 2, 3, 4]) for n in range(30)]
    units_df = spark.createDataFrame(units, "unit string, tokens array<bigint>")
    assert (
        duplicates.with_blocking_key(units_df, min_dates=5)
        .select("family")
        .distinct()
        .count()
        == 10
    )
