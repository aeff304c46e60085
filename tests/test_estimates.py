"""Test that sketch-based queries stay within their error bounds."""

from bisect import bisect_left, bisect_right

from dayvane.climate.queries import approx_measure_quantiles
from dayvane.quality.queries import approx_active_stations
from dayvane.schema import MEASURES
from dayvane.sources.datasets import OBSERVATIONS
from tests.brute_force import date_of, group_rows
from tests.support import run_reference_sql, read_rows, collect_rows


def test_quantiles_are_observed_values_within_rank_error_bounds(spark, data_dir):
    rows_by_year = group_rows(
        filter(date_of, read_rows(OBSERVATIONS, data_dir)), "year"
    )
    sorted_values = {
        (year, name): non_null_values
        for (year,), rows in rows_by_year.items()
        for name in MEASURES
        if (
            non_null_values := sorted(
                row[name] for row in rows if row[name] is not None
            )
        )
    }
    actual = group_rows(
        collect_rows(approx_measure_quantiles(spark, data_dir)), "year", "measure"
    )
    assert actual.keys() == sorted_values.keys()
    for key, rows in actual.items():
        rows.sort(key=lambda row: (row["estimate"], row["pct"]))
        assert [row["pct"] for row in rows] == [1, 25, 50, 75, 99]
        for row in rows:
            lower_rank = bisect_left(sorted_values[key], row["estimate"])
            upper_rank = bisect_right(sorted_values[key], row["estimate"])
            n = len(sorted_values[key])
            assert row["n_values"] == n and lower_rank < upper_rank
            assert (
                lower_rank - (0.001 * n + 1)
                <= row["pct"] / 100 * n
                <= upper_rank + (0.001 * n + 1)
            )


def test_running_distinct_counts_are_within_error_bounds(spark, data_dir):
    parsed_lines = run_reference_sql("parse_lines", data_dir).to_pylist()
    lines_by_snapshot = group_rows(
        (line for line in parsed_lines if line["hour"] in range(24)), "snapshot_date"
    )
    actual = sorted(approx_active_stations(spark, data_dir).collect())
    assert [(row.snapshot_date,) for row in actual] == sorted(lines_by_snapshot)
    station_hours = set()
    for row in actual:
        lines = lines_by_snapshot[row.snapshot_date,]
        station_hours |= group_rows(
            lines, "station_id", "year", "month", "day", "hour"
        ).keys()
        n_stations = len({key[0] for key in station_hours})
        assert row.n_lines == len(lines)
        assert abs(row.stations_so_far - n_stations) <= max(1, 0.02 * n_stations)
        assert abs(row.hours_so_far - len(station_hours)) <= max(
            1, 0.02 * len(station_hours)
        )
