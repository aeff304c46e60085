"""Small hand-computed test cases, derived independently of the SQL definitions."""

from datetime import date

import pytest

from dayvane.catalog import QUERIES
from dayvane.quality.duplicates import SIGNATURE_COLUMNS
from dayvane.sources.datasets import OBSERVATIONS, RAW_LINES, WEATHER
from tests.support import (
    OTHER_STATION,
    STATION,
    make_snapshot_rows,
    day,
    make_line,
    report,
    collect_rows,
    write_rows,
)


def january(day_num: int) -> date:
    return date(2024, 1, day_num)


def make_four_reports(**fields) -> list[dict]:
    return [report(hour, **fields) for hour in range(4)]


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a query on the given rows and returns selected columns as sorted tuples."""

    def run_query(
        query_name: str, columns: str, reports=(), days=(), lines=()
    ) -> list[tuple]:
        for dataset, rows in (
            (OBSERVATIONS, reports),
            (WEATHER, days),
            (RAW_LINES, lines),
        ):
            write_rows(dataset.path(tmp_path), dataset, rows)
        result_df = QUERIES[query_name](spark, str(tmp_path)).select(*columns.split())
        return sorted(tuple(row.values()) for row in collect_rows(result_df))

    return run_query


def test_daily_precipitation_sums_blocks(answer):
    one_hour_readings = [(1, 3), (1, 2), (2, -1), (3, -5), (6, 4), (8, 50)]
    reports = [
        report(hour, one_hour_precipitation=amount)
        for hour, amount in one_hour_readings
    ]
    six_hour_readings = [(12, 10, 20), (15, 10, 99), (0, 11, -1)]
    reports += [
        report(hour, day_num, six_hour_precipitation=amount)
        for hour, day_num, amount in six_hour_readings
    ]
    actual = answer(
        "daily_precipitation_totals", "date total n_blocks n_six_hour_blocks", reports
    )
    assert actual == [(january(10), 27, 3, 2)]


def test_late_arrivals_are_grouped_by_delay(answer):
    lines = make_snapshot_rows([make_line(hour=0)], january(10)) + make_snapshot_rows(
        ["cut"], january(11)
    )
    lines += make_snapshot_rows(
        [make_line(hour=hour) for hour in (0, 1, 2, 2, 3, 24)], january(14)
    )
    actual = answer(
        "late_arrival_profile", "delay_days n_reports n_files share", lines=lines
    )
    assert actual == [(0, 1, 1, 0.25), (3, 3, 1, 0.75)]


def test_revisions_compare_consecutive_snapshots_as_multisets(answer):
    snapshots = {10: ["a", "a", "b"], 11: ["a", "b "], 13: ["b", "a", "a"]}
    lines = [
        row
        for day_num, values in snapshots.items()
        for row in make_snapshot_rows(values, january(day_num))
    ]
    columns = "snapshot_date previous_date n_lines n_added n_removed"
    assert answer("snapshot_revisions", columns, lines=lines) == [
        (january(10), None, 3, 3, 0),
        (january(11), january(10), 2, 1, 2),
        (january(13), january(11), 3, 2, 1),
    ]


def test_revisions_count_duplicate_lines_in_oversized_snapshot(answer):
    lines = make_snapshot_rows([""] * 20_000 + ["a"], january(10)) + make_snapshot_rows(
        ["a"] + [""] * 9_000, january(11)
    )
    actual = answer(
        "snapshot_revisions", "snapshot_date n_lines n_added n_removed", lines=lines
    )
    assert actual == [(january(10), 20_001, 20_001, 0), (january(11), 9_001, 0, 11_000)]


def test_revisions_count_duplicate_rows_and_rows_with_nulls(answer):
    lines = (
        make_snapshot_rows(["a", "c"], None)
        + make_snapshot_rows(["a", None], january(10)) * 2
    )
    lines += [
        row | {"line_no": None}
        for row in make_snapshot_rows(["a", None, "b"], january(11))
    ]
    lines += make_snapshot_rows(["a"], january(12), file_name=None)
    columns = "n_lines snapshot_date previous_date n_added n_removed"
    assert answer("snapshot_revisions", columns, lines=lines) == [
        (1, january(12), None, 1, 0),
        (2, None, None, 2, 0),
        (3, january(11), january(10), 1, 2),
        (4, january(10), None, 4, 2),
    ]


def test_gaps_are_filled_across_midnight(answer):
    readings = [(22, 10, 10), (22, 10, 20), (1, 11, 45), (8, 11, 0)]
    reports = [
        report(hour, day_num, air_temperature=value)
        for hour, day_num, value in readings
    ]
    actual = answer("hourly_gap_fill", "observed_at air_temperature filled", reports)
    expected = [
        (22, 15, False),
        (23, 25, True),
        (0, 35, True),
        (1, 45, False),
        (8, 0, False),
    ]
    assert [
        (observed_at.hour, round(value, 6), filled)
        for observed_at, value, filled in actual
    ] == expected


def test_spikes_require_two_neighbours_close_in_time(answer):
    temperature_by_hour = {0: 0, 3: 81, 4: 0, 5: 80, 6: 0, 10: 200, 11: 0}
    reports = [
        report(hour, air_temperature=value)
        for hour, value in temperature_by_hour.items()
    ]
    actual = answer(
        "temperature_spikes", "hour air_temperature previous_value next_value", reports
    )
    assert actual == [(3, 81, 0, 0)]


def test_constraint_violations_are_reported_by_rule(answer):
    reports = (
        make_four_reports()
        + make_four_reports(day=None, station_id="short")
        + [report(None, 30, 2)]
    )
    actual = answer(
        "constraint_violations", "station_id rule", reports, [day(january(10))]
    )
    assert actual == [
        (STATION, "duplicate_key"),
        (STATION, "impossible_date"),
        ("short", "null_date"),
        ("short", "station_length"),
    ]


def test_upsert_change_log_classifies_rows_by_action(answer):
    reports = [
        row for day_num in (10, 11, 12) for row in make_four_reports(day=day_num)
    ]
    days = [
        day(january(9)),
        day(january(10)),
        day(january(11), n_records=5, sky_condition=1),
    ]
    assert answer(
        "upsert_change_log", "date action n_changed n_erased", reports, days
    ) == [
        (january(10), "unchanged", 0, 0),
        (january(11), "update", 2, 1),
        (january(12), "insert", None, None),
    ]


def test_merged_series_selects_row_with_most_records(answer):
    shared_signature = dict.fromkeys(SIGNATURE_COLUMNS[2:], 1)
    days = [
        day(january(day_num), s, **shared_signature)
        for day_num in range(1, 6)
        for s in (STATION, OTHER_STATION)
    ]
    days += [day(january(6)), day(january(6), OTHER_STATION, n_records=8)]
    expected = [
        (STATION, january(day_num), STATION if day_num < 6 else OTHER_STATION)
        for day_num in range(1, 7)
    ]
    assert (
        answer("merged_station_series", "station_id date source_id", days=days)
        == expected
    )


def test_trend_is_median_slope_of_same_calendar_month_pairs(answer):
    temperature_by_month = {
        (2020, 1): 0,
        (2021, 1): 10,
        (2023, 1): 6,
        (2019, 7): 5,
        (2020, 7): 5,
        (2024, 3): 9,
    }
    days = [
        day(date(year, month, day_num), air_temperature_avg=value)
        for (year, month), value in temperature_by_month.items()
        for day_num in range(1, 11)
    ]
    days += [
        day(date(2022, 1, day_num), air_temperature_avg=591 + day_num)
        for day_num in range(1, 11)
    ]
    columns = "first_year last_year n_pairs n_rising n_falling trend"
    assert answer("station_temperature_trends", columns, days=days) == [
        (2019, 2023, 4, 2, 1, 1.0)
    ]


def test_strict_staged_loads_report_status_by_mode_and_stage(answer):
    reports = (
        make_four_reports() + make_four_reports(day=11) + make_four_reports(year=None)
    )
    reports += make_four_reports(year=2001, station_id="x" * 13) + [
        report(None, 30, 2, 2002)
    ]
    columns = "mode stage status n_inserted n_replaced"
    assert answer("strict_staged_loads", columns, reports, [day(january(10))]) == [
        ("append", "2001", "constraint", 0, 0),
        ("append", "2002", "bad_date", 0, 0),
        ("append", "2024", "conflict", 0, 0),
        ("append", "unknown", "constraint", 0, 0),
        ("upsert", "2001", "loaded", 1, 0),
        ("upsert", "2002", "bad_date", 0, 0),
        ("upsert", "2024", "loaded", 1, 1),
        ("upsert", "unknown", "constraint", 0, 0),
    ]
