"""Filesystem integration tests for batch jobs, covering reporting, rejected input and reruns."""

import os
from datetime import date, timedelta
from pathlib import Path

import pytest

from dayvane.climate.rollups import station_months
from dayvane.periods import DEFAULT_RUN_TIME as RUN_TIME
from dayvane.plans import dashboard, ingest, monthly, snapshots, staged_reports
from dayvane.plans.daily import load_recent_changes
from dayvane.plans.deployment import initial_load
from dayvane.plans.strict_years import append_years_strictly
from dayvane.sources.datasets import (
    ARCHIVES,
    COMBINED_LINES,
    OBJECT_LISTING,
    OBSERVATIONS,
    RAW_LINES,
    WEATHER,
)
from dayvane.tables.daily import DailyTable
from dayvane.tables.quarantine import Quarantine
from tests.support import (
    OTHER_STATION,
    STATION,
    make_archive,
    assert_same_rows,
    make_snapshot_rows,
    day,
    make_day_lines,
    make_df,
    make_line,
    compress_lines,
    get_query_plan,
    report,
    stopped_at_commit,
    collect_temperatures,
    write_rows,
)

JAN_10 = date(2024, 1, 10)

# The corruption in these archives is synthetic.
CORRUPT_ARCHIVES = [
    make_archive(b"", station="500000-00001"),
    make_archive(b"plain text", station="500000-00002"),
    make_archive(compress_lines(make_day_lines())[:-3], station="500000-00003"),
]


@pytest.fixture
def table(spark, tmp_path):
    return DailyTable(spark, tmp_path / "weather")


def test_daily_job_reports_invalid_input_and_quarantines_it_once(
    spark, table, tmp_path
):
    source = tmp_path / "raw"
    (source / "2024").mkdir(parents=True)
    for row in (
        make_archive([*make_day_lines(), "cut", make_line(day=32)]),
        *CORRUPT_ARCHIVES,
    ):
        (source / "2024" / Path(row["object_key"]).name).write_bytes(row["content"])
    (tmp_path / "raw/2024/notes.txt").write_text("not an archive")
    for _ in range(2):
        outcome = load_recent_changes(spark, RUN_TIME, source, table.uri)
        faults = ["damaged", "date", "empty", "fields", "not_gzip", "stray"]
        assert outcome.refused == dict.fromkeys(faults, 1)
        assert table.quarantine.files().count() == 4
        lines = table.quarantine.lines().select("line_no", "value", "fault").collect()
        assert sorted(lines) == [(5, "cut", "fields"), (6, make_line(day=32), "date")]


def test_ingest_overwrites_only_staging_partitions_for_input_years(spark, tmp_path):
    def make_lines_df(**line_by_year):
        rows = [
            {"file_path": f"raw/{name[1:]}/a.txt", "value": line}
            for name, line in line_by_year.items()
        ]
        return make_df(spark, COMBINED_LINES, rows)

    valid_line = f"{STATION} 1 2 3 -9999 5 6 7 8 9 10 11 12"
    ingest.ingest_years(
        make_lines_df(y2001=valid_line, y2002=valid_line, y2003=valid_line), tmp_path
    )
    ingest.ingest_years(make_lines_df(y2002=valid_line, y2003="cut"), tmp_path)
    staging = ingest.staging_table(spark, tmp_path)
    assert [staging.read([year]).count() for year in (2001, 2002, 2003)] == [1, 1, 0]
    assert staging.read().first() == (STATION, 1, 2, 3, None, 5, 6, 7, 8, 9, 10, 11, 12)
    assert Quarantine(spark, tmp_path).lines().first().source == "raw/2003/a.txt"


def test_staged_append_reports_conflicts_and_quarantines_invalid_rows(spark, table):
    rows = [report(hour, year=year) for hour in range(4) for year in (2001, 2002)]
    reports_df = make_df(
        spark, OBSERVATIONS, [*rows, report(day=None), report(station_id="x" * 13)]
    )
    table.restore(make_df(spark, WEATHER, [day(date(2001, 1, 10))]))
    assert staged_reports.append_reports(reports_df, table.uri) == {2001: 1}
    assert staged_reports.append_reports(reports_df, table.uri) == {2001: 1, 2002: 1}
    quarantined_lines = dict(
        table.quarantine.lines().select("fault", "value").collect()
    )
    assert quarantined_lines.keys() == {"date", "station"}
    assert quarantined_lines["date"].startswith(f"{STATION} 2024 1 -9999 0 ")


def test_snapshots_are_written_once_and_used_by_catch_up_and_rebuild(
    spark, table, tmp_path
):
    def write_snapshot(snapshot_day, lines, landing="landing"):
        archives_df = make_df(
            spark, ARCHIVES, [make_archive(lines), CORRUPT_ARCHIVES[0]]
        )
        return snapshots.land_snapshot(
            archives_df, date(2024, 1, snapshot_day), tmp_path / landing
        )

    withdrawn_key = (STATION, date(2024, 1, 9))
    assert write_snapshot(
        11, make_day_lines(day=9, air_temperature=1) + make_day_lines(air_temperature=1)
    )
    assert write_snapshot(12, [*make_day_lines(air_temperature=2), "cut"])
    assert not write_snapshot(12, make_day_lines(air_temperature=3))
    assert write_snapshot(10, make_day_lines(air_temperature=0), "found-later")

    for landing in ("landing", "landing", "found-later"):
        snapshots.catch_up(spark, str(tmp_path / landing), table.uri)
        assert collect_temperatures(table) == {withdrawn_key: 1, (STATION, JAN_10): 2}
    assert snapshots.rebuild(spark, str(tmp_path / "landing"), table.uri).refused == {
        "fields": 1
    }
    assert collect_temperatures(table) == {(STATION, JAN_10): 2}


def test_catch_up_skips_snapshots_before_start_date(spark, table, tmp_path):
    rows = make_snapshot_rows(
        ["cut", *make_day_lines(day=9)], JAN_10
    ) + make_snapshot_rows(make_day_lines(), date(2024, 1, 11))
    write_rows(tmp_path / "landing/both.parquet", RAW_LINES, rows)
    snapshots.catch_up(
        spark, str(tmp_path / "landing"), table.uri, date(2024, 1, 11), strict=True
    )
    assert collect_temperatures(table).keys() == {(STATION, JAN_10)}


def test_retraction_deletes_only_days_missing_from_newer_snapshot(
    spark, table, tmp_path
):
    def write_snapshot(landing, snapshot_day, lines, station=STATION):
        rows = make_snapshot_rows(
            lines, date(2024, 1, snapshot_day), f"{station}-2024.gz"
        )
        write_rows(
            tmp_path / landing / f"{snapshot_day}-{station}.parquet", RAW_LINES, rows
        )
        return str(tmp_path / landing)

    write_snapshot(
        "loaded", 11, make_day_lines(day=8) + make_day_lines(day=9) + make_day_lines()
    )
    write_snapshot("loaded", 11, make_day_lines(day=8), OTHER_STATION)
    snapshots.catch_up(
        spark, write_snapshot("loaded", 14, make_day_lines(day=13)), table.uri
    )
    landing = write_snapshot(
        "checked", 12, make_day_lines(day=9, n_hours=3) + make_day_lines()
    )

    outcome = snapshots.retract(spark, landing, table.uri)
    assert outcome.refused == {"withdrawn": 2}
    remaining_keys = {
        (station, obs_date.day) for station, obs_date in collect_temperatures(table)
    }
    assert remaining_keys == {(STATION, 10), (STATION, 13), (OTHER_STATION, 8)}
    assert snapshots.retract(spark, landing, table.uri).version == outcome.version
    quarantined_dates = (
        table.quarantine.lines()
        .selectExpr("get_json_object(value, '$.date')")
        .collect()
    )
    assert sorted(quarantined_dates) == [("2024-01-08",), ("2024-01-09",)]


def test_line_validation_counts_faults_per_snapshot(spark, tmp_path):
    rows = make_snapshot_rows(
        ["", "", make_line(), make_line(day=0)], JAN_10
    ) + make_snapshot_rows([""], date(2024, 1, 11))
    _, counts_df = snapshots.quarantine_invalid_lines(
        make_df(spark, RAW_LINES, rows), tmp_path
    )
    expected = [
        (JAN_10, "date", 1),
        (JAN_10, "fields", 2),
        (date(2024, 1, 11), "fields", 1),
    ]
    assert sorted(counts_df.collect()) == expected


def test_monthly_refresh_applies_own_and_external_changes(spark, table, tmp_path):
    initial_rows = [
        day(JAN_10, air_temperature_max=900),
        day(date(2020, 3, 3), air_temperature_max=5),
    ]
    monthly_table = monthly.monthly_table(spark, tmp_path / "months")
    monthly.build_monthly_summary(
        table.restore(make_df(spark, WEATHER, initial_rows)), monthly_table
    )
    unchanged_files = monthly_table.read([2020]).inputFiles()
    updates_df = make_df(spark, WEATHER, [day(JAN_10, air_temperature_max=9)])
    monthly.upsert_and_refresh(updates_df, table, monthly_table)
    columns = ("highest_temperature", "n_days", "refreshed")
    rows = monthly.read_monthly_summary(monthly_table).select(*columns).collect()
    assert sorted(rows) == [(5, 1, False), (9, 1, True)]
    assert monthly_table.read([2020]).inputFiles() == unchanged_files

    table.merge(make_df(spark, WEATHER, [day(date(2022, 6, 1), air_temperature_max=6)]))
    table.delete(table.read(years=[2020]))
    march_df = make_df(spark, WEATHER, [day(date(2024, 3, 1), air_temperature_max=3)])
    monthly.upsert_and_refresh(march_df, table, monthly_table)
    rows = monthly.read_monthly_summary(monthly_table).select(*columns).collect()
    assert sorted(rows) == [(3, 1, True), (6, 1, False), (9, 1, False)]


@pytest.fixture
def compared(table, monkeypatch) -> list:
    """Record every version diff returned by ``table.store.differences``."""
    diffs = []
    original_differences = table.store.differences

    def record_differences(*args):
        diffs.append(original_differences(*args))
        return diffs[-1]

    monkeypatch.setattr(table.store, "differences", record_differences)
    return diffs


def test_monthly_refresh_diffs_only_temperatures_from_external_commits(
    spark, table, tmp_path, compared
):
    initial_rows = [
        day(JAN_10 + timedelta(days), air_temperature_max=5) for days in range(40)
    ]
    monthly_table = monthly.monthly_table(spark, tmp_path / "months")
    monthly.build_monthly_summary(
        table.restore(make_df(spark, WEATHER, initial_rows)), monthly_table
    )
    updates_df = make_df(spark, WEATHER, [day(JAN_10, air_temperature_max=9)])
    monthly.upsert_and_refresh(updates_df, table, monthly_table)
    assert compared.pop().inputFiles() == []

    table.merge(make_df(spark, WEATHER, [day(date(2022, 6, 1), air_temperature_max=6)]))
    monthly.upsert_and_refresh(updates_df, table, monthly_table)
    (diff_df,) = compared
    assert diff_df.inputFiles() == table.read(years=[2022]).inputFiles()
    assert "wind_speed_avg" not in get_query_plan(diff_df)


@pytest.mark.parametrize("n_new", [0, 1])
def test_monthly_refresh_includes_concurrent_commit(
    spark, table, tmp_path, monkeypatch, n_new
):
    monthly_table = monthly.monthly_table(spark, tmp_path / "months")
    monthly.build_monthly_summary(
        table.restore(make_df(spark, WEATHER, [day(JAN_10)])), monthly_table
    )
    original_merge = table.store.merge

    def merge_after_concurrent_commit(*args):
        DailyTable(spark, table.uri).merge(
            make_df(spark, WEATHER, [day(date(2022, 6, 1))])
        )
        original_merge(*args)

    monkeypatch.setattr(table.store, "merge", merge_after_concurrent_commit)
    updates_df = make_df(spark, WEATHER, [day(JAN_10, air_temperature_max=9)] * n_new)
    monthly.upsert_and_refresh(updates_df, table, monthly_table)
    rows = (
        monthly.read_monthly_summary(monthly_table)
        .select("month_start", "refreshed")
        .collect()
    )
    assert sorted(rows) == [(date(2022, 6, 1), False), (date(2024, 1, 1), bool(n_new))]


def test_monthly_refresh_preserves_duplicate_days_and_null_keys(spark, table, tmp_path):
    february = date(2024, 2, 2)
    march = date(2024, 3, 3)
    initial_rows = [
        day(obs_date, air_temperature_avg=5)
        for obs_date in (JAN_10, february, march) * 2
    ]
    initial_rows += [day(None), day(JAN_10, station_id=None)]
    monthly_table = monthly.monthly_table(spark, tmp_path / "months")
    monthly.build_monthly_summary(
        table.restore(make_df(spark, WEATHER, initial_rows)), monthly_table
    )
    table.merge(
        make_df(spark, WEATHER, [day(march, n_records=9, air_temperature_avg=5)])
    )
    monthly.upsert_and_refresh(
        make_df(spark, WEATHER, [day(JAN_10)]), table, monthly_table
    )
    assert_same_rows(
        monthly.read_monthly_summary(monthly_table).drop("refreshed"),
        station_months(table.read()),
    )


def test_dashboard_publishes_all_datasets_atomically(
    spark, table, tmp_path, sample_dir
):
    def refresh():
        return sorted(
            dashboard.refresh(spark, table.uri, tmp_path / "charts", JAN_10).collect()
        )

    def assert_dashboard_matches(weather_df):
        for name, derive in dashboard.get_dataset_derivations(JAN_10).items():
            published_df = dashboard.read_dataset(spark, tmp_path / "charts", name)
            assert_same_rows(published_df, derive(weather_df))

    initial_df = table.restore(WEATHER.read(spark, sample_dir)).read()
    catalog = refresh()
    assert all(
        spark.read.parquet(*row.locations).count() == row.n_rows > 0 for row in catalog
    )
    assert refresh() == catalog

    table.merge(make_df(spark, WEATHER, [day(JAN_10, air_temperature_max=99999)]))
    with stopped_at_commit(tmp_path / "charts" / "catalog"):
        refresh()
    assert_dashboard_matches(initial_df)
    refresh()
    assert_dashboard_matches(table.read())


def test_dashboard_rewrites_only_affected_partitions(spark, table, tmp_path):
    def make_frost_day(obs_date: date, min_temp: int = -10):
        return day(
            obs_date,
            air_temperature_avg=obs_date.day - min_temp,
            air_temperature_min=min_temp,
        )

    def refresh() -> dict[str, set[str]]:
        catalog = dashboard.refresh(
            spark, table.uri, tmp_path / "charts", JAN_10
        ).collect()
        return {row.dataset: set(row.locations) for row in catalog}

    def get_rewritten_partitions(name: str) -> set[int]:
        return {
            int(uri.rpartition("=")[2])
            for uri in locations_after[name] - locations_before[name]
        }

    winter_dates = [date(2022, 11, 1) + timedelta(days) for days in range(120)]
    deleted_date = date(2019, 12, 5)
    summer_date = date(2020, 7, 1)
    table.merge(
        make_df(
            spark,
            WEATHER,
            [
                make_frost_day(obs_date)
                for obs_date in (deleted_date, summer_date, *winter_dates)
            ],
        )
    )
    locations_before = refresh()
    table.merge(
        make_df(spark, WEATHER, [make_frost_day(date(2022, 12, 30), min_temp=-300)])
    )
    table.delete(table.read(years=[deleted_date.year]))
    locations_after = refresh()

    assert (
        get_rewritten_partitions("network_daily_overview")
        == get_rewritten_partitions("station_coverage")
        == {2022}
    )
    assert get_rewritten_partitions("rolling_temperature") == {2020, 2022, 2023}
    assert get_rewritten_partitions("temperature_anomalies") == {12}
    for name, derive in dashboard.get_dataset_derivations(JAN_10).items():
        published_df = dashboard.read_dataset(spark, tmp_path / "charts", name)
        assert_same_rows(published_df, derive(table.read()))
