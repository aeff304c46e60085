"""Test downstream load, history and repair jobs: rows changed, rows preserved and reruns."""

from datetime import date

import pytest

from dayvane.errors import InvalidInputError
from dayvane.plans import history, repairs, snapshots, staged_reports
from dayvane.plans.text_years import append_text_years
from dayvane.sources import datasets
from dayvane.sources.datasets import OBSERVATIONS, RAW_LINES, WEATHER
from dayvane.tables.daily import DailyTable
from tests.support import (
    STATION,
    make_snapshot_rows,
    day,
    make_day_lines,
    make_df,
    make_line,
    report,
    write_rows,
)

JAN_10 = date(2024, 1, 10)


@pytest.fixture
def table(spark, tmp_path):
    return DailyTable(spark, tmp_path / "weather")


@pytest.fixture
def land(tmp_path):
    def write(folder: str, rows: list[dict]) -> str:
        write_rows(tmp_path / folder / "lines.parquet", RAW_LINES, rows)
        return str(tmp_path / folder)

    return write


def test_quarantine_is_isolated_per_staged_load(spark, table, tmp_path):
    def read_staged(name: str):
        return OBSERVATIONS.read_path(spark, str(tmp_path / name))

    write_rows(tmp_path / "bad", OBSERVATIONS, [*map(report, range(4)), report(day=32)])
    write_rows(tmp_path / "clean", OBSERVATIONS, [report()])
    for load in (staged_reports.append_reports, staged_reports.upsert_reports):
        with pytest.raises(InvalidInputError):
            load(read_staged("bad"), table.uri, strict=True)
    assert table.read().isEmpty()
    for name in ("bad", "clean"):
        staged_reports.upsert_reports(read_staged(name), table.uri)
    assert table.quarantine.lines().filter("run LIKE 'staged-upsert%'").count() == 1


def test_text_years_append_in_order_and_retain_staging_only_on_failure(
    spark, table, tmp_path
):
    def make_text_rows(
        folder_year: int, lines: list[str], name: str = "a"
    ) -> list[dict]:
        path = f"raw/{folder_year}/{name}.txt"
        return [
            dict(file_path=path, value=" ".join([STATION, *line.split()]))
            for line in lines
        ]

    rows = make_text_rows(
        2001, [*make_day_lines(2002), make_line(2001, day=32)]
    ) + make_text_rows(2004, make_day_lines(2004))
    rows += make_text_rows(2002, make_day_lines(2002) + make_day_lines(2003))
    rows += make_text_rows(2003, make_day_lines(2003)) + make_text_rows(
        2003, [*make_day_lines(2003), "cut"], "b"
    )
    lines_df = make_df(spark, datasets.COMBINED_LINES, rows)
    years = [2001, 2002, 2003]
    result = append_text_years(lines_df, years, table.uri)
    assert result.failed == [2002]
    assert result.files.filter("NOT loaded").first().file_path == "raw/2003/b.txt"
    assert [stage.name for stage in tmp_path.glob("weather/_stages/*/file*")] == [
        "file_year=2002"
    ]

    assert append_text_years(lines_df, years, table.uri).failed == years
    stored_df = table.read("source_year").selectExpr(
        "year(date)", "n_records", "source_year"
    )
    assert sorted(stored_df.collect()) == [(2002, 4, 2001), (2003, 4, 2003)]
    assert sorted(row.fault for row in table.quarantine.read().collect()) == [
        "date",
        "fields",
    ]


def test_history_is_independent_of_snapshot_arrival_order(spark, land, tmp_path):
    def make_snapshot(day_of_month: int, n_hours: int) -> list[dict]:
        return make_snapshot_rows(
            make_day_lines(n_hours=n_hours), date(2024, 1, day_of_month)
        )

    history_dir = str(tmp_path / "history")
    history.initialize_history(make_df(spark, WEATHER, [day(JAN_10)]), history_dir)
    early_landing = land(
        "early", make_snapshot(11, 4) + make_snapshot(12, 5) + make_snapshot(14, 5)
    )
    for landing in (
        early_landing,
        land("late", make_snapshot(13, 6) + make_snapshot(14, 5)),
    ):
        history.extend_history(spark, landing, history_dir)
    columns = ("version_no", "n_records", "day(valid_from)", "day(valid_to)")
    versions = sorted(
        history.read_history(spark, history_dir).selectExpr(*columns).collect()
    )
    assert versions == [
        (1, 4, None, 12),
        (2, 5, 12, 13),
        (3, 6, 13, 14),
        (4, 5, 14, None),
    ]
    for day_of_month, n_records in ((1, 4), (13, 6), (20, 5)):
        (row,) = history.read_as_of(
            spark, history_dir, date(2024, 1, day_of_month)
        ).collect()
        assert row.n_records == n_records


def test_repair_remaps_corrupted_ids_unless_keys_conflict(spark, table):
    correct_id = "618033-20248"
    corrupted_id = "6180338-2024"
    jan_9 = date(2024, 1, 9)
    stations = [correct_id, "700000-20241", "7000001-2024"]
    listing_rows = [
        {"object_key": f"hourly/data/2024/{station}-2024.gz"} for station in stations
    ]
    rows = [
        day(JAN_10, correct_id, 4),
        day(JAN_10, corrupted_id, 5),
        day(jan_9, corrupted_id, 6),
    ]
    table.restore(make_df(spark, WEATHER, [*rows, day(JAN_10, stations[2], 7)]))
    for expected_rejections in ({"displaced": 1}, {}):
        listing_df = make_df(spark, datasets.OBJECT_LISTING, listing_rows)
        assert repairs.repair_ids(listing_df, table.uri).refused == expected_rejections
        actual = (
            table.read("moved_from")
            .select("n_records", "station_id", "moved_from")
            .collect()
        )
        assert sorted(actual) == [
            (4, correct_id, None),
            (6, correct_id, corrupted_id),
            (7, stations[2], None),
        ]
    assert [row.source for row in table.quarantine.read().collect()] == [corrupted_id]


def test_replay_recovers_each_repairable_line_once(spark, table, land):
    # The corruption in these lines is synthetic.
    homoglyph_line = (
        make_line(hour=3, air_temperature=-8).replace("-8", "−８").replace(" ", " ", 1)
    )
    lines = [
        *make_day_lines(n_hours=2),
        f"{make_line(hour=2)} \r",
        homoglyph_line,
        "cut ",
        *make_day_lines(day=9),
    ]
    landing = land("landing", make_snapshot_rows(lines, JAN_10))
    snapshots.rebuild(spark, landing, table.uri)
    for expected_recovered in ({"fields": 2}, {}):
        result = repairs.replay_quarantine(spark, landing, table.uri)
        assert result == repairs.ReplayResult(expected_recovered, {"fields": 1})
        columns = ("day(date)", "n_records", "air_temperature_avg", "n_recovered")
        actual = table.read("n_recovered").selectExpr(*columns).collect()
        assert sorted(actual) == [(9, 4, None, None), (10, 4, -8, 2)]
    assert table.quarantine.lines().first().value == "cut "
