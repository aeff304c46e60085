"""Test that stream output is unaffected by arrival order, batch boundaries, replays and restarts."""

import random
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from dayvane.sources.datasets import ARCHIVES, OBSERVATIONS, RAW_LINES, WEATHER
from dayvane.streaming import archives, live_days, new_lines, outages, runner
from dayvane.streaming.queries import stream_archive_ingest
from dayvane.streaming.snapshots import follow_snapshots
from dayvane.tables.daily import DailyTable
from dayvane.tables.quarantine import Quarantine
from tests.brute_force import group_rows
from tests.support import (
    STATION,
    make_archive,
    assert_same_rows,
    make_snapshot_rows,
    make_day_lines,
    run_reference_sql,
    read_rows,
    report,
    stopped_at_commit,
    write_rows,
)


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def split_round_robin(items: list, n_batches: int = 3) -> list[list]:
    random.Random(7).shuffle(items)
    return [items[offset::n_batches] for offset in range(n_batches)]


@pytest.fixture
def deliver_with_stops(spark, landing, target):
    """Ingest three batches, interrupting the second before its commit and the third just after.

    The checkpoint is lost after the first batch. This must not cause that batch to be
    reloaded or later batches to be skipped.
    """

    def ingest_batches(start_stream, dataset, batches, table_path=target):
        def run_stream():
            start_stream(spark, landing, target).awaitTermination()

        for batch_index, rows in enumerate(batches):
            write_rows(f"{landing}/{batch_index}.parquet", dataset, rows)
            if batch_index:
                with stopped_at_commit(table_path, after=batch_index == 2):
                    run_stream()
            run_stream()
            if not batch_index:
                Path(target, "_checkpoints").rename(Path(target, "_lost"))
        manifests = set(Path(target).rglob("manifest.json"))
        run_stream()
        assert set(Path(target).rglob("manifest.json")) == manifests

    return ingest_batches


def test_snapshot_stream(spark, awkward_dir, target, deliver_with_stops):
    file_snapshots = group_rows(
        read_rows(RAW_LINES, awkward_dir), "file_name", "snapshot_date"
    )
    batches = [
        sum(group, []) for group in split_round_robin(list(file_snapshots.values()))
    ]
    table = DailyTable(spark, target).restore(WEATHER.read(spark, awkward_dir))
    deliver_with_stops(follow_snapshots, RAW_LINES, batches)
    assert_same_rows(
        table.read(),
        run_reference_sql("stream_snapshot_upsert", awkward_dir).to_pylist(),
    )
    assert table.quarantine.lines().count() == len(
        run_reference_sql("quarantine_lines", awkward_dir)
    )


def test_stream_handles_late_duplicate_and_split_snapshots(spark, landing, target):
    def write_snapshot(name, snapshot_day, temperature, line_slice=slice(None)):
        rows = make_snapshot_rows(
            make_day_lines(n_hours=6, air_temperature=temperature),
            date(2024, 1, snapshot_day),
        )
        path = f"{landing}/snapshot_date=2024-01-{snapshot_day}/{name}.parquet"
        write_rows(path, RAW_LINES, rows[line_slice], without=["snapshot_date"])

    def ingest_and_read():
        follow_snapshots(spark, landing, target).awaitTermination()
        (row,) = DailyTable(spark, target).read("snapshot_date").collect()
        return row.snapshot_date.day, row.n_records, row.air_temperature_avg

    write_snapshot("head", 12, 20, slice(0, 3))
    write_snapshot("tail", 12, 20, slice(3, 6))
    write_snapshot("tail-again", 12, 20, slice(3, 6))
    write_snapshot("whole [1]", 12, 20)
    assert ingest_and_read() == (12, 6, 20)
    write_snapshot("late", 11, 10)
    write_snapshot("whole-again", 12, 20)
    assert ingest_and_read() == (12, 6, 20)
    write_snapshot("newer", 13, 30, slice(0, 4))
    write_snapshot("too-thin", 14, 40, slice(0, 3))
    assert ingest_and_read() == (13, 4, 30)


def test_archive_stream(spark, awkward_dir, target, deliver_with_stops):
    batches = split_round_robin(read_rows(ARCHIVES, awkward_dir))
    deliver_with_stops(archives.follow_archives, ARCHIVES, batches, f"{target}/staging")
    ledger_df = archives.read_ledger(spark, target)
    assert_same_rows(ledger_df, stream_archive_ingest(spark, awkward_dir))
    line_counts = (
        archives.read_staged_lines(spark, target).count(),
        Quarantine(spark, target).lines().count(),
    )
    assert (
        line_counts
        == ledger_df.selectExpr("sum(n_staged)", "sum(n_quarantined)").first()
    )


def test_archive_stream_keeps_only_latest_version(spark, landing, target):
    def ingest_and_count(name, *versions):
        # Add synthetic truncated lines so that every version has rows to quarantine.
        rows = [
            make_archive(
                make_day_lines(n_hours=version) + ["cut"] * version,
                changed=datetime(2024, 1, version, tzinfo=UTC),
            )
            for version in versions
        ]
        write_rows(f"{landing}/{name}.parquet", ARCHIVES, rows)
        archives.follow_archives(spark, landing, target).awaitTermination()
        (entry,) = archives.read_ledger(spark, target).collect()
        output_dfs = (
            archives.read_staged_lines(spark, target),
            Quarantine(spark, target).lines(),
        )
        return {entry.n_staged, entry.n_quarantined, *(df.count() for df in output_dfs)}

    assert ingest_and_count("first", 5, 6, 6) == ingest_and_count("again", 4, 6) == {6}
    assert ingest_and_count("newer", 8) == {8}


def test_stream_compacts_target_table(spark, landing, target, monkeypatch):
    monkeypatch.setattr(runner, "MAX_FOLDERS", 2)
    for day in range(1, 4):
        write_rows(
            f"{landing}/{day}.parquet",
            RAW_LINES,
            make_snapshot_rows(make_day_lines(day=day), date.max),
        )
    new_lines.follow_lines(spark, landing, target, max_files=1).awaitTermination()
    stored_df = new_lines.feed_table(spark, target).read()
    assert (stored_df.count(), len(stored_df.inputFiles())) == (12, 1)


def test_live_summary_stream(spark, awkward_dir, target, deliver_with_stops):
    batches = split_round_robin(read_rows(OBSERVATIONS, awkward_dir))
    deliver_with_stops(live_days.follow_reports, OBSERVATIONS, batches)
    expected = run_reference_sql("daily_summary", awkward_dir).to_pylist()
    assert_same_rows(live_days.read_live_days(spark, target), expected)


def test_new_lines_stream(spark, awkward_dir, target, deliver_with_stops):
    deliver_with_stops(
        new_lines.follow_lines,
        RAW_LINES,
        split_round_robin(read_rows(RAW_LINES, awkward_dir)),
    )
    expected = run_reference_sql("stream_new_lines", awkward_dir).to_pylist()
    assert_same_rows(new_lines.feed_table(spark, target).read(), expected)
    assert new_lines.feed_table(spark, target).superseded_folders() == []


@pytest.mark.parametrize("stopped_table", ["spells", "outages"])
def test_outage_stream(spark, awkward_dir, target, deliver_with_stops, stopped_table):
    batches = split_round_robin(read_rows(OBSERVATIONS, awkward_dir))
    stopped_table_path = f"{target}/{stopped_table}"
    deliver_with_stops(
        outages.follow_silences, OBSERVATIONS, batches, stopped_table_path
    )
    expected = run_reference_sql("stream_station_outages", awkward_dir).to_pylist()
    assert_same_rows(outages.outage_table(spark, target).read(), expected)


def test_late_reports_split_shorten_and_remove_an_outage(spark, landing, target):
    steps = [
        ([report(0, 30, 12, 2023), report(0, 2, 1, 2024)], [72]),
        ([report(6, 31, 12, 2023)], [30, 42]),
        ([report(1, 30, 12, 2023)], [29, 42]),
        ([report(6, 1, 1, 2024)], [29]),
        ([report(12, 30, 12, 2023)], []),
    ]
    for batch_index, (reports, expected_outage_hours) in enumerate(steps):
        write_rows(f"{landing}/{batch_index}.parquet", OBSERVATIONS, reports)
        outages.follow_silences(spark, landing, target).awaitTermination()
        actual = outages.outage_table(spark, target).read().collect()
        assert sorted(row.silent_hours for row in actual) == expected_outage_hours


def test_running_stream_publishes_daily_summary_after_four_reports(
    spark, landing, target
):
    Path(landing).mkdir()
    stream = live_days.follow_reports(
        spark, landing, target, "100 milliseconds", max_files=1
    )
    try:
        for hour in range(5):
            hidden_path = Path(landing, f".{hour}")
            write_rows(
                hidden_path, OBSERVATIONS, [report(hour, air_temperature=2 * hour)]
            )
            hidden_path.rename(f"{landing}/{hour}.parquet")
            stream.processAllAvailable()
            live_df = live_days.read_live_days(spark, target).select(
                "station_id", "air_temperature_avg"
            )
            assert live_df.collect() == ([(STATION, hour)] if hour > 2 else [])
    finally:
        stream.stop()
