"""End-to-end CLI tests, from downloaded archives to an exported table."""

import os

import pytest

from dayvane import cli
from dayvane.plans.ingest import staging_table
from dayvane.sources.datasets import ARCHIVES
from dayvane.tables.daily import DailyTable
from dayvane.tables.quarantine import Quarantine
from tests.support import (
    OTHER_STATION,
    RECENT,
    STATION,
    make_archive,
    make_day_lines,
    compress_lines,
    write_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    rows = [make_archive(make_day_lines(year), year) for year in (2001, 2005, 2024)]
    write_rows(tmp_path / "archives.parquet", ARCHIVES, rows)
    return lambda command: cli.main(command.replace("./", f"{tmp_path}/").split())


def test_year_list_parses_ranges_and_single_years():
    assert cli.year_list("1999-2001,2010") == [1999, 2000, 2001, 2010]


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: dayvane {command}" in capsys.readouterr().out


def test_help_lists_every_query_with_description(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_lines = capsys.readouterr().out.partition("queries:\n")[2].splitlines()
    assert [name.strip() for name in help_lines[::2]] == list(cli.QUERIES)
    assert all(description.endswith(".") for description in help_lines[1::2])


def test_loading_from_year_folders(spark, run, tmp_path, capsys):
    assert run("mirror --archives ./archives.parquet --target ./work") == 0
    backfill = "backfill --years 2001-2005 --source ./work/raw --target ./weather"
    assert run(backfill) == 0
    assert run(backfill) == 1
    assert "already stored" in capsys.readouterr().err
    assert run(f"{backfill} --on-conflict replace") == 0
    assert (
        run("daily --run-time 2024-01-15T00:01 --source ./work/raw --target ./weather")
        == 0
    )
    assert run("tidy --table ./weather") == 0
    assert run("export --table ./weather --years 2005-2024 --output ./plain") == 0
    assert spark.read.parquet(str(tmp_path / "plain")).count() == 2


def test_loading_through_text_files_and_snapshots(spark, run, tmp_path):
    for command in (
        "create-table --target ./weather",
        "mirror --archives ./archives.parquet --target ./work",
        "combine --source ./work/raw --target ./text --years 2001",
        "ingest --source ./text --staging ./staging --years 2001",
        "append-staged --staging ./staging --target ./weather --keep-stage",
        "land-rows --archives ./archives.parquet --snapshot-date 2024-01-15 --landing ./in",
        "follow-snapshots --landing ./in --target ./weather",
        "export --table ./weather --output ./plain",
    ):
        assert run(command) == 0
    assert run("append-staged --staging ./staging --target ./weather") == 1
    assert spark.read.parquet(str(tmp_path / "plain")).count() == 3
    assert staging_table(spark, tmp_path / "staging").read().count() == 4
    assert (
        run("upsert-monthly --staging ./staging --target ./weather --months ./months")
        == 0
    )
    assert staging_table(spark, tmp_path / "staging").read().isEmpty()


def test_snapshot_stream_ingests_raw_gzip_files(spark, run, tmp_path):
    (tmp_path / "store/2024").mkdir(parents=True)
    for name, modified_day in {
        f"{STATION}-2024.gz": 14,
        f"{OTHER_STATION}-2024.gz": 9,
        "x": 14,
    }.items():
        path = tmp_path / "store/2024" / name
        mtime = RECENT.replace(day=modified_day).timestamp()
        path.write_bytes(compress_lines(make_day_lines()))
        os.utime(path, (mtime, mtime))
    for _ in range(2):
        assert (
            run(
                "land-snapshot --source ./store --run-time 2024-01-15T00:01 --landing ./in"
            )
            == 0
        )
    assert run("follow-snapshots --landing ./in --target ./weather") == 0
    (row,) = DailyTable(spark, tmp_path / "weather").read().collect()
    assert (row.station_id, row.n_records) == (STATION, 4)
    assert Quarantine(spark, tmp_path / "in").files().first()[1:] == ("2024/x", "stray")
