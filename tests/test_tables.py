"""Test the daily table's constraints and its behavior under failed and concurrent writes."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from dayvane.errors import ConstraintViolation, KeyConflict
from dayvane.operators import merging
from dayvane.operators.lookup import Lookup
from dayvane.plans.deployment import migrate_rows
from dayvane.plans.parallel import run_concurrently
from dayvane.schema import DAILY_COLUMNS
from dayvane.sources import files
from dayvane.sources.datasets import WEATHER
from dayvane.tables.daily import DailyTable
from dayvane.tables.stored import StoredTable
from tests.support import OTHER_STATION, STATION, day, make_df, collect_temperatures

OLD = date(2022, 5, 1)
NEW = date(2024, 1, 1)
NEWER = date(2024, 1, 2)
INITIAL_TEMPERATURES = {(STATION, OLD): 1, (STATION, NEW): 2}


@pytest.fixture
def days(spark):
    return lambda *rows: make_df(spark, WEATHER, rows)


@pytest.fixture
def table(spark, tmp_path, days):
    table = DailyTable(spark, tmp_path).create()
    table.insert(days(day(OLD, air_temperature_avg=1), day(NEW, air_temperature_avg=2)))
    return table


def list_data_files(folder: Path) -> set[Path]:
    return set((folder / "data").rglob("*.parquet"))


def test_new_table_is_empty_with_expected_schema(spark, tmp_path):
    table = DailyTable(spark, tmp_path / "weather")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create().create().version() == 1
    assert table.read().dtypes == list(DAILY_COLUMNS.items())
    assert table.read().isEmpty()


def test_read_raises_on_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="another kind of table"):
        StoredTable(spark, table.uri, {"station_id": "string"}).read()


def test_upsert_replaces_whole_rows_and_preserves_other_partitions(table, days):
    untouched_files = table.read(years=[2022]).inputFiles()
    table.merge(days(day(NEW), day(NEWER, air_temperature_avg=3)))
    assert collect_temperatures(table) == {
        (STATION, OLD): 1,
        (STATION, NEW): None,
        (STATION, NEWER): 3,
    }
    assert table.read(years=[2022]).inputFiles() == untouched_files


@pytest.mark.parametrize(
    "rule", [merging.upsert(), merging.upsert_unless_older("snapshot_date")]
)
def test_upsert_rewrites_only_file_with_matching_key(spark, tmp_path, days, rule):
    df = days(*(day(NEW, f"100000-{n:05d}") for n in range(80)))
    table = DailyTable(spark, tmp_path).restore(df.repartition(8))
    files_before = set(table.read().inputFiles())
    table.merge(days(day(NEW, "100000-00007", air_temperature_avg=1)), rule)
    (rewritten_file,) = files_before - set(table.read().inputFiles())
    assert list(map(Path, table.store.superseded_folders())) == [Path(rewritten_file)]
    assert list(collect_temperatures(table).values()).count(None) == 79
    table.merge(days(day(NEWER)), rule)
    assert len(files_before & set(table.read().inputFiles())) == 7
    assert len(collect_temperatures(table)) == 81


def test_rewrite_skips_files_without_matching_keys(spark, tmp_path, days):
    df = days(*(day(NEW, f"100000-{n:05d}") for n in range(80)))
    table = DailyTable(spark, tmp_path).restore(df.repartition(8))
    files_before = set(table.read().inputFiles())
    delete_keys = Lookup(
        days(day(NEW, "100000-00007")).select("station_id"), ["station_id"]
    )
    table.store.rewrite(
        [NEW.year],
        lambda target_df: delete_keys.join_to(target_df, "left_anti"),
        holding=delete_keys,
    )
    assert len(files_before & set(table.read().inputFiles())) == 7
    assert set(collect_temperatures(table)) == {
        (f"100000-{n:05d}", NEW) for n in range(80) if n != 7
    }


def test_empty_batch_is_noop(table, days):
    version = table.version()
    table.merge(days())
    table.insert(days())
    table.delete(days())
    assert table.insert_years(days()) == {}
    assert table.version() == version


def test_delete_skips_rows_updated_since_read(table, days):
    to_delete_df = table.read()
    table.merge(days(day(NEW, air_temperature_avg=5)))
    table.delete(to_delete_df)
    assert collect_temperatures(table) == {(STATION, NEW): 5}
    assert table.years() == {2024}


def test_conflicting_insert_writes_nothing(table, days, tmp_path):
    files_before = list_data_files(tmp_path)
    with pytest.raises(KeyConflict, match="2024: 1"):
        table.insert(days(day(date(2010, 1, 1)), day(NEW, air_temperature_avg=2)))
    assert collect_temperatures(table) == INITIAL_TEMPERATURES
    assert list_data_files(tmp_path) == files_before


def test_year_partitions_are_inserted_or_rejected_independently(table, days):
    conflicts_by_year = table.insert_years(
        days(day(NEW), day(NEWER), day(OLD, OTHER_STATION))
    )
    assert conflicts_by_year == {2024: 1}
    assert collect_temperatures(table) == INITIAL_TEMPERATURES | {
        (OTHER_STATION, OLD): None
    }


@pytest.mark.parametrize(
    "write", [DailyTable.merge, DailyTable.insert, DailyTable.replace]
)
@pytest.mark.parametrize(
    ("row", "rule"),
    [
        (day(None), "null_key"),
        (day(NEW, None), "null_key"),
        (day(NEW, "x" * 11), "station"),
        (day(NEW, "x" * 15), "station"),
        (day(NEWER, n_records=9), "repeated_key"),
    ],
)
def test_constraint_violation_aborts_write(table, days, write, row, rule):
    with pytest.raises(ConstraintViolation, match=rule):
        write(table, days(day(NEWER), row))
    assert collect_temperatures(table) == INITIAL_TEMPERATURES


def test_migration_quarantines_invalid_rows_and_is_idempotent(spark, tmp_path, days):
    invalid_rows = [day(None), day(NEW, None), day(NEW, "x"), day(NEW), day(NEW)]
    df = days(day(OLD), day(NEW, "x" * 14), *invalid_rows)
    for _ in range(2):
        result = migrate_rows(df, tmp_path)
        assert result.refused == {"null_key": 2, "repeated_key": 2, "station": 1}
        assert collect_temperatures(DailyTable(spark, tmp_path)).keys() == {
            (STATION, OLD),
            ("x" * 14, NEW),
        }


def test_failed_write_is_rolled_back(table, days, tmp_path):
    def merge_with_failure(target_df, source_df):
        return target_df.unionByName(source_df).filter(
            assert_true(col("date") != NEWER).isNull()
        )

    files_before = list_data_files(tmp_path)
    with pytest.raises(PySparkException):
        table.merge(
            days(day(date(2010, 1, 1)), day(NEWER)),
            merging.MergeRule(merge_with_failure),
        )
    assert collect_temperatures(table) == INITIAL_TEMPERATURES
    assert list_data_files(tmp_path) == files_before


def test_readers_have_snapshot_isolation(table, days):
    snapshot_df = table.read()
    version = table.version()
    table.replace(days(day(NEWER)))
    assert snapshot_df.count() == table.read(version=version).count() == 2
    assert collect_temperatures(table) == {(STATION, NEWER): None}


def test_merge_retries_after_concurrent_commit(table, days):
    attempt_row_counts = []

    def upsert_with_conflict(target_df, source_df):
        if not attempt_row_counts:
            table.merge(days(day(NEW, OTHER_STATION), day(date(2010, 1, 2))))
        attempt_row_counts.append(target_df.count())
        return merging.upsert().write(target_df, source_df)

    table.merge(
        days(day(NEWER), day(date(2010, 1, 1))),
        merging.MergeRule(upsert_with_conflict, keeps_new=True),
    )
    assert attempt_row_counts == [1, 3]
    assert len(collect_temperatures(table)) == 6


def test_exactly_one_concurrent_insert_of_same_key_succeeds(spark, table, days):
    batches = (days(day(NEWER, air_temperature_avg=n)) for n in range(4))
    conflicts = run_concurrently(
        spark, *(partial(table.insert_years, df) for df in batches)
    )
    assert conflicts.count({}) == 1
    assert collect_temperatures(table) == INITIAL_TEMPERATURES | {
        (STATION, NEWER): conflicts.index({})
    }


def test_compaction_preserves_rows_and_reports_superseded_folders(table, days):
    table.insert(days(day(NEWER)))
    temperatures_before = collect_temperatures(table)
    files_before = table.read(years=[2024]).inputFiles()
    assert table.store.superseded_folders() == []
    table.store.compact()
    assert collect_temperatures(table) == temperatures_before
    assert len(table.read(years=[2024]).inputFiles()) == 1
    superseded_folders = [Path(folder) for folder in table.store.superseded_folders()]
    assert superseded_folders == sorted(Path(file).parent for file in files_before)
