"""Helpers for building small test inputs and comparing results."""

import gzip
import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from dayvane.definitions import load_sql_definition
from dayvane.schema import DECIMAL, MEASURES
from dayvane.sources.datasets import Dataset
from dayvane.sources.files import ManagedFolder

STATION = "100000-20000"
OTHER_STATION = "300000-40000"
RECENT = datetime(2024, 1, 14, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    DECIMAL: pa.decimal128(15, 5),
}


def make_arrow_table(dataset: Dataset, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the dataset's schema, filling omitted columns with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in dataset.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, dataset: Dataset, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(dataset, rows))


def write_rows(
    path: Path | str, dataset: Dataset, rows: Iterable[dict], without=()
) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(dataset, rows).drop_columns(without), path)


def read_rows(dataset: Dataset, data_dir: str) -> list[dict]:
    return pq.read_table(dataset.path(data_dir)).to_pylist()


def collect_rows(result: DataFrame | Iterable[dict]) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run a query's SQL definition in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(load_sql_definition(name)).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that two multisets of rows are equal, comparing floats within a tolerance."""

    def nulls_first_key(value) -> tuple:
        return (0, 0) if value is None else (1, value)

    def sort_rows(rows: list[dict]) -> list[dict]:
        float_columns = {
            name for row in rows for name in row if isinstance(row[name], float)
        }
        sort_columns = (
            sorted(rows[0], key=lambda name: (name in float_columns, name))
            if rows
            else []
        )
        return sorted(
            rows, key=lambda row: [nulls_first_key(row[name]) for name in sort_columns]
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=tolerance)
        return left == right

    actual = sort_rows(collect_rows(actual))
    expected = sort_rows(collect_rows(expected))
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(expected)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def make_line(year=2024, month=1, day=10, hour=0, **measures) -> str:
    """Build a report line in the fixed-width source format, marking omitted measures as missing."""
    measure_fields = "".join(f" {measures.get(name, -9999):>5}" for name in MEASURES)
    return f"{year:0>4} {month:0>2} {day:0>2} {hour:0>2}{measure_fields}"


def make_day_lines(year=2024, month=1, day=10, n_hours=4, **measures) -> list[str]:
    return [make_line(year, month, day, hour, **measures) for hour in range(n_hours)]


def compress_lines(lines: Iterable[str]) -> bytes:
    return gzip.compress("".join(f"{line}\n" for line in lines).encode(), mtime=0)


def make_archive(
    content: bytes | list[str], year=2024, station=STATION, changed=RECENT
) -> dict:
    return {
        "object_key": f"hourly/data/{year:04d}/{station}-{year:04d}.gz",
        "last_modified": changed,
        "content": content if isinstance(content, bytes) else compress_lines(content),
    }


def make_snapshot_rows(
    lines: list[str], snapshot_date, file_name=f"{STATION}-2024.gz"
) -> list[dict]:
    return [
        {
            "file_name": file_name,
            "snapshot_date": snapshot_date,
            "line_no": n,
            "value": value,
        }
        for n, value in enumerate(lines, start=1)
    ]


def report(hour=0, day=10, month=1, year=2024, station_id=STATION, **measures) -> dict:
    return dict(
        station_id=station_id, year=year, month=month, day=day, hour=hour, **measures
    )


def day(
    obs_date: date, station_id: str | None = STATION, n_records: int = 4, **values
) -> dict:
    return dict(station_id=station_id, date=obs_date, n_records=n_records, **values)


def collect_temperatures(table) -> dict[tuple[str, date], float]:
    """Return a daily table's mean temperatures by (station_id, date), asserting unique keys."""
    rows = table.read().collect()
    temperatures = {(row.station_id, row.date): row.air_temperature_avg for row in rows}
    assert len(temperatures) == len(rows)
    return temperatures


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopped_at_commit(table: Path | str, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before or after the table's next commit and assert that it occurs."""
    original_publish = ManagedFolder.publish_as

    def publish_or_crash(folder: ManagedFolder, uri: str) -> bool:
        if f"{table}/_commits/" not in uri:
            return original_publish(folder, uri)
        if after:
            original_publish(folder, uri)
        raise Stopped

    with mock.patch.object(ManagedFolder, "publish_as", publish_or_crash):
        with pytest.raises((Stopped, StreamingQueryException)) as exc_info:
            yield
    assert "Stopped" in repr(exc_info.value) + str(exc_info.value)
