"""Compare queries over gzip archives with pure-Python reference implementations."""

import hashlib
import re

import pytest
from dayvane.quality.queries import load_funnel
from dayvane.sources.datasets import ARCHIVES, WEATHER
from dayvane.streaming.queries import stream_archive_ingest
from tests import brute_force as plain
from tests.awkward_data import CUTOFF
from tests.support import read_rows

CLOSED_YEARS = range(1999, 2024)


@pytest.fixture
def archives(data_dir):
    return read_rows(ARCHIVES, data_dir)


@pytest.fixture
def stored(data_dir):
    return plain.index_by_key(read_rows(WEATHER, data_dir))


def filter_by_years(archives, years):
    return [archive for archive in archives if plain.file_year(archive) in years]


def daily_lines(archives):
    return plain.get_valid_lines(
        a for a in filter_by_years(archives, [2024]) if a["last_modified"] > CUTOFF
    )


def historical_lines(archives, years=CLOSED_YEARS):
    return plain.get_valid_lines(filter_by_years(archives, years), max_id_length=12)


def filter_matching_file_year(lines):
    return [line for line in lines if line["year"] == line["file_year"]]


def expected_strict_outcome(lines, existing_rows):
    if any(
        line["fault"] in ("fields", "integer")
        or line["station_id"] == "-9999"
        or len(line["station_id"]) > 12
        for line in lines
    ):
        return "bad_line", {}
    undated_lines = (line for line in lines if not line["date"])
    if any(
        None not in (line["year"], line["month"], line["day"]) for line in undated_lines
    ):
        return "bad_date", {}
    daily_rows = plain.summary(lines)
    if any(len(station) < 12 or day is None for station, day in daily_rows):
        return "constraint", {}
    return (
        ("conflict", {})
        if daily_rows.keys() & existing_rows.keys()
        else ("loaded", daily_rows)
    )


def test_load_funnel_matches_reference(spark, data_dir, archives):
    expected = []
    for year in {plain.file_year(archive) for archive in archives} - {None}:
        year_archives = filter_by_years(archives, [year])
        n_corrupt = sum(
            plain.try_decompress(archive["content"]) is None
            for archive in year_archives
        )
        n_lines = len(plain.check_archive_lines(year_archives))
        valid_lines = plain.get_valid_lines(year_archives)
        day_counts = len(plain.group_rows(valid_lines, "station_id", "date")), len(
            plain.summary(valid_lines)
        )
        expected.append(
            (
                year,
                len(year_archives),
                n_corrupt,
                n_lines,
                n_lines - len(valid_lines),
                len(valid_lines),
                *day_counts,
            )
        )
    assert sorted(load_funnel(spark, data_dir).collect()) == sorted(expected)


def test_stream_archive_ingest_matches_reference(spark, data_dir, archives):
    def build_expected_entry(archive):
        if plain.file_year(archive) is None:
            return "stray", 0, 0
        if plain.try_decompress(archive["content"]) is None:
            return "unsound", 0, 0
        n_valid = len(plain.get_valid_lines([archive]))
        return "staged", n_valid, len(plain.decode_lines(archive["content"])) - n_valid

    expected = sorted(
        (archive["object_key"], *build_expected_entry(archive)) for archive in archives
    )
    assert sorted(stream_archive_ingest(spark, data_dir).collect()) == expected
