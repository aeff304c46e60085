"""Test line parsing, archive keys and daily summaries against explicit expected values."""

import gzip
import io
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from dayvane.climate.hourly import wind_vectors
from dayvane.functions import keys
from dayvane.operators.parsing import validate_lines, parse_lines
from dayvane.operators.summary import summarize
from dayvane.schema import MEASURES
from dayvane.sources.datasets import ARCHIVES, OBSERVATIONS, RAW_LINES
from tests import brute_force
from tests.support import (
    STATION,
    make_snapshot_rows,
    make_df,
    make_line,
    report,
    settings,
)

TODAY = date(2024, 1, 15)

# Synthetic lines, most deliberately corrupted, mapped to their expected fault (None if valid).
EXPECTED_FAULTS = {
    make_line(): None,
    "\t " + make_line().replace(" ", "\t"): None,
    make_line(hour=99): None,
    make_line(2024, 2, 29): None,
    make_line() + " ": "fields",
    make_line() + "\r": "fields",
    "": "fields",
    make_line(dew_point="1.5"): "integer",
    make_line(dew_point="2147483648"): "integer",
    make_line(dew_point="7\x00"): "integer",
    make_line(2023, 2, 29, dew_point="x"): "integer",
    make_line(2023, 2, 29): "date",
    make_line(day=-9999): "date",
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_validation_classifies_faults(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        validated_df = validate_lines(
            make_df(spark, RAW_LINES, make_snapshot_rows(list(EXPECTED_FAULTS), TODAY))
        )
        assert dict(validated_df.select("value", "fault").collect()) == EXPECTED_FAULTS


def test_single_character_mutations_match_python_reference(spark):
    """Mutated lines could be mistaken for fixed-width records and split at the wrong offsets."""
    mixed_width_values = dict(zip(MEASURES, (7, -7, 42, -42, 360, -360, 10132, -9999)))
    mutated_lines = [
        f"{line[:pos]}{replacement}{line[pos + 1 :]}"
        for line in (
            make_line(**mixed_width_values),
            make_line(2023, 2, 28, 23, six_hour_precipitation=0),
        )
        for pos in range(len(line) + 1)
        for replacement in ("", *" \t\n\r-+09.x\x00\x7fé٣", "  ", "00")
    ]
    actual = validate_lines(
        make_df(spark, RAW_LINES, make_snapshot_rows(mutated_lines, TODAY))
    ).collect()
    assert len(actual) == len(mutated_lines)
    for row in actual:
        expected = brute_force.checked(STATION, row.value)
        columns = expected.keys() - {"date"}
        assert {name: row[name] for name in columns} == {
            name: expected[name] for name in columns
        }


def test_only_exact_sentinel_parses_as_null(spark):
    line = make_line(
        hour=-9999, air_temperature="-09999", dew_point="+7", wind_speed="007"
    )
    parsed = parse_lines(
        make_df(spark, RAW_LINES, make_snapshot_rows([line], TODAY))
    ).first()
    assert parsed[3:] == (
        STATION,
        2024,
        1,
        10,
        None,
        -9999,
        7,
        None,
        None,
        7,
        None,
        None,
        None,
    )


def test_strict_parsing_raises_even_on_count(spark):
    lines_df = make_df(
        spark,
        RAW_LINES,
        make_snapshot_rows([make_line(), make_line(sky_condition="?")], TODAY),
    )
    assert parse_lines(lines_df).count() == 1
    with pytest.raises(
        PySparkException, match=rf"faulty line \(integer\): {STATION}-2024.gz:2"
    ):
        parse_lines(lines_df, strict=True).count()


def test_year_substring_in_station_id_is_preserved(spark):
    file_name = lit("618033-20248-2024.gz")
    ids = (
        spark.range(1)
        .select(keys.file_station(file_name), keys.legacy_station(file_name))
        .first()
    )
    assert ids == ("618033-20248", "6180338-2024")


def test_natural_sort_order(spark):
    expected = ["0", "2", "010", "10a", "10-", "9" * 9, "1" + "0" * 9]
    expected += ["Z1", "a1", "ab1", "a-1", "-1"]
    df = spark.createDataFrame([(name,) for name in sorted(expected)], "name string")
    assert [
        row.name for row in df.orderBy(keys.natural_sort_key(df.name)).collect()
    ] == expected


@pytest.mark.parametrize("sign", [1, -1])
def test_means_round_half_away_from_zero(spark, sign):
    reports = [
        report(air_temperature=sign * (n == 0), sky_condition=sign * (2 + n % 2))
        for n in range(64)
    ]
    reports += [report(None, dew_point=sign * value) for value in (0, 1, 1)]
    summary = summarize(make_df(spark, OBSERVATIONS, reports)).first()
    assert summary.n_records == 64
    assert summary.air_temperature_avg == sign * Decimal("0.01563")
    assert summary.dew_point_avg == sign * Decimal("0.66667")
    assert summary.sky_condition == sign * 3
    assert summary.wind_speed_avg is None


def test_wind_vector_mean_handles_wraparound_unlike_arithmetic_mean(spark):
    directions = {10: (350, 10, 350, 10), 11: (90, 270, 180, 360)}
    rows = [
        report(day=d, wind_direction=w, wind_speed=50)
        for d in (10, 11)
        for w in directions[d]
    ]
    reports_df = make_df(spark, OBSERVATIONS, rows)
    assert summarize(reports_df).orderBy("date").first().wind_direction == 180
    steady_wind, variable_wind = wind_vectors(reports_df).orderBy("date").collect()
    assert (steady_wind.direction, variable_wind.direction) == (360, None)
    assert (steady_wind.steadiness, variable_wind.steadiness) == pytest.approx(
        (0.9848, 0), abs=1e-4
    )


def test_strict_summary_raises_on_invalid_date_but_not_null_date(spark):
    reports = [*map(report, range(4)), report(day=None)]
    assert summarize(make_df(spark, OBSERVATIONS, reports), strict=True).count() == 1
    with pytest.raises(PySparkException, match="impossible date 2024-2-30"):
        summarize(
            make_df(spark, OBSERVATIONS, [*reports, report(0, 30, 2)]), strict=True
        ).count()
