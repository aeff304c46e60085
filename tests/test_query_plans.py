"""Test the physical plan properties that keep queries efficient on large inputs."""

import re

import pytest

from dayvane.catalog import QUERIES
from dayvane.operators.listing import filter_by_year_folders
from dayvane.operators.parsing import parse_lines
from dayvane.operators.summary import summarize
from dayvane.quality.feeds import count_line_revisions
from dayvane.sources.datasets import ARCHIVES, RAW_LINES
from tests.support import get_query_plan, settings

# The JVM interprets methods whose bytecode exceeds this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000

SHUFFLE_COUNTS = {
    "file_inventory": 0,
    "recent_files": 0,
    "station_keys": 0,
    "normalize_lines": 0,
    "parse_lines": 0,
    "daily_summary": 1,
    "daily_measure_stats": 1,
    "daily_wind_vectors": 1,
    "implausible_values": 1,
    "approx_measure_quantiles": 1,
    "station_coverage": 1,
    "latest_conditions": 1,
    "network_daily_overview": 1,
    "station_records": 1,
    "yearly_top_extremes": 1,
    "temperature_anomalies": 1,
    "rolling_temperature": 1,
    "station_seasonal_model": 1,
    "sparse_days": 2,
    "station_temperature_trends": 2,
    "append_conflicts": 2,
    "upsert_change_log": 2,
    "temperature_spikes": 2,
    "hourly_gap_fill": 2,
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate planning for large inputs."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_query_is_jvm_only_with_expected_shuffle_count(spark, sample_dir, name):
    operators = get_plan_operators(QUERIES[name](spark, sample_dir))
    assert operators.count("Exchange") == SHUFFLE_COUNTS[name]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(operators)
    )


@pytest.mark.parametrize("name", ["station_records", "yearly_top_extremes"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, name):
    operators = get_plan_operators(QUERIES[name](spark, sample_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_daily_summary_partially_aggregates_before_shuffle(spark, sample_dir):
    operators = get_plan_operators(QUERIES["daily_summary"](spark, sample_dir))
    assert operators.index("HashAggregate") < operators.index("Exchange")


def test_download_lists_use_predicate_pushdown(spark, sample_dir):
    recent_files_plan = get_query_plan(QUERIES["recent_files"](spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*StringStartsWith.*GreaterThan\(last_modified",
        recent_files_plan,
    )
    year_filter_plan = get_query_plan(
        filter_by_year_folders(ARCHIVES.read(spark, sample_dir), [2001, 2005])
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(object_key.*LessThan", year_filter_plan
    )


@pytest.mark.parametrize("name", ["load_funnel", "stream_archive_ingest"])
def test_archives_are_scanned_and_decompressed_once(
    spark, awkward_dir, monkeypatch, name
):
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def capture_write_plan(df):
        plans.append(get_query_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_write_plan))
    plans.append(get_query_plan(QUERIES[name](spark, awkward_dir)))
    assert len(re.findall("ReadSchema: .*content", "".join(plans))) == 1
    assert len(re.findall(r"\) MapInArrow", "".join(plans))) == 1


def test_revisions_do_not_shuffle_raw_text(spark, sample_dir):
    plan = get_query_plan(QUERIES["snapshot_revisions"](spark, sample_dir))
    assert not re.search(r"\) Exchange\nInput.*value#", plan)


def test_revisions_shuffle_lines_once_for_normal_sized_snapshots(spark):
    # With constant line numbers, the optimizer prunes the branch for oversized file snapshots.
    lines_df = spark.range(9).selectExpr(
        "string(id % 2) AS file_name",
        "date_from_unix_date(int(id)) AS snapshot_date",
        "1L AS line_no",
        "string(id % 3) AS value",
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput.*half_1#",
                get_query_plan(count_line_revisions(lines_df)),
            )
        )
        == 1
    )
    assert get_plan_operators(count_line_revisions(lines_df)).count("Exchange") == 4


def test_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_query_plan(QUERIES["reporting_gaps"](spark, sample_dir))
    assert "ReadSchema: struct<station_id:string,date:date>" in plan
