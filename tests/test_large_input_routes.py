"""Test that large-input code paths match the reference SQL, even in an untuned Spark session."""

import pytest

from dayvane.operators import lookup
from tests.support import assert_same_rows, run_reference_sql, settings

SIZE_AWARE_JOIN_QUERIES = [
    "rebuild_from_latest_copies",
    "retract_withdrawn_days",
    "ingest_daily_files",
    "missing_value_profile",
    "retry_inflated_days",
    "repeated_hours",
    "duplicate_station_groups",
    "merged_station_series",
]

UNTUNED_SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module", autouse=True)
def nothing_is_small(spark):
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, UNTUNED_SESSION_SETTINGS
    ):
        patch.setattr(lookup, "BROADCAST_BYTES", -1)
        patch.setattr(lookup, "ROWS_PER_SALT", 2)
        yield


@pytest.mark.parametrize("name", SIZE_AWARE_JOIN_QUERIES)
@pytest.mark.parametrize("data_dir", ["awkward_dir"], indirect=True)
def test_query_matches_reference_sql_without_broadcast(output, data_dir, name):
    assert_same_rows(output.to_pylist(), run_reference_sql(name, data_dir).to_pylist())
