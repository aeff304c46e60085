"""Test the weather queries on a cluster whose shared folder path has no URI scheme."""

import pytest

from dayvane.definitions import has_definition
from tests.support import assert_same_rows, run_reference_sql

QUERIES = [
    "append_staged_summary",
    "backfill_text_years",
    "clipped_temperature_baseline",
    "compaction_groups",
    "create_weather_table",
    "daily_catch_up",
    "daily_row_history",
    "dashboard_refresh",
    "dew_point_imputation",
    "ingest_daily_files",
    "ingest_historical_files",
    "merged_station_series",
    "missing_value_profile",
    "monthly_rollup_refresh",
]

pytestmark = pytest.mark.usefixtures("on_a_cluster")


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data_dir", ["awkward_dir"], indirect=True)
def test_query_returns_expected_rows(output, data_dir, name):
    assert output.num_rows > 0
    if has_definition(name):
        assert_same_rows(
            output.to_pylist(), run_reference_sql(name, data_dir).to_pylist()
        )
