"""Test how the shared folder for intermediate results is resolved on a cluster."""

import pytest

from dayvane.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)
from tests.settings import only_a_warehouse
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("on_a_cluster")


@pytest.fixture
def name_folder(spark, monkeypatch):
    """Mock the shared folder setting, which cannot be changed in a running session."""
    original_get = spark.conf.get

    def set_shared_folder(folder: str | None) -> None:
        def mock_get(_conf, key: str, *default):
            return (
                folder if key == SHARED_FOLDER_SETTING else original_get(key, *default)
            )

        monkeypatch.setattr(type(spark.conf), "get", mock_get)

    return set_shared_folder


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_materialize_writes_to_configured_folder(spark, name_folder, tmp_path, scheme):
    name_folder(f"{scheme}{tmp_path}")
    assert_same_rows(
        materialize(spark.range(3), "ids"), [{"id": 0}, {"id": 1}, {"id": 2}]
    )
    assert list(tmp_path.glob("dayvane-ids-*/*.parquet"))


def test_cluster_without_shared_folder_raises(spark, name_folder, monkeypatch):
    name_folder(None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(spark)


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_materialize_falls_back_to_configured_warehouse(spark, tmp_path, scheme):
    with only_a_warehouse(spark, f"{scheme}{tmp_path}"):
        assert_same_rows(
            materialize(spark.range(3), "ids"), [{"id": 0}, {"id": 1}, {"id": 2}]
        )
    assert list(tmp_path.glob("_scratch/dayvane-ids-*/*.parquet"))


@pytest.mark.parametrize(
    ("master", "warehouse"),
    [
        ("yarn", "hdfs://cluster.invalid/spark-warehouse"),
        ("local-cluster[2,1,1024]", "file:/home/jobs/spark-warehouse"),
    ],
)
def test_uses_warehouse_accessible_to_all_executors(
    spark, monkeypatch, master, warehouse
):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with only_a_warehouse(spark, warehouse):
        assert get_shared_folder(spark) == f"{warehouse}/_scratch"
