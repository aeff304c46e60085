"""Mocks for Spark settings that cannot be changed in a running session."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession


@contextmanager
def only_a_warehouse(spark: SparkSession, warehouse: str) -> Iterator[None]:
    """Patch the session to report the given warehouse directory and no checkpoint directory."""
    overrides = {"spark.checkpoint.dir": None, "spark.sql.warehouse.dir": warehouse}
    original_get = type(spark.conf).get

    def patched_get(conf, key: str, *default):
        return overrides[key] if key in overrides else original_get(conf, key, *default)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.conf), "get", patched_get)
        patch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        yield
