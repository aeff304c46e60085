"""Scratch space for intermediate results, on shared storage so they survive executor loss."""

import atexit
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from dayvane.sources.files import ManagedFolder, get_scheme

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"

_DEFAULT_WAREHOUSE = r"file:.*/spark-warehouse"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return ``path`` as a fully qualified URI, so Spark and Arrow resolve it the same way."""
    path = os.fspath(path).rstrip("/")
    if get_scheme(path):
        return path
    default_fs = _get_default_filesystem(spark)
    if get_scheme(default_fs) in ("", "file"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"give an absolute path or a URI instead of {path!r}")
    return default_fs.rstrip("/") + path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a folder in its warehouse.

    As with Spark checkpoints, it must be a URI or a bare path on the default file system that is
    accessible from every node. Spark's default warehouse is on local disk, so it is only used
    when all executors run on the same machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return qualify_path(spark, checkpoint_dir)
    warehouse = qualify_path(spark, spark.conf.get(WAREHOUSE_SETTING))
    is_local = re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master)
    if is_local or not re.fullmatch(_DEFAULT_WAREHOUSE, warehouse):
        return f"{warehouse}/_scratch"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} or {WAREHOUSE_SETTING} to a folder that all executors reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return the URI of a unique shared folder that is deleted when the application exits."""
    folder = ManagedFolder(get_shared_folder(spark), f"dayvane-{label}")
    atexit.register(folder.discard)
    return folder.uri


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to Parquet and reading it back."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def temporary_copy(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the block exits. Use for large data."""
    folder = ManagedFolder(get_shared_folder(rows.sparkSession), f"dayvane-{label}")
    try:
        yield _write_and_read(rows, folder.uri)
    finally:
        folder.discard()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as each write in the block finishes.

    Otherwise they remain until the driver's next garbage collection, and a multi-step job needs
    enough local disk for all its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@lru_cache(maxsize=8)
def _get_default_filesystem(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value


def _write_and_read(rows: DataFrame, uri: str) -> DataFrame:
    rows.write.parquet(uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(uri)
