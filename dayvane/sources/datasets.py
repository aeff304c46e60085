"""The Parquet datasets that capture each stage of the load, with their declared schemas.

Each is stored in the data directory as ``<name>.parquet``, either one file or a folder of files.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dayvane.schema import DAILY_COLUMNS, STAGING_COLUMNS, to_ddl


@dataclass(frozen=True)
class Dataset:
    """A named Parquet dataset with an explicit schema."""

    name: str
    columns: dict[str, str]

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def pattern(self, data_dir: str) -> str:
        """Return the path as a glob, so a streaming file source accepts even a single file."""
        return f"{data_dir}/{{{self.name}}}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset from ``data_dir``."""
        return self.read_path(spark, self.path(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read any Parquet path using this dataset's schema."""
        return spark.read.schema(to_ddl(self.columns)).parquet(path)

    def read_files(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Read only the given files, including the partition columns encoded in their paths."""
        reader = spark.read.schema(to_ddl(self.columns))
        if partition_match := re.match(
            rf"(.*)/(?:{'|'.join(self.columns)})=", paths[0]
        ):
            reader = reader.option("basePath", partition_match[1])
        return reader.parquet(
            *(re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths)
        )

    def stream(
        self, spark: SparkSession, path: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream the files that land under ``path``, at most ``max_files`` per micro-batch."""
        reader = spark.readStream.schema(to_ddl(self.columns))
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(path)


OBJECT_LISTING = Dataset(
    "object_listing",
    {"object_key": "string", "last_modified": "timestamp", "size_bytes": "bigint"},
)
ARCHIVES = Dataset(
    "archives",
    {"object_key": "string", "last_modified": "timestamp", "content": "binary"},
)
RAW_LINES = Dataset(
    "raw_lines",
    {
        "file_name": "string",
        "snapshot_date": "date",
        "line_no": "bigint",
        "value": "string",
    },
)
COMBINED_LINES = Dataset("combined_lines", {"file_path": "string", "value": "string"})
OBSERVATIONS = Dataset("observations", STAGING_COLUMNS)
WEATHER = Dataset("weather", DAILY_COLUMNS)
LEGACY_WEATHER = Dataset("legacy_weather", DAILY_COLUMNS)
