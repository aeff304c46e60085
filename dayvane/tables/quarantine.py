"""Store the files and lines rejected by each run, with the reason for rejection."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dayvane.functions.tally import WriteMetrics
from dayvane.operators.lookup import Lookup
from dayvane.tables.stored import StoredTable

logger = logging.getLogger(__name__)

COLUMNS = {
    "run": "string",
    "source": "string",
    "snapshot_date": "date",
    "line_no": "bigint",
    "value": "string",
    "fault": "string",
}

FAULT_DESCRIPTIONS = {
    "stray": "the file's key is not regular",
    "empty": "the file has no bytes",
    "not_gzip": "the file is not compressed",
    "damaged": "the file is cut short, fails its checksum or has bytes after its end",
    "fields": "the line does not have 13 fields",
    "integer": "a number is malformed or beyond 32 bits",
    "station": "the station is missing or has the wrong length",
    "date": "year, month and day name no real day",
    "other_year": "the line is dated outside its file's year",
    "null_key": "the daily row has no station or no date",
    "repeated_key": "several daily rows have this station and date",
    "withdrawn": "the source no longer has enough reports for this stored day",
    "displaced": "the daily row was filed under a corrupted id, and its station has that day",
}


class Quarantine:
    """Table of rejected records for the job output at ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self._table = StoredTable(
            spark, f"{target}/_quarantine", COLUMNS, partition_by="run"
        )

    def record(self, run: str, rejected_df: DataFrame) -> dict[str, int]:
        """Write a run's rejected records, replacing earlier attempts, and return counts by fault.

        ``rejected_df`` must have a ``source`` and a ``fault`` listed in ``FAULT_DESCRIPTIONS``.
        A row without a ``value`` represents a whole file.
        """
        missing_columns = {
            name: lit(None) for name in COLUMNS.keys() - set(rejected_df.columns)
        }
        df = rejected_df.withColumns(missing_columns | {"run": lit(run)})
        metrics = WriteMetrics(
            **{fault: f"count_if(fault = '{fault}')" for fault in FAULT_DESCRIPTIONS}
        )
        self._table.replace(metrics.over(df.hint("rebalance")), [run])
        counts = {
            fault: metrics[fault] for fault in FAULT_DESCRIPTIONS if metrics[fault]
        }
        if counts:
            logger.warning("%s set aside %s; see %s", run, counts, self._table.uri)
        return counts

    def supersede(self, sources: Lookup, run: str) -> None:
        """Delete other runs' quarantined records for the sources that ``run`` has reloaded."""
        self._table.remove(sources, unless=col("run") == run)

    def read(self, run: str | None = None) -> DataFrame:
        """Read the quarantined records for one run, or for all runs by default."""
        return self._table.read(None if run is None else [run])

    def files(self, run: str | None = None) -> DataFrame:
        """Return the files that were rejected entirely."""
        return self.read(run).filter("value IS NULL").select("run", "source", "fault")

    def lines(self, run: str | None = None) -> DataFrame:
        """Return the individually rejected lines."""
        return self.read(run).filter("value IS NOT NULL")
