"""Unpack, validate and stage incoming archives, recording each one in a ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from dayvane.functions import keys
from dayvane.operators.lookup import Lookup
from dayvane.operators.merging import upsert
from dayvane.operators.parsing import validate_archives
from dayvane.plans.staging import stage_lines
from dayvane.schema import STAGING_COLUMNS
from dayvane.sources.archives import STRAY, unpack
from dayvane.sources.datasets import ARCHIVES
from dayvane.streaming import runner
from dayvane.tables.commits import Load
from dayvane.tables.quarantine import Quarantine
from dayvane.tables.stored import StoredTable

_LEDGER_STATUS_COLUMNS = {
    "status": "string",
    "n_staged": "bigint",
    "n_quarantined": "bigint",
}
_FILE_YEAR_EXPR = "nvl(try_cast(left(right(source, 7), 4) AS int), 0)"


def read_ledger(spark: SparkSession, target: str) -> DataFrame:
    """Read the status ('stray', 'unsound' or 'staged') and line counts of each received key."""
    return (
        _ledger_table(spark, target)
        .read()
        .selectExpr("source AS object_key", *_LEDGER_STATUS_COLUMNS)
    )


def read_staged_lines(spark: SparkSession, target: str) -> DataFrame:
    """Read the valid lines of all staged archives."""
    return _staging_table(spark, target).read().select(*STAGING_COLUMNS)


def follow_archives(
    spark: SparkSession,
    landing: str,
    target: str,
    interval: str | None = None,
    max_files: int | None = None,
    prefix: str = keys.DATA_PREFIX,
) -> StreamingQuery:
    """Start a stream that stages the archives arriving as Parquet rows in ``landing``.

    Only the latest version of each object key is kept. A version no newer than the ledger entry
    is skipped; a newer one replaces the key's lines in the staging table and the quarantine.

    Each micro-batch is decoded once. Writes to the quarantine, staging table and ledger are
    idempotent, so a replay completes any that an interruption left unfinished. The ledger is
    written last, so it only counts rows that are already committed.
    """
    quarantine = Quarantine(spark, target)
    staging = _staging_table(spark, target)
    ledger = _ledger_table(spark, target)

    def load_batch(archives: DataFrame, load: Load) -> None:
        row_id = xxhash64("_metadata.file_path", "_metadata.row_index")
        incoming = archives.withColumns({"source": col("object_key"), "place": row_id})
        run_id = str(load)
        newer_versions = _find_newer_versions(incoming, ledger.read())
        newer_archives = newer_versions.join_to(incoming.drop("last_modified")).filter(
            "place = chosen_place"
        )
        validated_lines = validate_archives(unpack(newer_archives, prefix=prefix))
        with stage_lines(validated_lines, quarantine, run_id, keep=["source"]) as stage:
            quarantine.supersede(newer_versions, run_id)
            staging.remove(
                newer_versions,
                col("run") == run_id,
                staging.partitions_of(newer_versions.rows),
            )
            staging.append(stage.passed.withColumn("run", lit(run_id)), load)
            with ledger.draft(newer_versions.join_to(_entries(stage.rows))) as batch:
                ledger.merge(batch, upsert(["source"]), load)

    return runner.start(
        "archives",
        ARCHIVES,
        landing,
        target,
        [staging, ledger],
        load_batch,
        interval,
        max_files,
    )


def _ledger_table(spark: SparkSession, target: str) -> StoredTable:
    columns = {
        "source": "string",
        "last_modified": "timestamp",
    } | _LEDGER_STATUS_COLUMNS
    return StoredTable(spark, f"{target}/ledger", columns)


def _staging_table(spark: SparkSession, target: str) -> StoredTable:
    columns = STAGING_COLUMNS | {"source": "string", "run": "string"}
    return StoredTable(spark, f"{target}/staging", columns, _FILE_YEAR_EXPR)


def _find_newer_versions(incoming: DataFrame, ledger: DataFrame) -> Lookup:
    """Identify the latest incoming row for each key that is new or newer than its ledger entry."""
    latest = incoming.groupBy("source").agg(
        expr("max(struct(last_modified, place)) AS version")
    )
    joined = latest.join(ledger.select("source", "last_modified"), "source", "left")
    newer_versions = joined.filter(
        "last_modified IS NULL OR version.last_modified > last_modified"
    )
    lookup_rows = newer_versions.selectExpr(
        "source", "version.last_modified", "version.place AS chosen_place"
    )
    return Lookup(lookup_rows, ["source"])


def _entries(validated_lines: DataFrame) -> DataFrame:
    status_expr = f"""CASE
        WHEN bool_or(fault = '{STRAY}') THEN 'stray'
        WHEN bool_or(line_no IS NULL AND fault IS NOT NULL) THEN 'unsound'
        ELSE 'staged'
    END AS status"""
    return validated_lines.groupBy("source").agg(
        expr(status_expr),
        expr("count(station_id) FILTER (WHERE fault IS NULL) AS n_staged"),
        expr("count(line_no) FILTER (WHERE fault IS NOT NULL) AS n_quarantined"),
    )
