"""Run one job per invocation, for use with a scheduler. Exits with 1 if a load is rejected."""

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dayvane import periods
from dayvane.catalog import QUERIES
from dayvane.errors import LoadError
from dayvane.plans import (
    backfill,
    combine,
    daily,
    dashboard,
    deployment,
    history,
    ingest,
    monthly,
    repairs,
    snapshots,
    staged_reports,
    strict_stages,
    strict_years,
)
from dayvane.plans.mirror import mirror_archives
from dayvane.plans.staging import LoadReport
from dayvane.plans.text_years import append_text_years
from dayvane.session import build_session
from dayvane.sources.datasets import ARCHIVES, OBJECT_LISTING, WEATHER
from dayvane.streaming.archives import follow_archives
from dayvane.streaming.live_days import follow_reports
from dayvane.streaming.new_lines import follow_lines
from dayvane.streaming.outages import follow_silences
from dayvane.streaming.snapshots import follow_snapshots
from dayvane.tables.daily import DailyTable

logger = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50


def year_list(text: str) -> list[int]:
    """Parse comma-separated years and inclusive ranges, such as ``1999-2004,2010``."""
    ranges = (part.split("-") for part in text.split(","))
    return [
        year for bounds in ranges for year in range(int(bounds[0]), int(bounds[-1]) + 1)
    ]


def _create_table(
    spark: SparkSession, target: str, rows: str | None = None
) -> LoadReport | None:
    """Create the daily table if it does not exist, and optionally migrate existing rows into it."""
    DailyTable(spark, target).create()
    return (
        deployment.migrate_rows(WEATHER.read_path(spark, rows), target)
        if rows
        else None
    )


def _mirror_archives(spark: SparkSession, archives: str, target: str) -> DataFrame:
    """Write fetched objects as files, with one directory per year."""
    return mirror_archives(ARCHIVES.read_path(spark, archives), target).written


def _land_changed_files(
    spark: SparkSession, source: str, run_time: datetime, landing: str
) -> str:
    """Extract files modified in the 24 hours before the run into a snapshot directory."""
    landed = snapshots.land_recent_changes(spark, run_time, source, landing)
    return f"the snapshot {'landed' if landed else 'was already there'}"


def _land_archive_rows(
    spark: SparkSession, archives: str, snapshot_date: date, landing: str
) -> str:
    """Extract one day's fetched objects from Parquet rows into a snapshot directory."""
    landed = snapshots.land_snapshot(
        ARCHIVES.read_path(spark, archives), snapshot_date, landing
    )
    return f"snapshot {snapshot_date} {'landed' if landed else 'was already there'}"


def _ingest(
    spark: SparkSession,
    source: str,
    staging: str,
    run_date: date | None = None,
    years: list[int] | None = None,
) -> DataFrame:
    """Bulk-load combined text files into a staging table, optionally by run date or years."""
    lines = ingest.read_text_files(spark, source)
    if run_date:
        return ingest.ingest_day(lines, run_date, staging)
    return ingest.ingest_years(lines, staging, years)


@contextmanager
def _consume_staging(
    spark: SparkSession, staging: str, keep_stage: bool
) -> Iterator[DataFrame]:
    """Yield the staged reports, then delete them on success unless ``keep_stage`` is set."""
    table = ingest.staging_table(spark, staging)
    version = table.log.latest()
    yield table.read(at=version)
    if not keep_stage:
        table.commit([], version.partitions, version)


def _upsert_staged(
    spark: SparkSession,
    staging: str,
    target: str,
    run_date: date | None = None,
    strict: bool = False,
    keep_stage: bool = False,
) -> LoadReport:
    """Aggregate staged reports, upsert the daily rows, and clear the staging table."""
    with _consume_staging(spark, staging, keep_stage) as reports:
        return staged_reports.upsert_reports(reports, target, run_date, strict)


def _upsert_monthly(
    spark: SparkSession,
    staging: str,
    target: str,
    months: str,
    run_date: date | None = None,
    keep_stage: bool = False,
) -> LoadReport:
    """Upsert daily rows from staging, recompute their monthly summaries, and clear staging."""
    with _consume_staging(spark, staging, keep_stage) as reports:
        return monthly.upsert_reports(reports, target, months, run_date)


def _append_staged(
    spark: SparkSession,
    staging: str,
    target: str,
    run_date: date | None = None,
    strict: bool = False,
    keep_stage: bool = False,
) -> None:
    """Append each staged year that has no key conflicts; clear staging if all years succeed."""
    with _consume_staging(spark, staging, keep_stage) as reports:
        if conflicts := staged_reports.append_reports(
            reports, target, run_date, strict
        ):
            raise LoadError(
                f"years left out, with their number of conflicts: {conflicts}"
            )


def _load_strict(
    spark: SparkSession, staging: str, mode: str, target: str
) -> DataFrame:
    """Load each staged year atomically, and report the reason for any rejection."""
    reports = ingest.staging_table(spark, staging).read()
    return strict_stages.load_stages_strictly(reports, mode, target)


def _backfill_text(
    spark: SparkSession,
    years: list[int],
    source: str,
    target: str,
    strict: bool = False,
) -> DataFrame:
    """Stage the given years' text files, append each year atomically, and drop its staged data."""
    result = append_text_years(
        ingest.read_text_files(spark, source), years, target, strict
    )
    if result.failed:
        raise LoadError(f"years left out, as they repeat stored days: {result.failed}")
    return result.files


def _repair_ids(spark: SparkSession, listing: str, target: str) -> LoadReport:
    """Reassign daily rows with corrupted ids to the correct stations, using an object listing."""
    return repairs.repair_ids(OBJECT_LISTING.read_path(spark, listing), target)


def _export(
    spark: SparkSession, table: str, output: str, years: list[int] | None = None
) -> None:
    """Export the daily table's current rows as plain Parquet for other tools."""
    DailyTable(spark, table).read(years=years).write.parquet(output)


def _compact_table(spark: SparkSession, table: str) -> str:
    """Compact the daily table, and list the directories referenced only by older versions."""
    store = DailyTable(spark, table).store
    store.compact()
    return "\n".join(store.superseded_folders())


def _run_query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    run_time: datetime = periods.DEFAULT_RUN_TIME,
) -> DataFrame | None:
    """Run a named query on a data directory; show the first rows or write the full result."""
    query = QUERIES[name]
    run_date = periods.to_utc(run_time).date()
    years = periods.get_closed_years(run_time)
    run_params = {
        "run_time": run_time,
        "run_date": run_date,
        "today": run_date,
        "years": years,
    }
    accepted_params = run_params.keys() & inspect.signature(query).parameters.keys()
    df = query(
        spark,
        data,
        **{parameter: run_params[parameter] for parameter in accepted_params},
    )
    return df.write.parquet(output) if output else df


# Each command's options are derived from its function's parameters, excluding the session.
COMMANDS: dict[str, Callable] = {
    "create-table": _create_table,
    "initial-load": deployment.initial_load,
    "daily": daily.load_recent_changes,
    "late-changes": daily.load_late_changes,
    "backfill": backfill.load_years,
    "backfill-resume": backfill.resume,
    "backfill-strict": strict_years.append_years_strictly,
    "mirror": _mirror_archives,
    "combine": combine.combine_archives,
    "ingest": _ingest,
    "upsert-staged": _upsert_staged,
    "upsert-monthly": _upsert_monthly,
    "append-staged": _append_staged,
    "load-staged-strict": _load_strict,
    "backfill-text": _backfill_text,
    "land-snapshot": _land_changed_files,
    "land-rows": _land_archive_rows,
    "catch-up": snapshots.catch_up,
    "rebuild": snapshots.rebuild,
    "retract": snapshots.retract,
    "replay-quarantine": repairs.replay_quarantine,
    "repair-ids": _repair_ids,
    "extend-history": history.extend_history,
    "as-of": history.read_as_of,
    "follow-snapshots": follow_snapshots,
    "follow-archives": follow_archives,
    "follow-reports": follow_reports,
    "follow-lines": follow_lines,
    "follow-silences": follow_silences,
    "dashboard": dashboard.refresh,
    "export": _export,
    "tidy": _compact_table,
    "query": _run_query,
}

_OPTIONS = {
    "archives": {"help": "Parquet rows of fetched objects"},
    "data": {"help": "folder of the captured Parquet datasets"},
    "dry_run": {
        "action": "store_true",
        "help": "report what would change, and change nothing",
    },
    "group_size": {"type": int, "help": "archives per text file"},
    "history": {"help": "folder of the table of all versions"},
    "interval": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "keep_stage": {"action": "store_true", "help": "leave the staging table as it is"},
    "landing": {"help": "folder in which Parquet input arrives"},
    "listing": {"help": "Parquet rows that list the source's objects"},
    "load_id": {"help": "name under which a retry recognises a run that got through"},
    "max_files": {"type": int, "help": "landed files per batch"},
    "mode": {
        "choices": get_args(strict_stages.Mode),
        "help": "how days enter the table",
    },
    "months": {"help": "folder of the monthly summary"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "on_conflict": {
        "choices": get_args(backfill.OnConflict),
        "help": "if a day is already stored",
    },
    "output": {"help": "new folder to write Parquet to"},
    "own_year_only": {
        "action": "store_true",
        "help": "set aside lines dated in another year",
    },
    "prefix": {"help": "what object keys have in front of their year"},
    "rows": {"help": "Parquet rows of an existing daily table"},
    "run": {"help": "name of a run in the quarantine"},
    "run_date": {
        "type": date.fromisoformat,
        "help": "date of the run that fetched the files",
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the run, by default in UTC",
    },
    "since": {"type": date.fromisoformat, "help": "first snapshot to read"},
    "snapshot_date": {"type": date.fromisoformat, "help": "day of the fetch"},
    "source": {"help": "folder that holds the year folders"},
    "staging": {"help": "folder of the staging table"},
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "table": {"help": "folder of the daily table"},
    "target": {"help": "folder of the table or files to write"},
    "today": {"type": date.fromisoformat, "help": "date that silences are measured to"},
    "years": {"type": year_list, "help": "years such as 1999-2004,2010"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="dayvane", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if job is _run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run the requested command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dayvane").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"dayvane {command}")

    start_time = time.monotonic()
    try:
        _handle_result(COMMANDS[command](spark, **options))
    except LoadError as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    logger.info("%s took %.1f s", command, time.monotonic() - start_time)
    return 0


def _format_query_list() -> str:
    summaries = (inspect.getdoc(query).splitlines()[0] for query in QUERIES.values())
    entries = (
        f"  {name}\n      {summary}" for name, summary in zip(QUERIES, summaries)
    )
    return "\n".join(["queries:", *entries]).replace("``", "")


def _handle_result(result: object) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif result:
        print(result)
