"""Staging shared by all loads: scan the input once and quarantine invalid rows."""

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from dayvane.errors import InvalidInputError
from dayvane.functions.dates import date_or_null
from dayvane.functions.keys import key_year
from dayvane.operators.summary import compute_daily_aggregates
from dayvane.sources.scratch import temporary_copy
from dayvane.tables.quarantine import Quarantine

# Columns needed to quarantine a rejected line, but not to load a valid one.
_RAW_LINE_COLUMNS = ("source", "line_no", "value")


@dataclass(frozen=True)
class LoadReport:
    """Result of a load: its quarantine run name, rejection counts by fault, and table version."""

    run: str
    refused: dict[str, int]
    version: int


@dataclass(frozen=True)
class Stage:
    """A temporary copy of the validated input, private to one run."""

    rows: DataFrame
    refused: dict[str, int]

    @property
    def passed(self) -> DataFrame:
        """The staged rows derived from valid lines."""
        return self.rows.filter("fault IS NULL AND station_id IS NOT NULL")


def stage_lines(
    validated: DataFrame,
    quarantine: Quarantine,
    run: str,
    strict: bool = False,
    keep: Sequence[str] = (),
) -> AbstractContextManager[Stage]:
    """Write validated lines to a new stage and quarantine the rejected ones.

    The input is decoded and parsed once, however often the stage is read, and runs are isolated
    from each other. The stage is deleted on context exit. Raw line columns such as ``source`` and
    ``line_no`` are set to null on valid lines unless listed in ``keep``. With ``strict``, any
    rejection fails the run before the context body executes.
    """
    unused_cols = [
        name
        for name in validated.columns
        if name in _RAW_LINE_COLUMNS and name not in keep
    ]
    return _stage(
        _nullify_unless_rejected(validated, unused_cols), quarantine, run, strict
    )


def stage_aggregates(
    validated: DataFrame,
    quarantine: Quarantine,
    run: str,
    group_cols: Sequence[str],
    *extra_aggs: Column,
    strict: bool = False,
) -> AbstractContextManager[Stage]:
    """Like :func:`stage_lines`, but stage only the daily aggregates of valid lines.

    Rejected lines pass through the same aggregation as single-row groups. A backlog with many
    copies of the same files is therefore read once and never written out line by line.
    """
    lines = _nullify_unless_rejected(validated, _RAW_LINE_COLUMNS).withColumn(
        "date", date_or_null()
    )
    return _stage(
        compute_daily_aggregates(
            lines, [*group_cols, *_RAW_LINE_COLUMNS, "fault"], *extra_aggs
        ),
        quarantine,
        run,
        strict,
    )


def derive_run_name(job: str, rows: DataFrame) -> str:
    """Derive a run name from the input, so that only a retry overwrites its quarantine entries."""
    fingerprint = "\n".join(sorted(rows.inputFiles())) or str(rows.semanticHash())
    return f"{job}-{hashlib.sha256(fingerprint.encode()).hexdigest()[:12]}"


def build_lineage_columns(job: str, as_of: date | None = None) -> dict[str, Column]:
    """Build lineage columns that stop snapshots older than ``as_of`` from overwriting daily rows.

    If the fetch date is unknown, the row's own date is used as a lower bound.
    """
    return {
        "loaded_by": lit(job),
        "snapshot_date": lit(as_of) if as_of else col("date"),
    }


def file_year() -> Column:
    """Extract the folder year from a validated line's ``source`` path."""
    return key_year("", "source")


def validate_file_year(validated: DataFrame) -> DataFrame:
    """Flag otherwise valid archive lines that are dated outside their folder's year."""
    year_fault = when(col("year") != file_year(), "other_year")
    return validated.withColumn("fault", coalesce("fault", year_fault))


def _nullify_unless_rejected(validated: DataFrame, columns: Sequence[str]) -> DataFrame:
    return validated.withColumns(
        {name: expr(f"nvl2(fault, {name}, NULL)") for name in columns}
    )


@contextmanager
def _stage(
    rows: DataFrame, quarantine: Quarantine, run: str, strict: bool
) -> Iterator[Stage]:
    with temporary_copy(rows, "stage") as staged:
        fault_counts = quarantine.record(run, staged.filter("fault IS NOT NULL"))
        if strict and fault_counts:
            raise InvalidInputError(f"{run} met bad input: {fault_counts}")
        yield Stage(staged, fault_counts)
