"""The stored daily table: one row per station and date, partitioned by year."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from dayvane.errors import ConstraintViolation, KeyConflict
from dayvane.operators import merging
from dayvane.schema import DAILY_COLUMNS, DAILY_KEY
from dayvane.sources.datasets import WEATHER
from dayvane.sources.scratch import create_scratch_folder
from dayvane.tables.commits import Load, Manifest
from dayvane.tables.quarantine import Quarantine
from dayvane.tables.stored import Draft, StoredTable

# Lineage columns are stored with each row but returned only on request.
LINEAGE_COLUMNS = {
    "loaded_by": "string",
    "snapshot_date": "date",
    "file_name": "string",
    "source_year": "int",
    "moved_from": "string",
    "n_recovered": "bigint",
}

_MAX_ERROR_EXAMPLES = 5


class DailyTable:
    """Daily weather table that validates new rows before committing them atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = StoredTable(
            spark,
            path,
            DAILY_COLUMNS | LINEAGE_COLUMNS,
            "year(date)",
            cluster_by=DAILY_KEY,
        )
        self.uri = self.store.uri
        self.quarantine = Quarantine(spark, self.uri)

    def create(self) -> "DailyTable":
        """Create an empty table if it does not exist."""
        if not self.version():
            self.store.commit([])
        return self

    def version(self) -> int:
        """Return the version, which increases with each commit; 0 if the table does not exist."""
        return self.store.version()

    def years(self) -> set[int]:
        """Return the years that have rows, without scanning any data."""
        return set(map(int, self.store.log.latest().partitions))

    def holds(self, load: Load | None) -> bool:
        """Return whether ``load`` has already been committed."""
        return self.store.log.latest().holds(load)

    def read(
        self,
        *lineage: str,
        years: Iterable[int] | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read the 23 daily columns and given ``lineage`` columns at ``version`` (default: latest)."""
        manifest = self.store.log.at(version) if version else self.store.log.latest()
        if not manifest.version:
            raise FileNotFoundError(f"no daily table at {self.uri}")
        return self.store.read(years, manifest).selectExpr(*DAILY_COLUMNS, *lineage)

    def restore(self, df: DataFrame) -> "DailyTable":
        """Overwrite the table with another daily table's rows, skipping validation."""
        self.store.replace(_with_lineage(df), shuffle=False)
        return self

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        with self.checked(df) as batch:
            for manifest in self.store.attempts():
                if self.store.commit(batch.parts(), manifest.partitions, manifest):
                    return

    def merge(
        self,
        df: DataFrame,
        rule: merging.MergeRule | None = None,
        load: Load | None = None,
        few_years: bool = False,
    ) -> None:
        """Upsert new rows, or apply another rule from :mod:`~dayvane.operators.merging`.

        Only the years present in ``df`` are read, and only files with matching keys are rewritten.
        """
        with self.checked(df, few_years) as batch:
            self.store.merge(batch, rule or merging.upsert(), load)

    def insert(self, df: DataFrame, load: Load | None = None) -> None:
        """Add new rows; if any of their keys is already stored, fail and write nothing."""
        with self.checked(df) as batch:
            for manifest in self.store.attempts(load):
                if conflicts := self._conflicts(batch, manifest):
                    raise KeyConflict(
                        f"station-days already stored, by year: {conflicts}"
                    )
                if not batch.folders or self.store.commit(
                    batch.parts(), (), manifest, load
                ):
                    return

    def insert_years(self, df: DataFrame) -> dict[int, int]:
        """Insert the years with no key conflicts and return conflict counts for the rest."""
        with self.checked(df) as batch:
            for manifest in self.store.attempts():
                conflicts = self._conflicts(batch, manifest)
                insertable_parts = batch.parts(without=set(map(str, conflicts)))
                if not insertable_parts or self.store.commit(
                    insertable_parts, (), manifest
                ):
                    break
        return conflicts

    def delete(self, df: DataFrame) -> None:
        """Delete rows matching ``df`` on all daily columns, keeping any since changed by a load."""
        years = self.store.partitions_of(df)
        self.store.rewrite(
            years,
            lambda stored_df: merging.null_safe_anti_join(stored_df, df, DAILY_COLUMNS),
        )

    @contextmanager
    def checked(self, df: DataFrame, few_years: bool = False) -> Iterator[Draft]:
        """Materialize ``df`` once as a draft and validate its key constraints.

        Set ``few_years`` to skip the shuffle: rows spanning few years already give well-sized files.
        """
        with self.store.draft(_with_lineage(df), shuffle=not few_years) as batch:
            violations = merging.find_invalid_keys(self.store.read_draft(batch)).take(
                _MAX_ERROR_EXAMPLES
            )
            if violations:
                examples = "; ".join(
                    f"{r.fault} at {r.station_id!r}, {r.date}" for r in violations
                )
                raise ConstraintViolation(
                    f"new rows break the table's rules: {examples}"
                )
            yield batch

    def _conflicts(self, batch: Draft, manifest: Manifest) -> dict[int, int]:
        common_years = batch.folders.keys() & manifest.partitions.keys()
        if not common_years:
            return {}
        new_df = self.store.read_draft(batch, common_years)
        conflicts_df = new_df.join(
            self.store.read(common_years, manifest), DAILY_KEY, "left_semi"
        )
        return dict(sorted(conflicts_df.groupBy(year("date")).count().collect()))


def create_working_copy(spark: SparkSession, data_dir: str) -> DailyTable:
    """Copy a data folder's daily rows into a scratch table that a job can safely modify."""
    df = WEATHER.read(spark, data_dir)
    return DailyTable(spark, create_scratch_folder(spark, "weather")).restore(df)


def to_quarantine_rows(df: DataFrame) -> DataFrame:
    """Convert daily rows with a ``fault`` to quarantine records, with the row as a JSON value."""
    value_expr = f"to_json(struct({', '.join(DAILY_COLUMNS)})) AS value"
    return df.selectExpr("station_id AS source", value_expr, "fault")


def _with_lineage(df: DataFrame) -> DataFrame:
    missing_columns = LINEAGE_COLUMNS.keys() - set(df.columns)
    return df.selectExpr("*", *(f"NULL AS {name}" for name in missing_columns))
