"""Dashboard datasets, refreshed together after a load.

Refreshes are incremental, so their cost is roughly proportional to what the load changed. Datasets
that depend on a single year are partitioned by year, and only changed years are recomputed.
Datasets that span a station's full history are built from small yearly aggregates. Anomalies change
with their climate normals, so they are partitioned by calendar month.
"""

import hashlib
import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, month
from pyspark.sql.pandas.types import from_arrow_schema

from dayvane.climate import extremes, rollups, temperature
from dayvane.climate.temperature import LOOKBACK_DAYS
from dayvane.plans.parallel import run_concurrently
from dayvane.quality import coverage
from dayvane.sources.files import ManagedFolder, list_names
from dayvane.sources.scratch import qualify_path
from dayvane.tables.commits import Manifest
from dayvane.tables.daily import DailyTable
from dayvane.tables.stored import StoredTable

Derivation = Callable[[DataFrame], DataFrame]

_CATALOG_ENTRY_SCHEMA = pa.schema(
    {
        "dataset": pa.string(),
        "n_rows": pa.int64(),
        "as_of": pa.date32(),
        "table_version": pa.int32(),
        "locations": pa.list_(pa.string()),
        "columns": pa.string(),
        "year_stamps": pa.string(),
    }
)


def get_dataset_derivations(today: date) -> dict[str, Derivation]:
    """Map each dataset name to the function that derives it from the full daily table."""
    return {
        "latest_conditions": partial(rollups.latest_days, today=today),
        "network_daily_overview": rollups.network_days,
        "station_period_rollup": rollups.station_periods,
        "station_coverage": coverage.yearly_coverage,
        "station_records": extremes.records,
        "yearly_top_extremes": extremes.yearly_top,
        "temperature_anomalies": temperature.anomalies,
        "rolling_temperature": temperature.rolling_means,
        "frost_spells": temperature.frost_spells,
    }


def refresh(spark: SparkSession, table: str, target: str, today: date) -> DataFrame:
    """Refresh all datasets from the same version of the daily table and return their catalog.

    Changed partitions are written to a new folder and the catalog is then replaced atomically, so
    charts never mix two loads. This is a no-op if neither the table nor ``today`` has changed.
    """
    daily = DailyTable(spark, table)
    catalog = _catalog_table(spark, target)
    manifest = daily.store.log.latest()
    entries = catalog.read().collect()
    fingerprints = _get_year_fingerprints(manifest)
    previous_fingerprints = json.loads(entries[0].year_stamps) if entries else {}
    changed_years = {
        int(year) for year, _ in fingerprints.items() ^ previous_fingerprints.items()
    }

    if changed_years or {(row.as_of, row.table_version) for row in entries} != {
        (today, manifest.version)
    }:
        previous_datasets = {
            row.dataset: _ParquetParts(row.columns, row.locations) for row in entries
        }
        folder = ManagedFolder(f"{qualify_path(spark, target)}/datasets", "refresh")
        try:
            datasets = _IncrementalRefresh(
                daily, manifest.version, changed_years, previous_datasets, folder.uri
            ).run(today)
        except Exception:
            folder.discard()
            raise
        metadata = {"as_of": today, "table_version": manifest.version}
        metadata["year_stamps"] = json.dumps(fingerprints)
        new_entries = [
            {"dataset": name} | asdict(dataset) | metadata
            for name, dataset in datasets.items()
        ]
        catalog.replace(
            spark.createDataFrame(
                pa.Table.from_pylist(new_entries, _CATALOG_ENTRY_SCHEMA)
            ).coalesce(1)
        )
    dashboard_entries_df = catalog.read().where(
        col("dataset").isin(*get_dataset_derivations(today))
    )
    return dashboard_entries_df.drop("columns", "year_stamps")


def read_dataset(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read a dataset as of the latest refresh."""
    entry = _catalog_table(spark, target).read().where(col("dataset") == name).first()
    if entry is None:
        raise KeyError(f"no dataset {name!r} at {target}")
    return _ParquetParts(entry.columns, entry.locations).read(spark)


@dataclass(frozen=True)
class _ParquetParts:
    """A dataset stored in Parquet directories whose names end in an integer partition value."""

    columns: str
    locations: list[str]
    n_rows: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.columns).parquet(*self.locations)

    def other_than(self, excluded_partitions: Collection[int]) -> list[str]:
        return [
            uri
            for uri in self.locations
            if int(uri.rpartition("=")[2]) not in excluded_partitions
        ]


@dataclass(frozen=True)
class _IncrementalRefresh:
    """Writes partitions affected by ``years`` to ``folder``, reusing the rest from ``earlier``."""

    daily: DailyTable
    version: int
    years: set[int]
    earlier: dict[str, _ParquetParts]
    folder: str

    def run(self, today: date) -> dict[str, _ParquetParts]:
        """Refresh every dataset and intermediate aggregate, and return their partitions by name."""
        by_year = partial(_bind_write_step, self._by_year)
        from_digest = partial(_bind_write_step, self._from_digest)
        yearly = self._together(
            network_daily_overview=by_year(rollups.network_days, "year(date)"),
            station_coverage=by_year(coverage.yearly_coverage, "year"),
            yearly_top_extremes=by_year(extremes.yearly_top, "year"),
            rolling_temperature=by_year(
                temperature.rolling_means, "year(date)", LOOKBACK_DAYS
            ),
            closing_days=by_year(rollups.closing_days, "year"),
            month_sums=by_year(rollups.month_sums, "year"),
            yearly_records=by_year(extremes.yearly_records, "year"),
            yearly_frost=by_year(temperature.yearly_frost, "year"),
            checksums=by_year(_compute_temperature_checksums, "year"),
        )
        latest_days = partial(rollups.latest_days, today=today)
        return yearly | self._together(
            latest_conditions=from_digest(latest_days, yearly["closing_days"]),
            station_period_rollup=from_digest(
                rollups.periods_of_months, yearly["month_sums"]
            ),
            station_records=from_digest(
                extremes.overall_records, yearly["yearly_records"]
            ),
            frost_spells=from_digest(
                temperature.spells_across_years, yearly["yearly_frost"]
            ),
            temperature_anomalies=_bind_write_step(
                self._anomalies, yearly["checksums"]
            ),
        )

    @property
    def _spark(self) -> SparkSession:
        return self.daily.store.spark

    def _together(
        self, **steps: Callable[[str], _ParquetParts]
    ) -> dict[str, _ParquetParts]:
        jobs = (partial(step, name) for name, step in steps.items())
        return dict(zip(steps, run_concurrently(self._spark, *jobs)))

    def _by_year(
        self, name: str, derive: Derivation, year_expr: str, lookback_days: int = 0
    ) -> _ParquetParts:
        """Recompute the stale year partitions of a dataset.

        With ``lookback_days``, each year depends on the end of the previous one, so a changed year
        also invalidates the next.
        """
        offsets = (0, 1) if lookback_days else (0,)
        stale_years = {year + offset for year in self.years for offset in offsets}
        input_years = {year - offset for year in stale_years for offset in offsets}
        date_filter = F.year("date").isin(stale_years) | F.year(
            date_add("date", lookback_days)
        ).isin(stale_years)
        daily_df = self.daily.read(years=input_years, version=self.version).where(
            date_filter
        )
        return self._write(name, derive(daily_df), year_expr, stale_years)

    def _from_digest(
        self, name: str, derive: Derivation, yearly_aggregate: _ParquetParts
    ) -> _ParquetParts:
        return self._write(name, derive(yearly_aggregate.read(self._spark)), "0", {0})

    def _anomalies(self, name: str, checksums: _ParquetParts) -> _ParquetParts:
        previous_checksums = (
            self.earlier["checksums"].read(self._spark).collect()
            if self.earlier
            else ()
        )
        stale_months = {
            row.month
            for row in set(previous_checksums)
            ^ set(checksums.read(self._spark).collect())
        }
        daily_df = self.daily.read(version=self.version).where(
            month("date").isin(stale_months)
        )
        return self._write(
            name, temperature.anomalies(daily_df), "month(date)", stale_months
        )

    def _write(
        self, name: str, df: DataFrame, partition_expr: str, stale_partitions: set[int]
    ) -> _ParquetParts:
        """Replace ``stale_partitions`` with the matching rows of ``df``.

        ``partition_expr`` is a SQL expression that gives each row's partition value.
        """
        locations = (
            self.earlier[name].other_than(stale_partitions) if self.earlier else []
        )
        if stale_partitions:
            uri = f"{self.folder}/{name}"
            output_df = df.withColumn("part", expr(partition_expr)).where(
                col("part").isin(stale_partitions)
            )
            output_df.write.partitionBy("part").parquet(uri)
            locations += (
                f"{uri}/{entry}"
                for entry in list_names(uri)
                if entry.startswith("part=")
            )
        dataset = _ParquetParts(df.schema.toDDL(), sorted(locations))
        return replace(dataset, n_rows=dataset.read(self._spark).count())


def _bind_write_step(
    write: Callable[..., _ParquetParts], *arguments: object
) -> Callable[[str], _ParquetParts]:
    """Bind ``arguments`` to ``write`` and return a callable that takes only the dataset name."""
    return lambda name: write(name, *arguments)


def _catalog_table(spark: SparkSession, target: str) -> StoredTable:
    columns = {
        field.name: field.dataType.simpleString()
        for field in from_arrow_schema(_CATALOG_ENTRY_SCHEMA)
    }
    return StoredTable(spark, f"{target}/catalog", columns)


def _get_year_fingerprints(manifest: Manifest) -> dict[str, str]:
    """Return a hash of each year's partition paths.

    Every write uses a unique folder, so an unchanged fingerprint means the year has the same rows.
    """
    return {
        year: hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()
        for year, paths in manifest.partitions.items()
    }


def _compute_temperature_checksums(weather: DataFrame) -> DataFrame:
    """Compute a checksum per year and month to detect changes in daily mean temperatures."""
    by_month = weather.groupBy(
        F.year("date").alias("year"), month("date").alias("month")
    )
    return by_month.agg(
        expr("bit_xor(xxhash64(station_id, date, air_temperature_avg)) AS bits")
    )
