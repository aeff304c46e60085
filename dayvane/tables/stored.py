"""A partitioned Parquet table that supports concurrent writers."""

from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayvane.operators.lookup import Lookup
from dayvane.operators.merging import MergeRule
from dayvane.schema import to_ddl
from dayvane.sources import files
from dayvane.sources.scratch import qualify_path
from dayvane.tables.commits import CommitLog, Load, Manifest

# Up to this many partitions, each task can write one file per partition and avoid small files.
_FEW_PARTITIONS = 4


@dataclass
class Draft:
    """Partitioned data staged in the table's folder but not yet visible to readers."""

    folders: dict[str, str]
    committed: set[str] = field(default_factory=set)

    def parts(self, without: Collection[str] = ()) -> list[tuple[str, "Draft"]]:
        """Return ``(partition, draft)`` pairs to commit, excluding partitions in ``without``."""
        return [(name, self) for name in self.folders if name not in without]


class StoredTable:
    """A table with the given ``columns``, partitioned by the SQL expression ``partition_by``.

    With ``cluster_by``, writes are range-partitioned and sorted by partition and these columns.
    This balances rows across tasks despite partition skew, and lets readers that filter on these
    columns skip most files. Without it, writes add no shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: dict[str, str],
        partition_by: str = "'all'",
        cluster_by: Collection[str] = (),
    ):
        self.spark = spark
        self.uri = qualify_path(spark, path)
        self.columns = columns
        self.log = CommitLog(self.uri, to_ddl(columns))
        self._partition_by = partition_by
        self._cluster_by = cluster_by

    def version(self) -> int:
        """Return the version, which increases with each commit; 0 if the table does not exist."""
        return self.log.latest().version

    def read(
        self, partitions: Iterable | None = None, at: Manifest | None = None
    ) -> DataFrame:
        """Read the given partitions, or all by default. Later commits do not affect the result."""
        partition_paths = (at or self.log.latest()).partitions
        names = partition_paths if partitions is None else map(str, partitions)
        return self._scan(
            folder for name in names for folder in partition_paths.get(name, ())
        )

    def read_draft(
        self, draft: Draft, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a draft's rows so they can be validated or merged without recomputation."""
        names = draft.folders if partitions is None else partitions
        return self._scan(draft.folders[name] for name in names)

    def differences(
        self, older: Manifest, newer: Manifest, columns: Collection[str]
    ) -> DataFrame:
        """Return the rows that differ on ``columns`` between versions, skipping shared files."""
        names = newer.changed_since(older)
        old_files, new_files = (
            self._files_of(names, manifest) for manifest in (older, newer)
        )
        removed_df = self._scan(old_files - new_files).selectExpr(
            *columns, "-1 AS change"
        )
        added_df = self._scan(new_files - old_files).selectExpr(*columns, "1 AS change")
        diff_df = (
            removed_df.union(added_df)
            .groupBy(*columns)
            .agg(F.sum("change").alias("change"))
        )
        return diff_df.filter("change != 0").drop("change")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return [
            str(name)
            for (name,) in df.selectExpr(self._partition_by).distinct().collect()
        ]

    @contextmanager
    def draft(self, df: DataFrame, shuffle: bool = True) -> Iterator[Draft]:
        """Stage ``df`` as a draft, deleting any uncommitted partitions when the block exits.

        With ``shuffle=False``, each task sorts and writes its own rows without repartitioning.
        """
        folder = files.ManagedFolder(f"{self.uri}/data", "load")
        df = df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            ),
            f"{self._partition_by} AS part",
        )
        if self._cluster_by:
            if shuffle:
                df = df.repartitionByRange("part", *self._cluster_by)
            df = df.sortWithinPartitions("part", *self._cluster_by)
        draft = Draft({})
        try:
            df.write.partitionBy("part").parquet(folder.uri)
            for name in files.list_names(folder.uri):
                if name.startswith("part="):
                    draft.folders[name.removeprefix("part=")] = (
                        f"data/{folder.name}/{name}"
                    )
            yield draft
        finally:
            if not draft.committed:
                folder.discard()
            for name in draft.folders.keys() - draft.committed:
                folder.discard(f"part={name}")

    def commit(
        self,
        added: list[tuple[str, Draft]],
        replaced: Collection[str] = (),
        base_manifest: Manifest | None = None,
        load: Load | None = None,
        retained: Collection[tuple[str, str]] = (),
    ) -> bool:
        """Commit draft partitions atomically; see :meth:`CommitLog.commit`.

        ``retained`` lists the folders and files to keep from the replaced partitions.
        """
        # Mark first: an interrupted commit has an unknown outcome, so its files must be kept.
        for name, draft in added:
            draft.committed.add(name)
        folders = [*retained, *((name, draft.folders[name]) for name, draft in added)]
        if self.log.commit(folders, replaced, base_manifest, load):
            return True
        for name, draft in added:
            draft.committed.remove(name)
        return False

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        """Append ``df`` unless ``load`` has already been committed."""
        if not self.log.latest().holds(load):
            with self.draft(df) as batch:
                self.commit(batch.parts(), load=load)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable | None = None,
        shuffle: bool = True,
        load: Load | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, or the whole table by default."""
        names = None if partitions is None else set(map(str, partitions))
        with self.draft(df, shuffle) as batch:
            for manifest in self.attempts(load):
                replaced = manifest.partitions if names is None else names
                if self.commit(batch.parts(), replaced, manifest, load):
                    return

    def merge(self, batch: Draft, rule: MergeRule, load: Load | None = None) -> None:
        """Merge a batch into the table's matching partitions using ``rule``.

        New partitions are committed as staged, and partitions absent from the batch are not read.
        In the rest, a keyed rule rewrites only the files that contain one of the batch's keys, so
        the cost scales with the size of the change. If a concurrent writer changes an affected
        partition first, the merge is retried against the new version.
        """
        if not batch.folders and not load:
            return
        for manifest in self.attempts(load):
            common_partitions = batch.folders.keys() & manifest.partitions.keys()
            new_df = self.read_draft(batch, common_partitions)
            affected, retained = self._affected(
                common_partitions, manifest, new_df, rule.key
            )
            if not affected:
                committed = self.commit(batch.parts(), (), manifest, load)
            else:
                appended = batch.parts(without=() if rule.keeps_new else affected)
                replaced = () if rule.keeps_stored else affected
                stored_df = self._scan(
                    path for paths in affected.values() for path in paths
                )
                merged_df = rule.write(stored_df, self.read_draft(batch, affected))
                with self.draft(
                    merged_df, shuffle=len(affected) > _FEW_PARTITIONS
                ) as draft:
                    committed = self.commit(
                        draft.parts() + appended, replaced, manifest, load, retained
                    )
            if committed:
                return

    def rewrite(
        self,
        partitions: Iterable,
        transform: Callable[[DataFrame], DataFrame],
        load: Load | None = None,
        holding: Lookup | None = None,
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows.

        If ``holding`` is given, only files that contain one of its keys are rewritten.
        """
        names = set(map(str, partitions))
        if not names:
            return
        for manifest in self.attempts(load):
            affected, retained = {
                name: manifest.partitions.get(name, []) for name in names
            }, []
            if holding:
                common_partitions = names & manifest.partitions.keys()
                affected, retained = self._affected(
                    common_partitions, manifest, holding.rows, holding.key
                )
            stored_df = self._scan(
                path for paths in affected.values() for path in paths
            )
            with self.draft(transform(stored_df)) as draft:
                if self.commit(draft.parts(), affected, manifest, load, retained):
                    return

    def remove(
        self, keys: Lookup, unless: Column, partitions: Iterable | None = None
    ) -> None:
        """Delete rows that match ``keys`` but not ``unless``, rewriting only their partitions."""

        def drop_matches(df: DataFrame) -> DataFrame:
            return df.filter(unless).unionByName(
                keys.join_to(df.filter(~unless), "left_anti")
            )

        if self.log.latest().partitions:
            matched_df = keys.join_to(
                self.read(partitions).filter(~unless), "left_semi"
            )
            self.rewrite(self.partitions_of(matched_df), drop_matches)

    def compact(self, max_folders: int = 1) -> None:
        """Compact partitions that are fragmented across more than ``max_folders`` folders."""
        fragmented_partitions = (
            name
            for name, paths in self.log.latest().partitions.items()
            if len({path.partition("/part=")[0] for path in paths}) > max_folders
        )
        self.rewrite(fragmented_partitions, lambda df: df)

    def attempts(self, load: Load | None = None) -> Iterator[Manifest]:
        """Yield the latest manifest for each commit attempt until ``load`` is committed.

        An attempt fails only when another writer succeeds, so some writer always makes progress.
        """
        while not (manifest := self.log.latest()).holds(load):
            yield manifest

    def superseded_folders(self) -> list[str]:
        """List folders and files used only by older versions, to expire once those have no readers."""
        latest = self.log.latest()
        history = (
            self.log.at(version).partitions for version in range(1, latest.version)
        )
        live_files, superseded = self._files_of(latest.partitions, latest), set()
        for path in {
            path
            for partitions in history
            for paths in partitions.values()
            for path in paths
        }:
            data_files = self._files_in(path)
            superseded |= data_files - live_files if data_files & live_files else {path}
        top_level_paths = (
            path for path in superseded if path.rpartition("/")[0] not in superseded
        )
        return sorted(f"{self.uri}/{path}" for path in top_level_paths)

    def _affected(
        self,
        partitions: set[str],
        manifest: Manifest,
        new_df: DataFrame,
        key: Collection[str],
    ) -> tuple[dict[str, list[str]], list[tuple[str, str]]]:
        """Return the paths a merge must rewrite and the paths to retain, by affected partition.

        Only the key columns are scanned, and one row per affected file is collected to the driver.
        """
        if not (key and partitions):
            return {name: manifest.partitions[name] for name in partitions}, []
        location_exprs = (
            f"string({self._partition_by}) AS part",
            "_metadata.file_name AS file",
        )
        stored_df = self.read(partitions, manifest).selectExpr(
            f"struct({', '.join(key)}) AS key", *location_exprs
        )
        keys_df = new_df.selectExpr(f"struct({', '.join(key)}) AS key")
        matches = set(
            stored_df.join(keys_df, "key", "left_semi").drop("key").distinct().collect()
        )

        affected = {name: [] for name, _ in matches}
        retained = []
        for name in affected:
            for path in manifest.partitions[name]:
                data_files = self._files_in(path)
                to_rewrite = {
                    file
                    for file in data_files
                    if (name, file.rpartition("/")[2]) in matches
                }
                affected[name] += to_rewrite
                retained += (
                    (name, entry)
                    for entry in sorted(
                        data_files - to_rewrite if to_rewrite else [path]
                    )
                )
        return affected, retained

    def _files_of(self, partitions: Iterable[str], at: Manifest) -> set[str]:
        paths = (path for name in partitions for path in at.partitions.get(name, ()))
        return set().union(*map(self._files_in, paths))

    def _files_in(self, path: str) -> set[str]:
        if path.endswith(".parquet"):
            return {path}
        names = files.list_names(f"{self.uri}/{path}")
        return {f"{path}/{name}" for name in names if name.endswith(".parquet")}

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        uris = [f"{self.uri}/{folder}" for folder in folders]
        if uris:
            return self.spark.read.schema(to_ddl(self.columns)).parquet(*uris)
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
