"""Start streaming queries that load micro-batches into stored tables."""

import json
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dayvane.sources import files
from dayvane.sources.datasets import Dataset
from dayvane.sources.scratch import qualify_path
from dayvane.tables.commits import Load
from dayvane.tables.stored import StoredTable

# Compact a partition once it is fragmented across more than this many folders.
MAX_FOLDERS = 16


def start(
    name: str,
    dataset: Dataset,
    landing: str,
    target: str,
    tables: Sequence[StoredTable],
    load_batch: Callable[[DataFrame, Load], None],
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``load_batch`` with a load ID that is stable across replays.

    The batch is a plain scan of the new files, so column pruning applies to each step. A batch is
    complete once its load is committed to the last of ``tables``. Each batch's files are logged
    under ``target``, so a stream that loses its checkpoint skips only the files of complete batches.

    With an ``interval`` such as '5 minutes', the stream runs indefinitely. Without one, it
    processes the available files and stops, which suits scheduled jobs.
    """
    spark = tables[-1].spark
    target = qualify_path(spark, target)
    checkpoint_dir = f"{target}/_checkpoints/{name}"
    batch_log_dir = f"{target}/_batches/{name}"
    processed_files: dict[str, set[tuple]] = {}

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(files.read_text(f"{checkpoint_dir}/metadata"))["id"]
        load = Load(f"{name}-{stream_id}", batch_id)
        if load.name not in processed_files:
            processed_files[load.name] = _get_processed_files(
                batch_log_dir, tables[-1], other_than=load.name
            )
        pending = sorted(
            set(map(tuple, files_df.distinct().collect())) - processed_files[load.name]
        )
        if pending and not tables[-1].log.latest().holds(load):
            files.write_text(
                f"{batch_log_dir}/{load.name}/{batch_id}", json.dumps(pending)
            )
            load_batch(
                dataset.read_files(spark, [unquote(path) for path, _ in pending]), load
            )
            for table in tables:
                table.compact(MAX_FOLDERS)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        dataset.stream(spark, landing, max_files)
        .selectExpr(
            "_metadata.file_path", "unix_millis(_metadata.file_modification_time)"
        )
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def _get_processed_files(
    batch_log_dir: str, table: StoredTable, other_than: str
) -> set[tuple]:
    """Return the path and modification time of each file loaded under another checkpoint."""
    manifest = table.log.latest()
    return {
        tuple(file)
        for stream_name in set(files.list_names(batch_log_dir)) - {other_than}
        for batch_id in filter(
            str.isdigit, files.list_names(f"{batch_log_dir}/{stream_name}")
        )
        if manifest.holds(Load(stream_name, int(batch_id)))
        for file in json.loads(
            files.read_text(f"{batch_log_dir}/{stream_name}/{batch_id}")
        )
    }
