"""Shuffle billions of tiny records as compressed packets, one Spark row per packet.

Storing a record of a few bytes as its own row costs several times its size. Tasks therefore batch
records by destination and serialize each batch as a Parquet binary value for Spark to shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData, SparkSession

from dayvane.llm.arrays import hash_bucket, run_offsets

PACKET_SCHEMA = "route long, packet binary"
BUFFER_BYTES = 24 << 20
FAN_OUT = 1024


def choose_shard_count(spark: SparkSession, size: int, size_per_shard: int) -> int:
    """Return a shard count that fits each shard in task memory and keeps every core busy."""
    return max(
        math.ceil(size / size_per_shard), 2 * spark.sparkContext.defaultParallelism
    )


def encode(records: pa.Table, ascending: Iterable[str] = ()) -> bytes:
    """Compress a table of integer and binary columns, delta-encoding the ``ascending`` ones."""
    integer_columns = [
        field.name for field in records.schema if pa.types.is_integer(field.type)
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        records,
        sink,
        column_encoding=dict.fromkeys(records.column_names, "DELTA_LENGTH_BYTE_ARRAY")
        | dict.fromkeys(integer_columns, "BYTE_STREAM_SPLIT")
        | dict.fromkeys(ascending, "DELTA_BINARY_PACKED"),
        compression="zstd",
        compression_level=3,
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def decode(packet: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(packet)).read(use_threads=False)


def deserialize_packets(packets: pa.Table) -> pa.Table:
    """Decode one or more packets into a single table."""
    return pa.concat_tables(
        decode(packet.as_py()) for packet in packets["packet"]
    ).combine_chunks()


@dataclass(frozen=True)
class Routing:
    """Routes records to approximately ``n_destinations`` shuffle destinations.

    ``destination`` maps each record of a table to a 64-bit key. ``combine`` optionally reduces a
    table before the shuffle. A buffer is split into at most about ``FAN_OUT`` packets to keep them
    large enough to compress; reaching more destinations takes additional shuffle hops.
    """

    destination: Callable[[pa.Table], np.ndarray]
    n_destinations: int
    ascending: tuple[str, ...] = ()
    combine: Callable[[pa.Table], pa.Table] | None = None

    def pack(
        self, tables: Iterable[pa.Table], hop: int = 1
    ) -> Iterator[pa.RecordBatch]:
        """Serialize records into ``PACKET_SCHEMA`` rows. Runs inside a task."""
        for records in _buffer_tables(tables):
            records = self.combine(records) if self.combine else records
            routes = self.destination(records)
            if not self._arrives(hop):
                routes = hash_bucket(routes, FAN_OUT**hop)
            order = stable_argsort(routes)
            offsets = run_offsets(routes[order])
            groups = (
                records.take(order[start:end]) for start, end in pairwise(offsets)
            )
            packets = [encode(group, self.ascending) for group in groups]
            yield pa.record_batch(
                {"route": routes[order[offsets[:-1]]], "packet": packets}
            )

    def deliver(self, packets: DataFrame, hop: int = 1) -> GroupedData:
        """Group the packets produced by :meth:`pack` by destination."""
        if self._arrives(hop):
            return packets.groupBy("route")

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = (
                decode(packet.as_py())
                for batch in batches
                for packet in batch["packet"]
            )
            return self.pack(tables, hop + 1)

        return self.deliver(
            packets.groupBy("route").applyInArrow(repack, PACKET_SCHEMA), hop + 1
        )

    def _arrives(self, hop: int) -> bool:
        return FAN_OUT**hop >= self.n_destinations


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort non-negative integers in their narrowest dtype, which often enables radix sort."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def _buffer_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    pending, n_bytes = [], 0
    for table in filter(len, tables):
        pending.append(table)
        n_bytes += table.nbytes
        if n_bytes >= BUFFER_BYTES:
            combined = pa.concat_tables(pending).combine_chunks()
            pending = []
            n_bytes = 0
            yield combined
    if pending:
        yield pa.concat_tables(pending).combine_chunks()
