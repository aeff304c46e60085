"""Look up the corpus-wide count of every key in each block of documents.

This is a grouped sum joined back to its input, for more keys than could be broadcast or shuffled
as rows. Counts are pre-aggregated per block, so even a key that is in every document produces only
one record per block. Responses carry the totals in request order, without the keys.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from dayvane.functions.tally import WriteMetrics
from dayvane.llm.arrays import hash_bucket
from dayvane.llm.packets import (
    PACKET_SCHEMA,
    Routing,
    choose_shard_count,
    decode,
    stable_argsort,
    deserialize_packets,
)
from dayvane.sources.scratch import materialize, releasing_shuffles, temporary_copy

KEYS_PER_SHARD = 1_500_000

_ADDRESS_COLUMNS = ("block", "slot")


def with_corpus_counts(
    blocks: DataFrame,
    count_keys: Callable[[dict], tuple[np.ndarray, np.ndarray]],
    finalize: Callable[[dict, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``finalize(block, keys, totals)`` to each row of ``blocks`` and materialize the result.

    ``count_keys(block)`` returns a block's distinct 64-bit keys in order, and their local counts.
    It is called twice and must be deterministic. ``blocks`` needs an ``n_keys`` column, which may
    be an estimate. The blocks are materialized first, so that a retried task reads the same block.
    """
    spark = blocks.sparkSession
    metrics = WriteMetrics(n_blocks="count(*)", n_keys="sum(n_keys)")
    blocks_with_id = metrics.over(
        blocks.withColumn("block", monotonically_increasing_id())
    )

    with releasing_shuffles(spark), temporary_copy(blocks_with_id, "blocks") as staged:
        n_shards = choose_shard_count(spark, metrics["n_keys"], KEYS_PER_SHARD)

        def assign_shards(keys: np.ndarray) -> np.ndarray:
            return hash_bucket(keys, n_shards)

        to_shards = Routing(
            lambda table: assign_shards(table["key"].to_numpy()),
            n_shards,
            _ADDRESS_COLUMNS,
        )
        to_blocks = Routing(
            lambda table: table["block"].to_numpy(),
            metrics["n_blocks"],
            _ADDRESS_COLUMNS,
        )

        def build_requests(block: dict) -> pa.Table:
            keys, counts = count_keys(block)
            order = stable_argsort(assign_shards(keys))
            block_ids = np.full(len(keys), block["block"])
            slots = np.arange(len(keys), dtype=np.int32)
            local_counts = counts[order].astype(np.int32)
            return pa.table(
                {
                    "block": block_ids,
                    "slot": slots,
                    "key": keys[order],
                    "count": local_counts,
                }
            )

        def pack_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
            return to_shards.pack(map(build_requests, rows))

        def sum_counts(packets: pa.Table) -> pa.Table:
            requests = deserialize_packets(packets)
            codes, keys = pd.factorize(requests["key"].to_numpy())
            totals = np.zeros(len(keys), np.int64)
            np.add.at(totals, codes, requests["count"].to_numpy().astype(np.int64))
            response = requests.select(_ADDRESS_COLUMNS).append_column(
                "total", pa.array(totals[codes])
            )
            return pa.Table.from_batches(to_blocks.pack([response]))

        def finalize_block(rows: pa.Table, packets: pa.Table) -> pa.Table:
            (block,) = rows.to_pylist()
            keys = count_keys(block)[0]
            totals = np.zeros(len(keys), np.int64)
            order = stable_argsort(assign_shards(keys))
            for response in map(decode, packets["packet"].to_pylist()):
                totals[order[response["slot"].to_numpy()]] = response[
                    "total"
                ].to_numpy()
            pa.default_memory_pool().release_unused()
            return finalize(block, keys, totals)

        responses = to_shards.deliver(
            staged.mapInArrow(pack_requests, PACKET_SCHEMA)
        ).applyInArrow(sum_counts, PACKET_SCHEMA)
        cogrouped = staged.groupBy("block").cogroup(to_blocks.deliver(responses))
        return materialize(cogrouped.applyInArrow(finalize_block, schema), "answered")
