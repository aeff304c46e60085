"""Join strings to their matching prefixes with a sort-merge range join.

In sorted order, the strings with a given prefix form an interval, and any two such intervals are
nested or disjoint. A single sweep over all endpoints and strings therefore finds every match: it
pushes a prefix when its interval opens, pops it when it closes, and emits the stack at each string.
"""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_first,
    bit_xor,
    call_function,
    col,
    expr,
    floor,
    from_json,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from dayvane.sources.scratch import materialize

_WORD_BITS = 64


def join_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a unique ``point_id`` and a ``stack`` of matches to ``points`` (``key``, ``row``).

    ``prefixes`` has a unique ``key`` and a low-cardinality ``label``. The stack holds the
    ``length`` and ``label`` of each prefix of the point's key, shortest first. Neither side is
    broadcast or replicated, and any number of points may have the same key.

    All prefixes on a stack differ in length. The sweep can therefore store it as a bitset with one
    bit per distinct (length, label) pair, and push and pop with XOR.
    """
    frame = struct(length("key").alias("length"), "label")
    distinct_frames = sorted(
        row[0] for row in prefixes.select(frame).distinct().collect()
    )
    frames = from_json(
        lit(json.dumps([row.asDict() for row in distinct_frames])),
        "array<struct<length: int, label: string>>",
    )
    bitset_columns = [
        f"bits_{n}" for n in range(len(distinct_frames) // _WORD_BITS + 1)
    ]

    bit = (array_position(frames, frame) - 1).cast("int")
    # UTF-8 never contains the byte 0xFF, so an interval closes after all strings with its prefix.
    endpoints = prefixes.select(
        expr("explode(array(binary(key), concat(binary(key), X'FF'))) AS position"),
        lit(False).alias("is_point"),
        *(
            when(_word_index(bit) == n, _bit_mask(bit)).alias(name)
            for n, name in enumerate(bitset_columns)
        ),
    )
    point_events = points.selectExpr(
        "binary(key) AS position", "true AS is_point", "row"
    )
    swept = _cumulative_xor(
        endpoints.unionByName(point_events, allowMissingColumns=True), bitset_columns
    )

    bits = array(*bitset_columns)
    stack = F.filter(
        frames, lambda _, n: bits[_word_index(n)].bitwiseAND(_bit_mask(n)) != 0
    )
    key = col("position").cast("string").alias("key")
    return swept.filter("is_point").select("point_id", key, "row", stack.alias("stack"))


def _cumulative_xor(events: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ``columns`` with their cumulative XOR over all events in sorted order.

    Each task scans one range partition, starting from the combined XOR of the preceding partitions.
    """
    partitioned = events.repartitionByRange("position", "is_point", xxhash64("row"))
    id_columns = {
        "stretch": spark_partition_id(),
        "point_id": monotonically_increasing_id(),
    }
    materialized = materialize(partitioned.withColumns(id_columns), "stretches")

    preceding_window = Window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_xors = materialized.groupBy("stretch").agg(
        *(bit_xor(name).alias(name) for name in columns)
    )
    initial_states = partition_xors.withColumns(
        {name: bit_xor(name).over(preceding_window) for name in columns}
    )

    running_window = (
        Window.partitionBy("stretch")
        .orderBy(asc_nulls_first("position"), "is_point")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return materialized.unionByName(
        initial_states, allowMissingColumns=True
    ).withColumns({name: bit_xor(name).over(running_window) for name in columns})


def _word_index(bit: Column) -> Column:
    return floor(bit / _WORD_BITS).cast("int")


def _bit_mask(bit: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), bit % _WORD_BITS)
