"""Spans of a text, each a struct of ``start`` and exclusive ``end``, in built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    call_function,
    col,
    collect_list,
    floor,
    lead,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    transform,
    when,
)


def bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once and not for every element of an array."""
    return transform(array(value), lambda computed: use(computed))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each element of a non-empty array with all before it, in ``n log n`` steps."""

    def double_reach(so_far: Column, power: Column) -> Column:
        reach = call_function("shiftleft", lit(1), power)
        return transform(
            so_far,
            lambda x, i: when(i < reach, x).otherwise(combine(so_far[i - reach], x)),
        )

    def all_steps(start: Column) -> Column:
        powers = sequence(lit(0), floor(log2(size(start))).cast("int"))
        return aggregate(powers, start, double_reach)

    return bind_once(values, all_steps)


def merge_spans(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per key, ``spans``: the maximal runs that the rows' ``start`` and ``end`` cover, in order."""
    in_order = Window.partitionBy(*key).orderBy("start")
    first = Window.unboundedPreceding
    reached = F.max("end").over(in_order.rowsBetween(first, Window.currentRow))
    reached_before = F.max("end").over(in_order.rowsBetween(first, -1))
    edges = rows.select(
        *key,
        when(col("start") <= reached_before, None)
        .otherwise(col("start"))
        .alias("start"),
        when(lead("start").over(in_order) <= reached, None)
        .otherwise(reached)
        .alias("end"),
    )
    starts, ends = (
        sort_array(collect_list(edge)).alias(edge) for edge in ("start", "end")
    )
    runs = edges.dropna("all", subset=["start", "end"]).groupBy(*key).agg(starts, ends)
    return runs.select(*key, arrays_zip("start", "end").alias("spans"))


def total_length(spans: Column) -> Column:
    nothing = lit(0).cast("long")
    return aggregate(
        spans, nothing, lambda total, span: total + span["end"] - span["start"]
    )
