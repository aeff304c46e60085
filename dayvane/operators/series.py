"""Skew-safe window functions and gaps-and-islands operations on per-station time series.

A series has at most one row per ``station_id`` and position, an integer number of hours or days.
It is split into buckets (``slice_no``) of ``SLICE`` positions, and windows are partitioned by
bucket. This spreads even the longest series over many tasks, and only rows at bucket boundaries
need special handling.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, when

SLICE = 2048


def with_bounded_window(
    series: DataFrame,
    position: str,
    columns: Callable[[WindowSpec], dict[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window ``columns`` that look at most ``before`` positions back and ``after`` ahead.

    Rows near a boundary are replicated into the adjacent bucket. Outside these bounds a ``lag`` or
    ``lead`` may or may not find a row, so callers must check the distance to the returned row.
    """
    buckets_sql = f"sequence({_bucket_expr(f'{position} - {after}')}, {_bucket_expr(f'{position} + {before}')})"
    window = Window.partitionBy("station_id", "slice_no").orderBy(position)
    return (
        series.selectExpr("*", f"explode({buckets_sql}) AS slice_no")
        .withColumns(columns(window))
        .filter(f"slice_no = {_bucket_expr(position)}")
        .drop("slice_no")
    )


def find_consecutive_runs(
    series: DataFrame,
    position: str,
    max_step: int,
    min_rows: int,
    same: Sequence[str] = (),
    least: Sequence[str] = (),
) -> DataFrame:
    """Find maximal runs of consecutive rows at most ``max_step`` apart with equal ``same`` columns.

    Returns ``station_id``, ``same``, ``first``, ``last``, ``n_rows`` and the minimum of each
    column in ``least``, for runs of at least ``min_rows`` rows. Runs are found within each bucket
    first; only those near a boundary are then merged across the station's buckets.
    """
    points_df = series.selectExpr(
        "*",
        f"{position} AS first",
        f"{position} AS last",
        f"{_bucket_expr(position)} AS slice_no",
    )
    min_aggs = [F.min(name).alias(name) for name in least]
    bucket_runs_df = merge_intervals(
        points_df, "slice_no", max_step, same, [count("*").alias("n_rows"), *min_aggs]
    )

    at_boundary = (
        f"{_bucket_expr(f'first - {max_step}')} != {_bucket_expr(f'last + {max_step}')}"
    )
    candidates_df = bucket_runs_df.filter(
        f"n_rows >= {min_rows} OR {at_boundary}"
    ).selectExpr("*", f"if({at_boundary}, NULL, slice_no) AS scope")
    # Never merge runs from the same bucket: the row separating them may have been filtered out.
    totals = [F.sum("n_rows").alias("n_rows"), *min_aggs]
    merged_df = merge_intervals(
        candidates_df, "scope", max_step, same, totals, differing=["slice_no"]
    )
    return merged_df.filter(f"n_rows >= {min_rows}").drop("scope")


def merge_intervals(
    spans: DataFrame,
    scope: str,
    max_step: int,
    same: Sequence[str] = (),
    totals: Sequence[Column] = (),
    differing: Sequence[str] = (),
) -> DataFrame:
    """Merge overlapping or nearby ``[first, last]`` intervals within each station and ``scope``.

    An interval is merged with the preceding ones if it starts at most ``max_step`` after they end,
    matches the previous interval on every ``same`` column and differs on every ``differing`` one.
    """
    window = Window.partitionBy("station_id", scope).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    should_merge = col("first") - max_previous_end <= max_step
    for name in same:
        should_merge &= lag(name).over(window) == col(name)
    for name in differing:
        should_merge &= lag(name).over(window) != col(name)
    return (
        spans.withColumn("opens", when(should_merge, 0).otherwise(1))
        .withColumn("span_no", F.sum("opens").over(window))
        .groupBy("station_id", scope, "span_no", *same)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *totals)
        .drop("span_no")
    )


def find_gaps(spans: DataFrame, max_step: int) -> DataFrame:
    """Find gaps larger than ``max_step`` between a station's disjoint intervals.

    Returns ``station_id``, ``before`` (the ``last`` of one interval) and ``after`` (the ``first``
    of the next). Only the first and last intervals of each bucket are compared across buckets.
    """
    bucket_window = Window.partitionBy("station_id", "slice_no").orderBy("first")
    boundary_window = Window.partitionBy("station_id", "scope").orderBy("first")
    neighbour_cols = {
        "before": lag("last").over(bucket_window),
        "following": lead("first").over(bucket_window),
    }
    at_boundary = "before IS NULL OR following IS NULL"
    return (
        spans.selectExpr(
            "station_id", "first", "last", f"{_bucket_expr('first')} AS slice_no"
        )
        .withColumns(neighbour_cols)
        .filter(f"first - before > {max_step} OR {at_boundary}")
        .selectExpr("*", f"if({at_boundary}, NULL, slice_no) AS scope")
        .withColumn("before", coalesce("before", lag("last").over(boundary_window)))
        .filter(f"first - before > {max_step}")
        .selectExpr("station_id", "before", "first AS after")
    )


def _bucket_expr(position: str) -> str:
    return f"floor(({position}) / {SLICE})"
