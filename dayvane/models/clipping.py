"""Monthly temperature baselines with outliers removed by iterative sigma clipping.

Clipping only trims a group's two tails, so it can run on a histogram. Ordinary values each get a
bin and extreme values share logarithmic bins, keeping a group under 5,000 bins regardless of its
report count. A single scan then serves all passes. A group is rebinned, from the values within its
bounds, only when a clipping bound falls inside a shared bin.

Bounds use integer arithmetic, so a value exactly on the threshold is never misclassified.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from dayvane.operators.lookup import Lookup
from dayvane.operators.summary import filter_valid_dates
from dayvane.sources.scratch import materialize

_GROUP_KEY = ["station_id", "month"]
_BIN_EXPR = "if(abs(value) < 2048, value, sign(value) * (2048 + floor(16 * log2(abs(value))))) AS bin"

_STATE_SCHEMA = pa.schema(
    {
        "station_id": pa.string(),
        "month": pa.int32(),
        "n_values": pa.int64(),
        "n_kept": pa.int64(),
        "n_rounds": pa.int32(),
        "mean_temperature": pa.float64(),
        "stddev_temperature": pa.float64(),
        "low": pa.int64(),
        "high": pa.int64(),
    }
)


def clipped_baselines(
    reports: DataFrame, sigmas: int = 3, max_passes: int = 10
) -> DataFrame:
    """Return the sigma-clipped mean and standard deviation per station and calendar month.

    Each pass removes all values more than ``sigmas`` population standard deviations from the mean.
    ``n_rounds`` counts the passes that removed at least one value.
    """
    values = filter_valid_dates(
        reports.where("air_temperature IS NOT NULL")
    ).selectExpr(*_GROUP_KEY, "bigint(air_temperature) AS value")
    pending = values.selectExpr("*", "bigint(NULL) AS n_values", "0 AS n_rounds")
    completed = []
    while True:
        state = materialize(
            _clip(_build_histograms(pending), sigmas, max_passes), "clipping"
        )
        completed.append(state.where("low IS NULL").drop("low", "high"))
        to_rebin = state.where("low IS NOT NULL").select(
            *_GROUP_KEY, "n_values", "n_rounds", "low", "high"
        )
        if to_rebin.isEmpty():
            return reduce(DataFrame.unionByName, completed)
        pending = (
            Lookup(to_rebin, _GROUP_KEY)
            .join_to(values)
            .where("value BETWEEN low AND high")
        )


def _build_histograms(values: DataFrame) -> DataFrame:
    group_cols = [*_GROUP_KEY, "n_values", "n_rounds"]
    bins = values.groupBy(*group_cols, expr(_BIN_EXPR)).agg(
        expr("min(value) AS least"),
        expr("max(value) AS greatest"),
        expr("count(*) AS n"),
        expr("sum(value) AS total"),
        expr("sum(CAST(value * value AS decimal(28,0))) AS squares"),
    )
    return bins.groupBy(*group_cols).agg(
        expr("sum(n) AS n"),
        expr("sum(total) AS total"),
        expr("sum(squares) AS squares"),
        expr(
            "sort_array(collect_list(struct(least, greatest, n, total, squares))) AS bins"
        ),
    )


def _clip(histograms: DataFrame, sigmas: int, max_passes: int) -> DataFrame:
    def clip_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = zip(batch.drop_columns("bins").to_pylist(), batch["bins"])
            states = [
                _clip_group(group, bins, sigmas, max_passes) for group, bins in groups
            ]
            yield pa.RecordBatch.from_pylist(states, _STATE_SCHEMA)

    return histograms.mapInArrow(clip_partition, from_arrow_schema(_STATE_SCHEMA))


def _clip_group(group: dict, bins: pa.ListScalar, sigmas: int, max_passes: int) -> dict:
    """Clip whole bins from both tails. If a bound splits a bin, return ``low`` and ``high`` early."""
    n = group["n"]
    total = group["total"]
    sum_sq = int(group["squares"])
    state = group | {"n_values": group["n_values"] or n}
    bin_min, bin_max = (
        bins.values.field(name).to_numpy() for name in ("least", "greatest")
    )
    start, stop = 0, len(bins)
    while state["n_rounds"] < max_passes:
        scaled_margin = math.isqrt(sigmas**2 * (n * sum_sq - total**2))
        low = max(-((scaled_margin - total) // n), int(bin_min[start]))
        high = min((total + scaled_margin) // n, int(bin_max[stop - 1]))
        if (low, high) == (bin_min[start], bin_max[stop - 1]):
            break
        state["n_rounds"] += 1
        new_start = bin_max.searchsorted(low)
        new_stop = bin_min.searchsorted(high, "right")
        if bin_min[new_start] < low or bin_max[new_stop - 1] > high:
            return state | {"low": low, "high": high}
        for index in (*range(start, new_start), *range(new_stop, stop)):
            removed = bins[index].as_py()
            n = n - removed["n"]
            total = total - removed["total"]
            sum_sq = sum_sq - int(removed["squares"])
        start, stop = new_start, new_stop
    stddev = math.sqrt(n * sum_sq - total**2) / n
    return state | {
        "n_kept": n,
        "mean_temperature": total / n,
        "stddev_temperature": stddev,
    }
