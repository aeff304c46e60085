"""Detect and merge station ids that hold the same station's data, such as after a renumbering.

Two stations *match* on a date if their rows are equal in all signature columns, and are *linked*
if they match on enough dates. A self-join on the signature would produce every pair of equal rows,
so a single hot signature would make it quadratic in the number of stations. This module computes
the exact result without that join:

1. Each signature shared by multiple stations is assigned a *token*; all other rows are dropped.
2. Stations with identical token sets are collapsed into one weighted *unit*, so exact duplicates
   add no comparisons.
3. *Rare* tokens, which occur in few units, generate candidate pairs directly.
4. Links from *frequent* tokens are counted in tiles of bounded size. Each tile returns only a link
   count per unit and one edge to preserve connectivity, never the full set of pairs.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
)

from dayvane.operators.components import (
    connected_components,
    local_connected_components,
)
from dayvane.operators.lookup import Lookup
from dayvane.schema import DAILY_VALUES
from dayvane.sources.scratch import materialize

SIGNATURE_COLUMNS = [
    "date",
    "n_records",
    "air_temperature_avg",
    "air_temperature_min",
    "air_temperature_max",
    "wind_speed_avg",
]

MAX_RARE_TOKEN_FREQUENCY = 16
UNITS_PER_BLOCK = 256

_TOKENS_PER_PRODUCT = 4096


def find_duplicate_groups(weather: DataFrame, min_dates: int = 5) -> DataFrame:
    """Return each linked station with its group id (smallest member id), size and link count."""
    stations = materialize(_build_station_tokens(weather, min_dates), "tokens")
    units = stations.groupBy("unit", "tokens").agg(
        count("*").alias("weight"), F.min("station_id").alias("least_id")
    )
    links = materialize(_find_links(units, min_dates), "links")

    cross_unit_counts = links.groupBy("unit").agg(F.sum("n_links").alias("n_outer"))
    components = connected_components(links.selectExpr("unit AS a", "partner AS b"))
    linked_units = Lookup(
        units.join(cross_unit_counts, "unit", "left")
        .join(components.withColumnRenamed("node", "unit"), "unit", "left")
        .selectExpr(
            "unit",
            "weight",
            "least_id",
            "nvl(component, unit) AS component",
            "weight - 1 + nvl(n_outer, 0) AS n_links",
        )
        .where("n_links > 0"),
        ["unit"],
    )
    groups = linked_units.rows.groupBy("component").agg(
        F.min("least_id").alias("group_id"), F.sum("weight").alias("group_size")
    )
    members = linked_units.join_to(stations.select("station_id", "unit"))
    grouped = Lookup(groups, ["component"]).join_to(members)
    return grouped.select("station_id", "group_id", "group_size", "n_links")


def merge_duplicate_series(weather: DataFrame, min_dates: int = 5) -> DataFrame:
    """Merge each group of duplicate stations into a single daily series under the group id.

    Rows are deduplicated by group and date, keeping the one with the most reports and breaking
    ties by smallest station id. ``source_id`` holds each row's original station id.
    """
    groups = find_duplicate_groups(weather, min_dates).select("station_id", "group_id")
    members = Lookup(groups, ["station_id"])
    window = Window.partitionBy("group_id", "date").orderBy(
        desc("n_records"), "station_id"
    )
    ranked = members.join_to(weather).withColumn("place", row_number().over(window))
    output_cols = ["date", *DAILY_VALUES, "station_id AS source_id"]
    unmatched = members.join_to(weather, "left_anti").selectExpr(
        "station_id", *output_cols
    )
    return unmatched.unionByName(
        ranked.where("place = 1").selectExpr("group_id AS station_id", *output_cols)
    )


def _build_station_tokens(weather: DataFrame, min_dates: int) -> DataFrame:
    """Return stations with at least ``min_dates`` tokens (at most one per date) and a unit hash."""
    signatures = weather.select("station_id", *SIGNATURE_COLUMNS).dropna()
    tokens = (
        signatures.groupBy(*SIGNATURE_COLUMNS)
        .count()
        .where("count > 1")
        .select(*SIGNATURE_COLUMNS, monotonically_increasing_id().alias("token"))
    )
    return (
        Lookup(tokens, SIGNATURE_COLUMNS)
        .join_to(signatures)
        .groupBy("station_id")
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .where(size("tokens") >= min_dates)
        .withColumn("unit", sha2(col("tokens").cast("string"), 256))
    )


def _find_links(units: DataFrame, min_dates: int) -> DataFrame:
    """Return edges from ``unit`` to a ``partner`` in its group, with partial link counts."""
    unit_tokens = units.selectExpr("unit", "weight", "explode(tokens) AS token")
    token_counts = unit_tokens.groupBy("token").count()
    frequent_tokens = Lookup(
        token_counts.where(col("count") > MAX_RARE_TOKEN_FREQUENCY), ["token"]
    )
    pairs = _count_rare_token_matches(frequent_tokens.join_to(unit_tokens, "left_anti"))
    if not frequent_tokens.n_rows:
        return pairs.where(col("n_rare") >= min_dates).drop("n_rare")

    frequent_sets = materialize(
        frequent_tokens.join_to(unit_tokens)
        .groupBy("unit", "weight")
        .agg(expr("sort_array(collect_list(struct(count, token))).token AS tokens")),
        "crowds",
    )
    # Leave pairs linked by frequent tokens alone to the tiled comparison to avoid double counting.
    rare_links = (
        pairs.join(frequent_sets.selectExpr("unit", "tokens AS own"), "unit", "left")
        .join(
            frequent_sets.selectExpr("unit AS partner", "tokens AS other"),
            "partner",
            "left",
        )
        .withColumn(
            "n_crowded", expr("nvl(array_size(array_intersect(own, other)), 0)")
        )
        .where(f"n_crowded < {min_dates} AND n_crowded + n_rare >= {min_dates}")
        .select("unit", "partner", "n_links")
    )
    frequent_links = _find_frequent_token_links(
        frequent_sets.where(size("tokens") >= min_dates), min_dates
    )
    return rare_links.unionByName(frequent_links)


def _count_rare_token_matches(unit_tokens: DataFrame) -> DataFrame:
    """Count each unit pair's shared rare tokens (frequency up to ``MAX_RARE_TOKEN_FREQUENCY``)."""
    return (
        unit_tokens.groupBy("token")
        .agg(collect_list(struct("unit", "weight")).alias("holders"))
        .selectExpr("holders", "explode(holders.unit) AS unit")
        .selectExpr("unit", "inline(holders) AS (partner, n_links)")
        .where("unit != partner")
        .groupBy("unit", "partner", "n_links")
        .agg(count("*").alias("n_rare"))
    )


def with_blocking_key(token_sets: DataFrame, min_dates: int) -> DataFrame:
    """Add a blocking key, ``family``, shared by any two units with ``min_dates`` common tokens.

    Uses prefix filtering, so ``tokens`` must be sorted by ascending frequency. The rarest token
    two such units share cannot be among the last ``min_dates - 1`` of either, so those are skipped.
    """
    prefix_sql = (
        f"CAST(slice(tokens, 1, size(tokens) - {min_dates - 1}) AS array<string>)"
    )
    components = connected_components(
        token_sets.selectExpr("unit AS a", f"explode({prefix_sql}) AS b")
    )
    return token_sets.join(components.toDF("unit", "family"), "unit")


def _find_frequent_token_links(token_sets: DataFrame, min_dates: int) -> DataFrame:
    """Find links among units that share a blocking key, comparing one pair of blocks per tile."""
    keyed_units = with_blocking_key(token_sets, min_dates)
    block_counts = keyed_units.groupBy("family").agg(
        ceil(count("*") / UNITS_PER_BLOCK).alias("n_blocks")
    )
    return (
        Lookup(block_counts, ["family"])
        .join_to(keyed_units)
        .withColumn("block", expr("pmod(xxhash64(unit), n_blocks)"))
        .withColumn("against", expr("explode(sequence(0, n_blocks - 1))"))
        .withColumn(
            "tile", expr("least(block, against) * n_blocks + greatest(block, against)")
        )
        .groupBy("family", "tile")
        .applyInPandas(
            lambda tile: _link_tile(tile, min_dates),
            "unit string, partner string, n_links bigint",
        )
    )


def _link_tile(tile: pd.DataFrame, min_dates: int) -> pd.DataFrame:
    candidate_mask = tile["against"].to_numpy()[:, None] == tile["block"].to_numpy()
    adjacency = candidate_mask & (_count_shared_tokens(tile["tokens"]) >= min_dates)
    np.fill_diagonal(adjacency, False)
    roots = local_connected_components(len(tile), *np.nonzero(adjacency))
    units = tile["unit"].to_numpy()
    n_links = adjacency @ tile["weight"].to_numpy()
    return pd.DataFrame({"unit": units, "partner": units[roots], "n_links": n_links})[
        n_links > 0
    ]


def _count_shared_tokens(token_sets: pd.Series) -> np.ndarray:
    """Count shared tokens per pair of sets as ``incidence @ incidence.T``, in column chunks."""
    rows = np.repeat(np.arange(len(token_sets)), token_sets.map(len))
    _, columns = np.unique(np.concatenate(token_sets.to_list()), return_inverse=True)
    chunk_ids, offsets = np.divmod(columns, _TOKENS_PER_PRODUCT)
    counts = np.zeros((len(token_sets),) * 2, np.float32)
    for chunk_id in range(chunk_ids.max() + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros((len(token_sets), offsets[in_chunk].max() + 1), np.float32)
        incidence[rows[in_chunk], offsets[in_chunk]] = 1
        counts += incidence @ incidence.T
    return counts
