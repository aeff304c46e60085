"""Rules for merging new (source) rows into stored (target) rows.

Keys are unique on both sides, so merges cannot be skewed. Most rules use anti joins, which need
only the other side's key columns and which Spark runs as broadcast joins if that side is small.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, expr, lit, row_number, when

from dayvane.functions.measures import has_valid_id_length
from dayvane.schema import DAILY_KEY


@dataclass(frozen=True)
class MergeRule:
    """A merge strategy, defined by the minimal set of rows it must write.

    The result is the union of ``write(target, source)`` and the side that the rule keeps in full,
    whose files are not rewritten. A rule with a ``key`` only changes target rows that match a
    source key, and receives only the files containing those rows.
    """

    write: Callable[[DataFrame, DataFrame], DataFrame]
    key: Sequence[str] = ()
    keeps_stored: bool = False
    keeps_new: bool = False


def upsert(key: Sequence[str] = DAILY_KEY) -> MergeRule:
    """Return a rule that overwrites matched rows, even with nulls, and inserts unmatched rows."""
    return MergeRule(
        lambda target, source: null_safe_anti_join(target, source, key),
        key,
        keeps_new=True,
    )


def insert_if_absent(key: Iterable[str] = DAILY_KEY) -> MergeRule:
    """Return a rule that inserts only rows with new keys and leaves target rows unchanged."""
    return MergeRule(
        lambda target, source: null_safe_anti_join(source, target, key),
        keeps_stored=True,
    )


def upsert_unless_older(*rank_cols: str) -> MergeRule:
    """Return an upsert that keeps target rows with greater ``rank_cols``. Nulls rank lowest."""

    def merge_latest(target: DataFrame, source: DataFrame) -> DataFrame:
        combined_df = source.withColumn("is_new", lit(True)).unionByName(
            target, allowMissingColumns=True
        )
        return deduplicate_by_rank(combined_df, *rank_cols, "is_new")

    return MergeRule(merge_latest, DAILY_KEY)


def deduplicate_by_rank(df: DataFrame, *rank_cols: str) -> DataFrame:
    """Keep the row with the greatest ``rank_cols`` for each station-day. Nulls rank lowest."""
    window = Window.partitionBy(*DAILY_KEY).orderBy(*map(desc_nulls_last, rank_cols))
    return (
        df.withColumn("place", row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def find_invalid_keys(df: DataFrame) -> DataFrame:
    """Return keys that violate a daily table constraint, with ``fault`` naming the violation."""
    fault = (
        when(expr("station_id IS NULL OR date IS NULL"), "null_key")
        .when(~has_valid_id_length(), "station")
        .when(col("count") > 1, "repeated_key")
    )
    key_counts_df = df.groupBy(*DAILY_KEY).count()
    return key_counts_df.select(*DAILY_KEY, fault.alias("fault")).filter(
        "fault IS NOT NULL"
    )


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, key: Iterable[str]
) -> DataFrame:
    """Return rows of ``left`` with no matching key in ``right``, treating nulls as equal."""
    join_condition = " AND ".join(f"own.{name} <=> other.{name}" for name in key)
    return left.alias("own").join(
        right.alias("other"), expr(join_condition), "left_anti"
    )
