"""A many-to-one join that handles key skew by broadcasting or salting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    expr,
    isnull,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from dayvane.functions.tally import WriteMetrics
from dayvane.sources.scratch import materialize

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 2_000_000

_FIELD_OVERHEAD_BYTES = 24


class Lookup:
    """A materialized lookup table with one or a few ``rows`` per key, and its estimated size.

    Tables up to ``BROADCAST_BYTES`` are broadcast, which avoids shuffling the other side. For
    larger tables both sides are shuffled, and each hot key is salted in proportion to its size.
    """

    def __init__(self, rows: DataFrame, key: list[str]):
        row_size_sql = " + ".join(
            _field_size_sql(name, kind) for name, kind in rows.dtypes
        )
        metrics = WriteMetrics(n_rows="count(*)", n_bytes=f"sum({row_size_sql})")
        self.rows = materialize(metrics.over(rows), "lookup")
        self.n_rows = metrics["n_rows"]
        self.n_bytes = metrics["n_bytes"]
        self.key = key

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to this lookup. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'."""
        if self.n_bytes <= BROADCAST_BYTES:
            return df.join(broadcast(self.rows), self.key, how)

        hot_keys_df = broadcast(self._hot_keys(df))
        # The salt is deterministic on task retry, yet spreads duplicates from different partitions.
        row_hash = xxhash64(spark_partition_id(), *_hashable_columns(df))
        salted_df = df.join(hot_keys_df, self.key, "left").withColumn(
            "salt", when(isnull("n_salts"), 0).otherwise(pmod(row_hash, "n_salts"))
        )
        replicated_df = self.rows.join(hot_keys_df, self.key, "left").withColumn(
            "salt", expr("explode(sequence(0, nvl(n_salts, 1) - 1))")
        )
        joined_df = salted_df.drop("n_salts").join(
            replicated_df.drop("n_salts"), [*self.key, "salt"], how
        )
        return joined_df.drop("salt")

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the skewed keys in ``df`` and the number of salts each needs.

        The result has at most one row per ``ROWS_PER_SALT`` input rows, or about one per task.
        """
        salt_counts_df = df.groupBy(*self.key).agg(
            ceil(count("*") / ROWS_PER_SALT).alias("n_salts")
        )
        return materialize(salt_counts_df.filter("n_salts > 1"), "hot-keys")


def _field_size_sql(name: str, kind: str) -> str:
    """Build a SQL expression that estimates a field's size in bytes within a broadcast row."""
    terms = [f"{_FIELD_OVERHEAD_BYTES}L"]
    if kind.startswith("array"):
        terms.append(f"{_FIELD_OVERHEAD_BYTES}L * nvl(array_size({name}), 0)")
    if "string" in kind or "binary" in kind:
        terms.append(f"nvl(octet_length(string({name})), 0)")
    return " + ".join(terms)


def _hashable_columns(rows: DataFrame) -> list[Column]:
    return [
        expr(f"string({name})" if "map<" in kind else name)
        for name, kind in rows.dtypes
    ]
