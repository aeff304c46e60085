"""Collect metrics during a write to avoid a second scan of the data."""

from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class WriteMetrics:
    """Named SQL aggregates, such as ``n_rows="count(*)"``, over the rows of one write.

    They are exact even if tasks are retried, provided that no shuffle follows :meth:`over`.
    """

    def __init__(self, **aggregates: str):
        self._figures = aggregates
        self._observation = Observation()

    def over(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the observation attached; writing it collects the metrics."""
        metrics = (
            F.expr(f"{expr} AS `{name}`") for name, expr in self._figures.items()
        )
        return df.observe(self._observation, *metrics)

    def __getitem__(self, name: str) -> int:
        """Return a metric of the completed write; 0 if it had no rows."""
        return self._results[name] or 0

    @cached_property
    def _results(self) -> dict[str, int | None]:
        return self._observation.get
