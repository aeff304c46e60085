"""Registry of named queries. Each takes a session and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dayvane.climate import queries as climate
from dayvane.models import queries as models
from dayvane.operators import queries as operators
from dayvane.plans import queries as plans
from dayvane.quality import queries as quality
from dayvane.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, operators, quality, climate, streaming, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
