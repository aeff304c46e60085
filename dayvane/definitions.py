"""Plain SQL definitions of the named queries, in DuckDB's dialect.

Each lies in the ``sql`` folder beside the query that it defines. The tests run both and compare
them. ``${name}`` in a file stands for the text of ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Whether SQL can state, and a file does state, what ``name`` returns."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """The self-contained SQL statement for ``name``."""
    text = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda include: load_sql_definition(include[1]), text)
