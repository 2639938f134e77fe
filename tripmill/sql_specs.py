"""Reference SQL that defines the expected query results, in the DuckDB dialect.

Each package stores its specs in its ``sql`` folder. They favour clarity over speed, and the tests
compare the Spark queries against them. ``{{name}}`` includes another spec as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_spec(name: str) -> bool:
    """Return whether the named SQL spec exists. Estimates and most models have none."""
    return name in _sql_files()


def load_sql_spec(name: str) -> str:
    """Load the named SQL spec, recursively expanding its includes."""
    sql = _sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql_spec(match[1])})", sql)
