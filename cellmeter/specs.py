"""Reference SQL specifying each query's expected result, in DuckDB's dialect.

The statements are in each package's ``sql`` folder. They serve as documentation and an independent
check, and are not tuned for scale. A ``{{name}}`` placeholder inlines another statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether reference SQL exists for ``name``. Estimates and models have none."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load a statement and expand its references. It expects views named after the input tables."""
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)
