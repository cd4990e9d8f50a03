"""Reference implementations of the jobs in plain DuckDB SQL over views of the input tables.

The statements are not optimised for scale, so they serve as a readable definition of each result
and an independent check of it. A ``{{name}}`` placeholder expands to statement ``name`` as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the SQL in ``<name>.sql``, recursively expanding its subquery placeholders."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
