"""Reference SQL statements for cross-checking query results in DuckDB.

Each package keeps its statements in a ``sql`` folder. They read the raw tables by name, and an
``{other_name}`` placeholder inlines another statement as a subquery. Jobs never execute them.
"""

import re
from pathlib import Path


def statement_files() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def render_statement(name: str) -> str:
    """Return the named SQL statement with its placeholders recursively expanded into subqueries."""
    template = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{(\w+)\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
