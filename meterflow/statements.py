"""DuckDB reference SQL for each query, used to cross-check results.

Each statement is stored in the `sql` directory of the package that defines its query. A `$name`
placeholder expands to the statement called `name`.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load the statement called `name`, recursively inlining the statements it references."""
    path = next(_PACKAGE.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise LookupError(f"There is no SQL statement called {name!r}")
    sql = path.read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_statement(match[1])})", sql)


def statement_names() -> set[str]:
    """Return the names of all statements, including those used only as subqueries."""
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}
