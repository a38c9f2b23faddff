"""Reference DuckDB SQL that the tests use to verify query results.

Each query's statement is stored in the ``sql`` directory next to its code. Statements can
reference the shared relations defined here, such as ``records`` or ``links``, like tables.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

# Topologically sorted: each relation is listed after its dependencies.
_SHARED_RELATIONS = (
    "records",
    "oriented",
    "numeric_oriented",
    "traffic",
    "log_edges",
    "run_edges",
    "run_triplets",
    "log_vertices",
    "log_triplets",
    "log_nodes",
    "owners",
    "links",
    "distances",
)


def load_statements(root: Path = _PACKAGE_DIR.parent) -> dict[str, str]:
    """Load the SQL in the packages under ``root``, with shared CTEs added, keyed by query name."""
    files = sorted(root.glob("*/sql/*.sql"))
    return {file.stem: with_shared_relations(file.read_text("utf-8")) for file in files}


def with_shared_relations(statement: str) -> str:
    """Prepend CTEs for the shared relations that ``statement`` depends on."""
    ctes: list[str] = []
    for name in reversed(_SHARED_RELATIONS):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            body = (_PACKAGE_DIR / f"{name}.sql").read_text("utf-8")
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{body})")
    if not ctes:
        return statement
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})"
