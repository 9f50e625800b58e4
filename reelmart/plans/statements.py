"""Reference SQL queries for validating job output with DuckDB on small datasets.

Each query lives in a ``sql`` folder next to its job. Shared definitions live in ``plans/sql``,
and queries reference them by name as if they were views over the raw tables.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent.parent


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query, prepending the shared definitions it uses as CTEs."""
    definitions = {
        path.stem: path.read_text("utf-8")
        for path in (_PACKAGE_DIR / "plans" / "sql").glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for table_name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if table_name in definitions and table_name not in ctes:
                collect_ctes(definitions[table_name])
                ctes[table_name] = f"{table_name} AS (\n{definitions[table_name]})"

    (path,) = _PACKAGE_DIR.glob(f"**/sql/{name}.sql")
    query = path.read_text("utf-8")
    collect_ctes(query)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
        if ctes
        else query
    )
