"""Reference implementations of the queries in DuckDB SQL over the standard tables.

The statements use full-table sorts and all-pairs comparisons wherever that is the clearest formulation.
They document the expected results and verify the Spark plans on small data; the library never runs them.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statements() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Load a SQL statement, recursively replacing each ``{other}`` placeholder with that statement as a subquery."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_/]+)\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
