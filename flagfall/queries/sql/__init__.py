"""Reference DuckDB SQL for the queries, using the same table names as the data directory.

A `{name}` placeholder expands to the statement with that name, inlined as a subquery.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def statement(name: str, *extra_dirs: Path) -> str:
    """Load a statement from `SQL_DIR` or `extra_dirs`, recursively expanding its placeholders."""

    def expand_placeholder(placeholder: re.Match) -> str:
        return f"(\n{statement(placeholder[1], *extra_dirs)})"

    for directory in (SQL_DIR, *extra_dirs):
        if (path := directory / f"{name}.sql").exists():
            return re.sub(
                r"\{([a-z_]+)\}", expand_placeholder, path.read_text(encoding="utf-8")
            )
    raise FileNotFoundError(f"there is no statement named {name}")
