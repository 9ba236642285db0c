"""Load the DuckDB reference queries in `sql/`, which define the expected job output."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def load_statement(name: str) -> str:
    """Load a job's SQL, replacing each `{part}` with the subquery in `sql/shared/part.sql`."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"({load_statement(f'shared/{match[1]}')})",
        template,
    )
