"""Reference SQL for the queries whose result SQL can state: one DuckDB file per query.

Each file runs over the input tables registered as views under their table
names and returns exactly what the query returns; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def read(name: str) -> str:
    """The text of ``<name>.sql``, after that of ``_facts.sql`` where the file says that it follows it."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return read("_facts") + text if text.startswith("-- Follows _facts.sql") else text


def names() -> list[str]:
    """Every query with a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and p.name[0] != "_")
