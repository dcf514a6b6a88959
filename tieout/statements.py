"""What the jobs compute, stated a second time in plain SQL for DuckDB.

Each ``sql/<name>.sql`` file beside a job is one SELECT over the input tables and the statements that its
``-- uses:`` line names. They are written the direct way, with outer joins and one row per month, so that comparing a
job with its statement tests the shortcuts that the job takes.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_statement_names() -> list[str]:
    """The names of all statements."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """A statement together with all that it builds on, ready to run where the input tables exist under their names."""
    parts = ",\n".join(
        f"{part} AS MATERIALIZED (\n{_load_sql_files()[part]})"
        for part in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {parts}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    lines = [
        line.removeprefix(_USES_DIRECTIVE)
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(_USES_DIRECTIVE)
    ]
    used = [part.strip() for line in lines for part in line.split(",")]
    return [
        *(earlier for part in used for earlier in _resolve_dependencies(part)),
        name,
    ]
