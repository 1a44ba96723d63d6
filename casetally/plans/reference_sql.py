"""Reference SQL (DuckDB dialect) stating what each job returns, for testing.

Each ``sql/<name>.sql`` file is one SELECT over the landed tables
(``counts_confirmed``, ``counts_deaths``, ``counts_recovered``, ``state_tests``,
``state_names``, ``state_places``) and may read the derived tables
``clean_data``, ``days_since`` and ``states_daily_tests`` by name; ``query``
prefixes the definitions it needs as common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Derived tables other SQL may read, each with the derived tables it reads itself.
DERIVED_DEPENDENCIES = {
    "clean_data": (),
    "days_since": ("clean_data",),
    "states_daily_tests": (),
}


def names() -> list[str]:
    """Every job with reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip().rstrip(";")


def _needs(text: str, own: str) -> list[str]:
    found = []
    for dep in DERIVED_DEPENDENCIES:
        if dep != own and re.search(rf"\b(FROM|JOIN)\s+{dep}\b", text, re.IGNORECASE):
            found.append(dep)
    return found


def query(name: str) -> str:
    """The complete SQL for ``name``, derived tables it reads defined inline."""
    body = _body(name)
    order: list[str] = []

    def visit(dep: str) -> None:
        for sub in _needs(_body(dep), dep):
            visit(sub)
        if dep not in order:
            order.append(dep)

    for dep in _needs(body, name):
        visit(dep)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_body(dep)}\n)" for dep in order)
    recursive = re.match(r"WITH\s+RECURSIVE\s", body, re.IGNORECASE)
    if recursive:
        return f"WITH RECURSIVE {ctes},\n{body[recursive.end():].lstrip()}"
    if re.match(r"WITH\s", body, re.IGNORECASE):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
