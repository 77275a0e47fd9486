"""SQL statements of what the queries return, for checking the Spark jobs against DuckDB.

Each ``<name>.sql`` file sits beside the code of the query it states and
reads the source tables ``claims``, ``customers`` and ``products`` as views.
A first line ``-- uses: a, b`` names other statements the file builds on;
they are put in front as common table expressions, in dependency order.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ("operators", "plans", "streaming")
_USES = re.compile(r"^--\s*uses:\s*(.+)$")


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    found = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            found[path.stem] = path
    return found


def _read(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text()
    first = text.splitlines()[0] if text else ""
    match = _USES.match(first.strip())
    uses = [u.strip() for u in match.group(1).split(",")] if match else []
    return uses, text


def _ordered_dependencies(name: str) -> list[str]:
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for dep in _read(n)[0]:
            visit(dep)
        order.append(n)

    visit(name)
    return order[:-1]


def spec_sql(name: str) -> str:
    """The self-contained statement for ``name``, with its building blocks as CTEs."""
    deps = _ordered_dependencies(name)
    body = _read(name)[1].strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[1].strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"


def specified_queries() -> list[str]:
    """Names of all statements (building blocks included)."""
    return sorted(_files())
