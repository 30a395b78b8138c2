"""DuckDB SQL stating what the jobs return, used as an independent check.

Each ``<name>.sql`` file is one SELECT over the input tables (registered as
views under their table names).  A first line ``-- needs: a, b`` names other
files whose results it reads; ``duckdb_sql(name)`` inlines them as CTEs.
Money is computed in exact integers and rounded once, halves away from zero.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- needs:"):
        return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return []


def _order(name: str, seen: list[str]) -> None:
    for dep in _needs(_text(name)):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def duckdb_sql(name: str) -> str:
    """The complete statement for ``name`` with its dependencies inlined."""
    order: list[str] = []
    _order(name, order)
    deps = order[:-1]
    body = _text(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
