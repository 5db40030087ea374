"""DuckDB SQL stating what each query returns, used by the tests.

Each ``<name>.sql`` file is one SELECT over the raw tables (as views under
their own names) and over other files of this folder, which it names on a
first line ``-- needs: a, b``. ``expected_sql(name)`` inlines those as CTEs,
giving one self-contained statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- needs:"):
        return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return []


def _body(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _statement(name: str) -> str:
    """The file's statement without its leading ``-- needs:`` line."""
    lines = _body(name).strip().splitlines()
    if lines and lines[0].startswith("-- needs:"):
        lines = lines[1:]
    return "\n".join(lines).strip()


def expected_sql(name: str) -> str:
    """The self-contained DuckDB statement for ``name``."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in path:
            raise ValueError(f"cyclic SQL dependency through {n}")
        for dep in _needs(_body(n)):
            visit(dep, path + (n,))
        order.append(n)

    visit(name, ())
    ctes = [f"{n} AS (\n{_statement(n)}\n)" for n in order[:-1]]
    final = _statement(name)
    if not ctes:
        return final
    if final[:4].upper() == "WITH":
        # Merge the statement's own CTEs into the list of dependencies.
        return "WITH " + ",\n".join(ctes) + ",\n" + final[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + final
