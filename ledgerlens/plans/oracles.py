"""DuckDB SQL stating what a query returns, for independent checks.

Each ``sql/<name>.sql`` file holds the final SELECT of one query; shared
building blocks (the typed ledger, the resolved dictionary, tag pieces, ...)
are ``sql/_<block>.sql`` files.  A query file names the blocks it uses on a
first line ``-- uses: a, b``; ``oracle(name)`` prefixes them as CTEs.  The
raw tables are expected as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return []
    return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]


def oracle(name: str) -> str:
    """Full SQL for ``name``: its blocks as CTEs (dependencies first)."""
    return compose(_read(name))


def compose(body: str) -> str:
    """Prefix a query text (with an optional ``-- uses:`` line) with the
    blocks it names, as CTEs."""
    order: list[str] = []

    def visit(block: str) -> None:
        for dep in _uses(_read(f"_{block}")):
            visit(dep)
        if block not in order:
            order.append(block)

    for block in _uses(body):
        visit(block)
    if not order:
        return body
    ctes = ",\n".join(f"{b} AS (\n{_read('_' + b)}\n)" for b in order)
    lines = body.splitlines()
    rest = "\n".join(lines[1:]).lstrip()
    if rest[:4].upper() == "WITH":
        return f"WITH {ctes},\n{rest[4:].lstrip()}"
    return f"WITH {ctes}\n{rest}"


def oracle_queries() -> dict[str, str]:
    return {p.stem: oracle(p.stem) for p in sorted(SQL_DIR.glob("[!_]*.sql"))}
