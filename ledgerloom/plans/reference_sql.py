"""Reference SQL (DuckDB dialect) stating what several jobs return.

The statements read the input tables as views under their table names. They are an
independent formulation of each job (joins and EXISTS subqueries where the jobs use
aggregates), kept beside the jobs so tests can compare the two on small data.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Shared CTE prefix each family of statements starts from.
_BASES = {"ledger": "ledger_audit_base.sql", "sheet": "sheet_base.sql"}


def _read(name: str) -> str:
    return (SQL_DIR / name).read_text()


def statement(name: str, base: str = "ledger") -> str:
    """Full statement for ``name``: the family's shared CTEs, then the query body."""
    prefix = _read(_BASES[base])
    lines = [ln for ln in _read(f"{name}.sql").splitlines() if not ln.startswith("--")]
    body = "\n".join(lines).lstrip()
    if body[:4].upper() == "WITH":
        # The body's own definitions continue the shared WITH list.
        body = "," + body[4:]
    return prefix + "\n" + body


def available(base: str = "ledger") -> list[str]:
    """Names of the statements of one family (files tagged by their first line)."""
    out = []
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name in _BASES.values():
            continue
        first = path.read_text().splitlines()[0] if path.read_text() else ""
        family = "sheet" if first.startswith("-- sheet") else "ledger"
        if family == base:
            out.append(path.stem)
    return out
