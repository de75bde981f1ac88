"""DuckDB statements of what some jobs return, one ``.sql`` file per job in ``sql/``.

They are written independently of the Spark plans -- plain SQL over the feed tables registered
as views under their names -- and serve as checks: the tests run both and compare. A statement's
first line ``-- uses: events`` or ``-- uses: records`` prepends the shared common table
expressions of ``sql/_events.sql`` (distinct, repaired behaviour events and their pages) or
``sql/_records.sql`` (distinct change records of the shop database).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _compose(text: str) -> str:
    first, _, body = text.partition("\n")
    uses = [u.strip() for u in first.removeprefix("-- uses:").split(",") if u.strip()]
    if not uses:
        return body.strip()
    ctes = ",\n".join((SQL_DIR / f"_{u}.sql").read_text().strip() for u in uses)
    body = body.strip()
    for start in ("WITH RECURSIVE ", "WITH "):
        if body.upper().startswith(start):
            return f"{start}{ctes},\n{body[len(start):]}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    """``job name -> DuckDB SQL`` for every job that has a statement."""
    return {p.stem: _compose(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
