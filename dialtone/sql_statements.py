"""SQL statements that state what several jobs return, for checking the jobs.

Each `.sql` file in `dialtone/sql` is named after the job it describes and is
written for DuckDB over views named after the stored tables.  Statements of
the catalog sync share their common steps: a line `-- include: NAME` (after
an optional comma) is replaced by the common table expressions in
`dialtone/sql/parts/NAME.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
INCLUDE = re.compile(r"^(,\s*)?-- include: (\w+)\s*$", re.MULTILINE)


def _expand(text: str) -> str:
    def part(m: re.Match) -> str:
        return (m.group(1) or "") + (SQL_DIR / "parts" / f"{m.group(2)}.sql").read_text(encoding="utf-8").strip()

    return INCLUDE.sub(part, text)


def all_sql() -> dict[str, str]:
    return {p.stem: _expand(p.read_text(encoding="utf-8")) for p in sorted(SQL_DIR.glob("*.sql"))}
