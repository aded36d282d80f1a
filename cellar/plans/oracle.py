"""Reference SQL for the jobs whose result can be stated exactly.

Each ``sql/<job>.sql`` states, in DuckDB SQL over the tables registered as
views under their own names, what the job of that name returns.  Tests run
both and compare.  Jobs without a file (model fits, approximate sketches,
CSV-body parsing) are checked by other means.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
