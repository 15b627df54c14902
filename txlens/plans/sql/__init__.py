"""Reference SQL of the named jobs, for DuckDB over the same tables.

Each ``<job>.sql`` states what the job of the same name in
``txlens.plans.queries`` returns, independently of the Spark code, over
views named after the delivered tables (``bank_feed``, ``ledger_*``,
``case_outcomes``).  ``feed_layers.sql`` holds the shared CTEs that derive
bronze and silver from the raw feed.  Tests run both and compare rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = "feed_layers"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _SHARED)


def reference_sql(name: str) -> str:
    """The complete reference query of job ``name``: shared CTEs plus the job's own select."""
    shared = (_HERE / f"{_SHARED}.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH "):
        # The job has CTEs of its own: append them to the shared list.
        body = "," + body.lstrip()[len("WITH ") :]
        return f"WITH {shared}\n{body}"
    return f"WITH {shared}\n{body}"
