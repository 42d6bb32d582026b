"""Independent reference implementations in plain DuckDB SQL, used to cross-check job results.

Each query is named after its job and stored in the ``sql`` directory next to the job's module. The queries are
written for readability, target small datasets, and expect each input table as a view of the same name.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_DEFINITIONS_PATH = (
    Path(__file__).parent / "plans" / "sql" / "shared_definitions.sql"
)


def prepend_shared_definitions(query: str) -> str:
    """Prefix ``query`` with the shared SQL definitions for amounts, checks and profiles."""
    return f"{_SHARED_DEFINITIONS_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{query}\n)"


def get_expected_sql(job: Callable) -> str | None:
    """Return the reference SQL for ``job`` with default parameters, or ``None`` if its result is approximate."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return (
        prepend_shared_definitions(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )
