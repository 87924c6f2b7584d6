"""Reference SQL (DuckDB dialect) for validating job results against another engine.

Each query is stored next to its job as ``<job>.sql`` and references the fleet tables by name. A ``${name}``
placeholder expands to the query in ``<name>.sql``, which lets jobs share subqueries.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])}\n)", sql)
