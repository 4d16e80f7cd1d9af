"""Independent DuckDB SQL reference queries for the plans. The tests compare each plan's output with its query.

``sql/<plan>.sql`` is a query over the six tables. A ``$name`` placeholder expands to the shared subquery
``sql/shared/<name>.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def exists(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def sql(name: str) -> str:
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{sql(f'shared/{match[1]}')})", template
    )
