"""Named jobs over a folder of tables; each returns a lazy DataFrame.

Beside the jobs, ``sql/`` holds DuckDB SQL that states independently what
several of them return; the tests compare the two.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def expected_sql(name: str) -> str:
    """The DuckDB SQL stating what the job ``name`` returns."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def sql_names() -> list[str]:
    """Jobs that have a DuckDB statement of their result."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
