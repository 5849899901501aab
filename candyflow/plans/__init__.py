"""Runnable jobs of ``(spark, folder)`` and the result SQL that states their results.

Each ``sql/NAME.sql`` file is DuckDB SQL over views named after the tables
(``crush_log``, ``home_cities``, ``crush_messages``, ``rate_ticks``) giving the rows the job
of the same name must return; the tests compare the two.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def sql_text(name: str) -> str:
    """The result SQL stating what the job ``name`` returns."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def sql_names() -> list[str]:
    """Names of all jobs that have result SQL."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
