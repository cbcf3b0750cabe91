"""Table builds, reports, checks and pipelines composed from the operators.

Where a job's result can be stated in plain SQL, that statement ships beside
the code in ``sql/<job name>.sql``. It runs over views named like the input
tables and serves as an independent statement of what the job returns.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The SQL statement of job ``name`` (see ``sql/``)."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
