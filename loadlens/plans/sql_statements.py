"""Independent SQL statements of what some reports return, used to test the jobs.

Each statement lives in a ``.sql`` file beside the operator module it checks
(``loadlens/operators/sql``) and is written for DuckDB over the landed tables
registered as views under their own names, with the reports' default
parameters.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(__file__)), "operators", "sql")


def all_sql() -> dict[str, str]:
    out = {}
    if os.path.isdir(SQL_DIR):
        for name in sorted(os.listdir(SQL_DIR)):
            if name.endswith(".sql"):
                with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                    out[name[:-4]] = f.read()
    return out
