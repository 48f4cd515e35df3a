"""Jobs: each reads a folder of input tables, composes operators and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters, so it can be run on any
copy of the tables. Jobs that publish a table write it under the session's shared
checkpoint folder (``spark.checkpoint.dir``) unless an output path is given, and return
the table read back.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns, over views named like the input tables."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
