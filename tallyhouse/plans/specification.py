"""Reference queries in DuckDB SQL that define each job's expected output from the source tables.

The queries favour readability over performance and share no code with the jobs, so tests can use
them as an independent check. They assume the default calendar and each job's default arguments.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS = Path(__file__).with_name("ledger_views.sql")


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference SQL, or None if its output is approximate or from a trained model."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    return f"{_SHARED_VIEWS.read_text('utf-8')}SELECT * FROM (\n{sql_path.read_text('utf-8')})"
