"""Reference queries that define the expected output of some jobs, in DuckDB SQL over the dataset's tables.

Each query is stored next to its job as ``<job>.sql``. The queries are written to be easy to verify rather than
fast, and the tests compare each job's output with its query's result.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_job_sql(job: Callable) -> str:
    """Return the job's reference query. The job must have a ``.sql`` file."""
    return (
        Path(inspect.getfile(job))
        .with_name(f"{job.__name__}.sql")
        .read_text(encoding="utf-8")
    )
