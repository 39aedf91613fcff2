"""DuckDB SQL reference implementations of the jobs, for validating results on data that fits on one machine.

The queries live in each subject area's ``sql`` folder and read the input tables by name. They favour
obvious correctness over speed. A ``$name`` placeholder in a query refers to the file ``name.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> set[str]:
    """Return the names of all queries and shared SQL fragments."""
    return set(_files())


def expand_sql_references(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with the named query in parentheses."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{get_job_sql(name)})" for name in template.get_identifiers()}
    )


def get_job_sql(name: str) -> str:
    """Return the fully expanded SQL for the named job."""
    return expand_sql_references(_files()[name].read_text(encoding="utf-8"))
