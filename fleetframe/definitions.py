"""Reference DuckDB queries that define each job's expected output. They are not designed to scale.

A job's definition is stored in ``sql/<job name>.sql`` next to its module. It references the input tables
by name and may use the CTEs in ``operators/sql/frames_and_readings.sql``. The tests validate every
job against its definition.
"""

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's reference SQL as one statement, or None for approximate, model-based or measured results."""
    package = job.__module__.rpartition(".")[0]
    if (
        not package
        or not (sql_file := files(package) / "sql" / f"{job.__name__}.sql").is_file()
    ):
        return None
    return with_shared_subqueries(sql_file.read_text(encoding="utf-8"))


def with_shared_subqueries(query: str) -> str:
    shared_ctes = (
        files("fleetframe.operators") / "sql" / "frames_and_readings.sql"
    ).read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"
