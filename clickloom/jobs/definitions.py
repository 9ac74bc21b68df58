"""DuckDB reference queries that define each job's expected output under the default settings.

The queries favor readability over scale and use plain joins and window functions, so they validate the jobs
independently. `sql/<job>.sql` may reference shared queries in `sql/steps`, which are prepended as CTEs.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_jobs() -> list[str]:
    """List the jobs that have a reference query."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def load_job_sql(job_name: str) -> str:
    """Load a job's reference query as a single statement over the input tables."""
    return prepend_ctes((_SQL_DIR / f"{job_name}.sql").read_text())


def prepend_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query depends on."""
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_cte_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_cte_dependencies(query: str) -> dict[str, str]:
    """Return the query's direct and transitive CTE dependencies as a name-to-SQL mapping in topological order."""
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
        cte_path = _SQL_DIR / "steps" / f"{name}.sql"
        if cte_path.is_file() and name not in dependencies:
            cte_sql = cte_path.read_text()
            dependencies |= _resolve_cte_dependencies(cte_sql) | {name: cte_sql}
    return dependencies
