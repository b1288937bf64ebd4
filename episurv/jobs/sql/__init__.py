"""Reference DuckDB SQL for the jobs and streaming tables, written against the raw tables and default settings.

The tests compare job output with the results of these queries. Each file is named after what it computes and
may reference the others by name.
"""

import re
from importlib.resources import files

DEFINITIONS = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for package in ("jobs", "streaming")
    for file in files("episurv").joinpath(package, "sql").iterdir()
    if file.name.endswith(".sql")
}


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's direct and transitive dependencies in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", statement)
        if name in DEFINITIONS
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(DEFINITIONS[name]), name)
        )
    )


def prepend_definitions(statement: str) -> str:
    """Make a statement self-contained by prepending its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{DEFINITIONS[name]})"
        for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM ({statement})" if ctes else statement


def get_equivalent_sql(job: str) -> str:
    """Return a self-contained query that produces the same rows as the given job."""
    return prepend_definitions(DEFINITIONS[job])
