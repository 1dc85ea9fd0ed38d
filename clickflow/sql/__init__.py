"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

Each ``<name>.sql`` file reads the tables as views named after them. A line
``-- with: clean_events`` at the top of a file makes the clean-events query
available to it as a common table expression of that name.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def query(name: str) -> str:
    """The standalone SQL of job ``name``, its ``-- with:`` parts inlined as CTEs."""
    body = _text(name)
    parts = []
    for line in body.splitlines():
        if line.startswith("-- with:"):
            parts += [p.strip() for p in line[len("-- with:"):].split(",") if p.strip()]
    if not parts:
        return body
    ctes = ",\n".join(f"{p} AS (\n{query(p)}\n)" for p in parts)
    rest = "\n".join(line for line in body.splitlines() if not line.startswith("-- with:")).lstrip()
    if rest[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"
