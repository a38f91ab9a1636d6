"""Reference SQL for jobs whose result plain SQL states, kept as ``.sql`` files.

Each file in ``sql/`` is named after the job it checks and runs on DuckDB with
the input tables registered as views under their names. Tests compare each
job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("sql")
    return {
        f.name[: -len(".sql")]: f.read_text()
        for f in sorted(folder.iterdir(), key=lambda f: f.name)
        if f.name.endswith(".sql")
    }
