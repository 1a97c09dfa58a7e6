"""Reference SQL (DuckDB dialect) that states what a job returns.

Each ``sql/<job>.sql`` file computes one job's result directly over the
source tables, registered as views under their names.  The tests compare the
Spark job with it; the files are kept beside the jobs so they stay in step.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    folder = resources.files("riskfold.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    return (resources.files("riskfold.plans") / "sql" / f"{name}.sql").read_text()
