"""Reference SQL of the reports, kept beside their DataFrame plans.

Each ``<name>.sql`` file in this folder states in plain SQL what the job of
the same name returns for its default parameters, over the input tables
registered as views under their own names. Tests run them on DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("tallyline.plans").joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files("tallyline.plans").iterdir()
        if p.name.endswith(".sql")
    )
