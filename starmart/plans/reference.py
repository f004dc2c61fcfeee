"""Reference SQL: plain SQL statements of what several jobs compute, over
views named like the source tables.  They state each result without the
distribution concerns of the Spark plans and serve as independent checks
(for example with an embedded SQL engine over the same Parquet files)."""

from __future__ import annotations

from importlib import resources


def reference_names() -> list[str]:
    """Jobs that have a reference statement."""
    folder = resources.files("starmart.plans.sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference statement of job ``name``."""
    return resources.files("starmart.plans.sql").joinpath(f"{name}.sql").read_text(encoding="utf-8")
