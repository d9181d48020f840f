"""Reference SQL for jobs whose result SQL can state exactly.

Each ``<job>.sql`` file computes the same table as the job of that name, in
plain SQL over the input tables registered as views under their own names.
The tests run both and compare, so the Spark plans are checked against an
independent formulation of the same rules.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    """The reference SQL text for ``job``."""
    return resources.files(__package__).joinpath(f"{job}.sql").read_text(encoding="utf-8")


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
