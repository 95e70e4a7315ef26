"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``<report>.sql`` file computes the same result as the report of that
name in :mod:`listingkit.reports`, over the stored tables registered as
views under their table names.  The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
