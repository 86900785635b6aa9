"""Reference SQL (DuckDB dialect) stating what some operators return.

Each file computes one result over views named after the stored tables
(``prospects``, ``contacts``, ``compaigns``, ``email_events``, ``feedbacks``,
``issues``).  The test-suite runs them in DuckDB and compares them with the
Spark operators.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
