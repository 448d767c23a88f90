"""Reference SQL for queries whose result plain SQL can state, one ``<query>.sql`` file each.

The statements run on DuckDB over the input tables registered as views under their
table names; the test suite compares each with the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
