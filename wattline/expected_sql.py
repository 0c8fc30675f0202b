"""DuckDB SQL that states what a report returns, kept beside each report's code.

Each ``<name>.sql`` file in the package folders computes the named report over
the stored tables registered as views under their own names.  The test suite
compares every report with its SQL.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("operators", "plans", "sources")


def expected_sql() -> dict[str, str]:
    """Report name -> SQL text for every ``.sql`` file shipped with the package."""
    found: dict[str, str] = {}
    for folder in _FOLDERS:
        base = resources.files("wattline").joinpath(folder)
        for item in base.iterdir():
            if item.name.endswith(".sql"):
                found[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return found
