"""DuckDB SQL that states what some queries return, used to test them.

Each file is named for the query whose result it computes, over the input tables
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def sql_text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
