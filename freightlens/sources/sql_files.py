"""DuckDB statements that state, query by query, the rows a job returns.

They sit beside the code of each job as ``<package>/sql/<job>.sql`` and are
used to check the Spark plans against an independent engine over the same
tables.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("freightlens.plans", "freightlens.operators", "freightlens.sources", "freightlens.streaming")


def _folders():
    for package in PACKAGES:
        folder = resources.files(package).joinpath("sql")
        if folder.is_dir():
            yield folder


def statement(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns."""
    for folder in _folders():
        path = folder.joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(name)


def available() -> list[str]:
    return sorted(p.name[:-4] for folder in _folders() for p in folder.iterdir() if p.name.endswith(".sql"))
