"""SQL (DuckDB dialect) stating what some jobs return, used to test
them: each file is named for what it computes and reads the input tables as
views under their own names."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The text of one expected-result SQL file."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all expected-result SQL files."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
