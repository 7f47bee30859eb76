"""DuckDB SQL that states, for a query, the result it must return.

Each ``<query>.sql`` reads the tables as views named ``reviews``,
``review_feed``, ``heldout_ratings``, ``score_requests`` and ``stop_words``.
The test suite runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
