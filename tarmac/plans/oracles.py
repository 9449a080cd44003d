"""DuckDB SQL that states the results of queries, for testing them.

Each ``sql/<name>.sql`` file holds one query over views named after the
stored tables. They are independent statements of what the Spark jobs
compute and are used by the tests to compare results.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """The DuckDB statements, keyed by the name of the job they describe."""
    folder = resources.files("tarmac.plans").joinpath("sql")
    out = {}
    for f in sorted(folder.iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text(encoding="utf-8")
    return out
