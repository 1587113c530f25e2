"""DuckDB reference SQL for the batch jobs, used to test them.

Each ``sql/<query>.sql`` file is the final SELECT of one query; ``sql/_staging.sql``
holds the shared steps it builds on (current files, records, staged samples,
the panel, pair scores, matches and calls) as common table expressions.  The
SQL reads views named after the input tables.  Queries whose rows SQL cannot
state exactly (approximate answers, streams, models) have no file.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("seqmatch.plans").joinpath("sql")


def query_body(name: str) -> str:
    """The final SELECT of one query, without the shared steps."""
    return _SQL.joinpath(f"{name}.sql").read_text()


def query_sql(name: str) -> str:
    """Full DuckDB SQL of one query: the shared steps, then its SELECT."""
    prefix = _SQL.joinpath("_staging.sql").read_text()
    return prefix + "\n" + _SQL.joinpath(f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query with a reference file."""
    names = sorted(p.name[:-4] for p in _SQL.iterdir()
                   if p.name.endswith(".sql") and not p.name.startswith("_"))
    return {n: query_sql(n) for n in names}
