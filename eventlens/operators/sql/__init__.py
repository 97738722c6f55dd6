"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is a plain-SQL statement of one query's result over
the archived tables, registered as views under their table names. A first line
``-- uses: <name>`` prefixes the shared common table expressions of
``<name>.sql`` (decoded messages, or current metrics). Tests run these with
DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_SHARED = ("decoded_messages", "current_metrics")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Queries that have reference SQL."""
    files = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in files if n not in _SHARED)


def reference_sql(name: str) -> str:
    """The complete statement for one query, shared expressions included."""
    body = _read(name)
    first, _, rest = body.partition("\n")
    if first.startswith("-- uses: "):
        return _read(first[len("-- uses: "):].strip()) + "\n" + rest
    return body
