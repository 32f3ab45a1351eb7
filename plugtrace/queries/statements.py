"""DuckDB SQL equivalents of the reports, used as an independent cross-check on a small snapshot.

The statements require the snapshot's tables as views, the UTC time zone, and landed payloads that
are valid JSON without duplicate keys. A file declares its dependencies in its ``Uses`` line, and
``<report over events>`` expands to a subquery running ``report`` with ``events`` as ``raw_events``.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files("plugtrace.queries") / "sql"
_USES_PREFIX = "-- Uses:"


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def _parts(name: str) -> dict[str, str]:
    """Load the SQL of a file and its transitive dependencies, keyed by name, dependencies first."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    _, _, rest = sql.partition(_USES_PREFIX)
    ctes = {}
    for dependency in rest.partition("\n")[0].split():
        ctes |= _parts(dependency)
    return ctes | {name: sql}


def statement(name: str) -> str:
    """Build a self-contained SQL statement for the named report."""
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _parts(name).items()
    )
    return re.sub(
        r"<(\w+) over (\w+)>",
        _render_subquery,
        f"WITH {definitions}\nSELECT * FROM {name}",
    )


def _render_subquery(found: re.Match) -> str:
    report, events = found.groups()
    return f"(WITH raw_events AS (FROM {events}) FROM ({statement(report)}))"
