"""Load the reference DuckDB SQL in `sql/` that defines each query's expected result.

In a SQL file, `{name}` includes another file as a subquery. `{name of events}` does the same, but
the subquery reads from the result of the file `events` instead of the table `raw_events`.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)(?: of ([a-z_]+))?\}")


def has_sql_definition(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and ML models can't have any."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load the query's SQL and expand its includes into a single SELECT over the input tables."""

    def expand_include(match: re.Match) -> str:
        subquery = load_sql_definition(match[1])
        if match[2]:
            subquery = subquery.replace(
                "FROM raw_events", f"FROM ({load_sql_definition(match[2])})"
            )
        return f"({subquery})"

    return _INCLUDE_PATTERN.sub(
        expand_include, (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    )
