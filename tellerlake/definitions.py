"""Reference implementations of the jobs in plain DuckDB SQL, used to verify their results.

Each package keeps its definitions in ``sql/<name>.sql``. A definition may reference others by name.
They require the extract's tables to be registered as views, and the connection time zone to be UTC.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}

# A definition containing this marker reads from the landed files instead of the raw tables.
LANDED_FILES_MARKER = "-- Reads the landed files in place of the raw tables."

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?"
_NUMBER_PATTERN = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)"
_STRIP_WHITESPACE_SQL = r"regexp_replace(@, '^\s+|\s+$', '', 'g')"

# Macros available to definitions; @ is the placeholder for the column argument.
SQL_MACROS = {
    "trimmed": "trim(@, ' ')",
    "title_case": (
        "array_to_string("
        "[upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(@, ' '), ' ')], ' ')"
    ),
    "as_date": f"if(regexp_full_match(@, '{_DATE_PATTERN}') AND @ >= '0001', TRY_CAST(@ AS DATE), NULL)",
    "as_timestamp": (
        f"if(regexp_full_match({_STRIP_WHITESPACE_SQL}, '{_DATE_PATTERN}([ T]{_TIME_PATTERN})?') AND {_STRIP_WHITESPACE_SQL} >= '0001', "
        f"TRY_CAST({_STRIP_WHITESPACE_SQL} AS TIMESTAMPTZ), NULL)"
    ),
    "as_number": f"if(regexp_full_match({_STRIP_WHITESPACE_SQL}, '{_NUMBER_PATTERN}'), TRY_CAST(@ AS DOUBLE), NULL)",
    "as_cents": "TRY_CAST(@::VARCHAR AS DECIMAL(38, 2))",
}


def definition(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies included as CTEs."""
    reads_landed_files = LANDED_FILES_MARKER in SQL_FILES[name].read_text()
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        sql = SQL_FILES[cte_name].read_text()
        sql = sql.replace("FROM raw_", "FROM landed_") if reads_landed_files else sql
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in SQL_FILES and dependency not in ctes:
                collect_ctes(dependency)
        ctes[cte_name] = sql

    collect_ctes(name)
    statement = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    macro_pattern = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)")
    statement = macro_pattern.sub(
        lambda match: SQL_MACROS[match[1]].replace("@", match[2]), statement
    )
    return f"WITH {statement}\nSELECT * FROM {name}"
