"""Independent reference implementations of the jobs in DuckDB SQL, for tests and spot checks on samples.

Each job's query is stored in ``sql/<job>.sql`` next to its module and reads views named after the source listings.
Queries can use the macros below and the shared relations defined in this package's ``.sql`` files.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SPACES = r"[\t-\r\x{85}\p{Z}]+"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_TIME = rf"\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE}(:[0-5]\d(\.\d{{1,6}})?)?(Z|[+-]{_HOUR_MINUTE})?)?"

# Each macro takes one column (the @ placeholder) and can reference macros defined after it.
SQL_MACROS = {
    "as_time": (
        f"CASE WHEN regexp_full_match(trimmed(@), '{_TIME}') AND trimmed(@) >= '0001' THEN"
        r" try_cast(regexp_replace(trimmed(@), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(coalesce("
        r"try_cast(regexp_extract(trimmed(@), '([+-])\d\d:\d\d$', 1) || '1' AS INT) * ("
        r"try_cast(regexp_extract(trimmed(@), '[+-](\d\d):\d\d$', 1) AS INT) * 60 + "
        r"try_cast(regexp_extract(trimmed(@), '[+-]\d\d:(\d\d)$', 1) AS INT)), 0)) END"
    ),
    "as_id": "CASE WHEN as_number(@) = trunc(as_number(@)) THEN try_cast(trimmed(@) AS BIGINT) END",
    "as_money": "CASE WHEN as_number(@) IS NOT NULL THEN try_cast(trimmed(@) AS DECIMAL(38, 9)) END",
    "as_measurement": "CASE WHEN as_number(@) IS NOT NULL THEN try_cast(trimmed(@) AS DECIMAL(10, 2)) END",
    "as_number": (
        f"CASE WHEN regexp_full_match(trimmed(@), '{_NUMBER}') AND isfinite(try_cast(trimmed(@) AS DOUBLE))"
        " THEN try_cast(trimmed(@) AS DOUBLE) END"
    ),
    "not_nan": "CASE WHEN NOT isnan(@) THEN @ END",
    "folded": "lower(trimmed(@))",
    "trimmed": f"regexp_replace(@, '^{_SPACES}|{_SPACES}$', '', 'g')",
}


def get_sql_path(job: Callable[..., object]) -> Path:
    """Return the path to a job's reference query. Jobs with random or approximate results have no such file."""
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def build_duckdb_sql(job: Callable[..., object]) -> str:
    """Build a job's standalone reference query by adding shared relations as CTEs and expanding macros."""
    sql = get_sql_path(job).read_text(encoding="utf-8")
    if relations := _resolve_shared_relations(sql):
        ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in relations.items())
        sql = f"WITH {ctes}\nSELECT * FROM (\n{sql})"
    for name, template in SQL_MACROS.items():
        sql = re.sub(
            rf"\b{name}\(([\w.]+)\)",
            lambda match, body=template: f"({body.replace('@', match[1])})",
            sql,
        )
    return sql


def _resolve_shared_relations(sql: str) -> dict[str, str]:
    """Return the shared relations that ``sql`` references, directly or transitively, in dependency order."""
    relations = {}
    for path in sorted(Path(__file__).parent.glob("*.sql")):
        if re.search(rf"\b(?:FROM|JOIN) {path.stem}\b", sql):
            body = path.read_text(encoding="utf-8")
            relations |= _resolve_shared_relations(body) | {path.stem: body}
    return relations
