"""Independent reference implementations of the queries in DuckDB SQL.

Each query's reference SQL lives in `sql/<name>.sql` next to its code. It can use the shared
definitions in `tallymart/sql` as tables, and `rounded_ratio(a, b)` for exact division rounded to
two decimal places. Jobs don't depend on this module; tests use it to verify query results.
"""

import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

_ARGUMENT = r"((?:[^(),]|\([^()]*\))+)"
_ROUNDED_RATIO = re.compile(rf"rounded_ratio\({_ARGUMENT},{_ARGUMENT}\)")
# DuckDB divides decimals as doubles, so use integer division to avoid losing precision.
_INTEGER_RATIO_SQL = (
    r"round((((\1) * 100)::HUGEINT * 1000 // nullif(((\2) * 100)::HUGEINT, 0))::DECIMAL(30, 0)"
    r" * 0.001, 2)::DECIMAL(28, 2)"
)


def _resolve_definitions(sql: str) -> dict[str, str]:
    """Recursively collect the shared definitions that `sql` references, in dependency order."""
    definitions = {}
    for path in sorted(_PACKAGE_DIR.glob("sql/*.sql")):
        if re.search(rf"\b{path.stem}\b", sql):
            text = path.read_text(encoding="utf-8")
            definitions |= {**_resolve_definitions(text), path.stem: text}
    return definitions


def with_definitions(sql: str) -> str:
    """Make `sql` self-contained by adding shared CTEs and expanding `rounded_ratio` calls."""
    ctes = {**_resolve_definitions(sql), "result": sql}
    cte_sql = ",\n".join(f"{name} AS (\n{text})" for name, text in ctes.items())
    return _ROUNDED_RATIO.sub(
        _INTEGER_RATIO_SQL, f"WITH {cte_sql}\nSELECT * FROM result"
    )


def statement(name: str) -> str | None:
    """Return the self-contained SQL for `name` from any subpackage, or None if not found."""
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return with_definitions(path.read_text(encoding="utf-8"))
    return None


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    return statement(query.__name__)
