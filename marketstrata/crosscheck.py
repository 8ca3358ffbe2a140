"""DuckDB reference queries for cross-checking job results.

Each package stores its queries in ``sql/<name>.sql``. A query may select from another by its file name
and may call ``read_time``, ``read_integer``, ``read_money``, ``read_coordinate`` or ``read_number``
on a column. The library itself never runs these queries.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_NUMBER_PATTERN = r"[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*"
_TIMESTAMP_PATTERN = r"\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?)? *"
_TIMESTAMP_NTZ_PATTERN = r"^\d+-\d+-\d+([ T][\d:]+(\.\d\d?\d?\d?\d?\d?)?)?"


def _numeric_cast_sql(sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({{0}}, '{_NUMBER_PATTERN}') THEN try_cast({{0}} AS {sql_type}) END"


_CAST_TEMPLATES = {
    "number": _numeric_cast_sql("DOUBLE"),
    "integer": f"try_cast({_numeric_cast_sql('DECIMAL(18, 0)')} AS INTEGER)",
    "money": _numeric_cast_sql("DECIMAL(10, 2)"),
    "coordinate": _numeric_cast_sql("DECIMAL(10, 6)"),
    "time": (
        f"CASE WHEN regexp_full_match({{0}}, '{_TIMESTAMP_PATTERN}') AND {{0}} NOT LIKE '0000%' "
        f"THEN try_cast(regexp_extract({{0}}, '{_TIMESTAMP_NTZ_PATTERN}') AS TIMESTAMP) END"
    ),
}


@cache
def statements() -> dict[str, str]:
    """Return the SQL of every reference query, keyed by name."""
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained query for ``name`` over the input tables, with its dependencies as CTEs."""
    sql_by_name = statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            sql_by_name.keys()
            & re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]}\n)"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    return re.sub(
        r"\bread_(\w+)\((\w+)\)",
        lambda match: _CAST_TEMPLATES[match[1]].format(match[2]),
        query,
    )
