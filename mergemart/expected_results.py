"""DuckDB SQL reference implementations that define the expected results of the predefined queries.

Each package stores one file per result in its ``sql`` directory, and the tests compare Spark job
output against them. A statement can reference landing tables as views of the same name, and other
results by file name. Surrogate keys are excluded because their values are not deterministic.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_expected_sql(name: str) -> str:
    """Build a self-contained SQL statement for the result ``name``, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        ref
        for ref in _TABLE_REF_PATTERN.findall(_load_statements()[name])
        if ref in _load_statements()
    ]
    return list(
        dict.fromkeys(
            [
                *[
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ],
                name,
            ]
        )
    )
