"""Reference SQL definitions of the jobs, in DuckDB's dialect.

They are stored in `sql/` folders next to the jobs and favour clear correctness over performance. Tests validate
each job against its definition. A definition may select from the data folder's tables and from other definitions.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- In place of (\w+): (\w+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def has_sql_definition(name: str) -> bool:
    return name in _load_statements()


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement for a definition, with its dependencies as common table expressions.

    A `-- In place of TABLE: OTHER` comment redirects all references to TABLE to the definition OTHER.
    """
    statements = _load_statements()
    substitutions: dict[str, str] = {}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            f"SELECT * FROM {substitutions[cte_name]}"
            if cte_name in substitutions
            else statements.get(cte_name)
        )
        if sql and cte_name not in ctes:
            substitutions.update(_SUBSTITUTION_PATTERN.findall(sql))
            for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
