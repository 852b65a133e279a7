"""Reference implementations of the queries in DuckDB SQL, used to cross-check the Spark jobs.

Each package keeps its definitions in ``sql/<name>.sql``. They are written for clarity, not for
scale. A definition reads the raw tables by name and the other definitions that its ``-- uses:``
lines list, and may call the macros in ``functions/macros.sql`` on a column.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_definitions(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load every SQL definition under ``root``, keyed by name, with macros expanded."""
    macros_sql = (_PACKAGE_DIR / "functions" / "macros.sql").read_text("utf-8")
    macros = dict(
        re.findall(r"CREATE MACRO (\w+)\(value\) AS\s+(.*?);", macros_sql, re.DOTALL)
    )
    macro_pattern = re.compile(rf"\b({'|'.join(macros)})\(([\w.]+)\)")

    def expand(sql: str) -> str:
        return macro_pattern.sub(
            lambda match: f"({expand(macros[match[1]].replace('value', match[2]))})",
            sql,
        )

    return {
        path.stem: expand(path.read_text("utf-8"))
        for path in sorted(root.glob("*/sql/*.sql"))
    }


def get_dependencies(sql: str) -> list[str]:
    """Return the dependencies listed in a definition's ``-- uses:`` lines."""
    return re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE))
    )


def build_standalone_sql(name: str, definitions: Mapping[str, str]) -> str:
    """Build one statement over the raw tables for a definition, with its dependencies as CTEs."""
    resolved: dict[str, str] = {}

    def resolve(definition_name: str) -> None:
        if definition_name not in resolved:
            for dependency in get_dependencies(definitions[definition_name]):
                resolve(dependency)
            resolved[definition_name] = definitions[definition_name]

    resolve(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in resolved.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
