"""Reference SQL that the tests use to compute the expected results of the named queries.

The statements run in DuckDB over the input tables and live in each package's ``sql`` folder. A file
declares its dependencies in lines of the form ``-- uses: first, second``. An entry
``other as name`` substitutes the file ``other`` for all subsequent references to ``name``.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str, **overrides: str) -> str:
    """Load a SQL file with its dependencies as CTEs; ``overrides`` maps CTE names to files."""
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = SQL_FILES[file_stem].read_text(encoding="utf-8")
        dependencies = ",".join(re.findall("^-- uses:(.*)", sql, re.MULTILINE))
        for dependency, alias in re.findall(r"(\w+)(?: as (\w+))?", dependencies):
            add_cte(dependency, alias or dependency)
        ctes[cte_name] = sql

    for cte_name, file_stem in {**overrides, name: name}.items():
        add_cte(file_stem, cte_name)
    main_query = ctes.pop(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{main_query})" if ctes else main_query
