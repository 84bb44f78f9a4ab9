"""Reference SQL definitions of each query's expected result.

Each `<name>.sql` file is stored next to the query it defines and is written for DuckDB, favoring clarity over
scalability. The tests compare every Spark plan with its definition. A definition can reference others by name after
declaring them in a `-- uses:` directive. Dates are hardcoded to match the sample extract. An `-- as of:` directive
overrides the cutoff for open intervals in a definition and all its dependencies, and an accompanying
`-- synced before:` directive filters out rows that arrived later.
"""

import re
from pathlib import Path

from deskmeter.sources.schemas import EVENT_TIME_COLUMNS, TICKETS

_SQL_FILES = {
    path.stem: path
    for path in Path(__file__).parent.rglob("*.sql")
    if path.suffixes == [".sql"]
}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_AS_OF_PATTERN = re.compile(r"^-- as of: (.+)$", re.MULTILINE)
_SYNCED_BEFORE_PATTERN = re.compile(r"^-- synced before: (.+)$", re.MULTILINE)
_DEFAULT_AS_OF_DATE = "2024-02-15"


def list_definitions() -> list[str]:
    """Return the sorted names of all definitions."""
    return sorted(_SQL_FILES)


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the source tables, inlining the definition's dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        if cte_name != name and _AS_OF_PATTERN.search(sql):
            ctes[cte_name] = build_definition_sql(cte_name)
            return
        for sync_cutoff in _SYNCED_BEFORE_PATTERN.findall(sql):
            for table in (TICKETS, *EVENT_TIME_COLUMNS):
                ctes[table] = (
                    f"SELECT * FROM main.{table} WHERE synced_at < TIMESTAMP '{sync_cutoff}'"
                )
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    with_clause = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    for as_of in _AS_OF_PATTERN.findall(ctes[name]):
        with_clause = with_clause.replace(_DEFAULT_AS_OF_DATE, as_of)
    return f"WITH {with_clause}\nSELECT * FROM {name}"
