"""Reference SQL that defines each job's expected output, for validation against a second engine.

Each query lives in the sql directory next to the job's code and runs on DuckDB, over views named
after the extracts. Queries favour readability over speed and may reference each other as tables.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_COMMENT_OR_STRING_PATTERN = re.compile(r"--.*|'[^']*'")


def build_expected_sql(name: str, *extra_dirs: Path) -> str:
    """Build a single SQL statement for the query `name`, including its dependencies as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_files = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    queries, dependencies, pending = {}, {}, {name}
    while pending:
        current = pending.pop()
        queries[current] = sql_files[current].read_text(encoding="utf-8")
        tokens = re.findall(
            r"\w+", _COMMENT_OR_STRING_PATTERN.sub("", queries[current])
        )
        dependencies[current] = sorted(sql_files.keys() & tokens)
        pending |= set(dependencies[current]) - queries.keys()
    ctes = (
        f"{cte_name} AS (\n{queries[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
