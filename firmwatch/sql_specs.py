"""DuckDB SQL reference implementations that the tests compare query results against.

Each spec is a file ``<package>/sql/<name>.sql`` next to the query's code, and reads the source
tables as views. A ``-- uses: a, b`` line makes other specs available as CTEs. A ``$name``
placeholder inlines another spec, which can then reference the tables in the enclosing scope.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path
from string import Template

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_spec(name: str) -> bool:
    """Return whether a SQL spec with this name exists."""
    return name in _files()


def sql_spec(name: str) -> str:
    """Build the SQL for the named spec, with its transitive dependencies as CTEs."""
    files = _files()
    statements: dict[str, str] = {}
    deps: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        template = Template(files[current].read_text(encoding="utf-8"))
        inlined = {
            identifier: sql_spec(identifier)
            for identifier in template.get_identifiers()
        }
        statements[current] = template.substitute(inlined)
        directives = _USES_PATTERN.findall(template.template)
        deps[current] = [
            dep for directive in directives for dep in directive.split(", ")
        ]
        pending.extend(dep for dep in deps[current] if dep not in statements)
    ctes = (
        f"{spec} AS (\n{statements[spec]})"
        for spec in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
