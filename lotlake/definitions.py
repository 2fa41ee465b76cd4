"""Reference SQL definitions of the job outputs, in DuckDB's dialect, over the named raw tables.

Each is stored in a `.sql` file next to the code it describes. They favor obvious correctness over
scalability. A `-- uses: a, b` line declares the other definitions that a file depends on.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def definition_files() -> dict[str, Path]:
    """Map each definition name to its SQL file."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def definition(name: str) -> str:
    """Return the named definition as a self-contained SQL statement."""
    return resolve_definitions(_text(name))


def resolve_definitions(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            if name not in dependencies:
                collect_dependencies(_text(name))
                dependencies[name] = _text(name)

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def _text(name: str) -> str:
    return definition_files()[name].read_text(encoding="utf-8")
