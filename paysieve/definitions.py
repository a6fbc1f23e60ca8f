"""Reference SQL definitions of each job's expected output.

A job's ``.sql`` file sits next to its code. It is written for DuckDB, favouring clarity over
scalability, and the tests compare the Spark job's output against it. A ``${name}`` placeholder
expands to the statement in ``name.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _files()


def load_definition(name: str) -> str:
    """Load the statement in ``<name>.sql`` and expand its placeholders."""
    return expand_definitions(_files()[name].read_text(encoding="utf-8"))


def expand_definitions(statement: str) -> str:
    """Replace each ``${name}`` in ``statement`` with that definition as a subquery."""
    template = Template(statement)
    return template.safe_substitute(
        {name: f"(\n{load_definition(name)})" for name in template.get_identifiers()}
    )
