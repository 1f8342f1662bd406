"""The ``.sql`` files beside the code, which state each exact result again in plain DuckDB SQL.

They are written for clarity and not for scale, and serve to check the jobs. A file reads the
tables by name, and also the results of the files that it lists in a ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_definition(name: str) -> str:
    """The file ``<name>.sql`` as one self-contained query. Its times are UTC, without a zone."""
    steps = ",\n".join(
        f"{step} AS (\n{_read_sql_files()[step]})"
        for step in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {steps}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    used = [
        other
        for line in _USES_PATTERN.findall(_read_sql_files()[name])
        for other in line.split(", ")
    ]
    return [step for other in used for step in _resolve_dependencies(other)] + [name]


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
