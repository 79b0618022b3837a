"""Reference implementations of the jobs in plain DuckDB SQL.

The files in the ``sql`` directories ignore scalability and storage, which keeps them short enough to
review by hand. Tests compare each job's output with its reference query; jobs never run these queries.
A ``{{name}}`` placeholder expands to the named definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_definition(name: str) -> str:
    """Load a reference query and expand its placeholders. It expects views named after the warehouse tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", template
    )


def has_definition(name: str) -> bool:
    return name in _SQL_FILES
