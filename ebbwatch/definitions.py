"""Reference definitions of the jobs as single-node DuckDB SQL.

The ``sql`` directories next to the jobs contain one file per job, named after it.
They document the results, and the tests compare the Spark jobs against them.
``$name`` expands to the contents of ``name.sql``; files that start with an
underscore are only used as shared fragments.
"""

from __future__ import annotations

import re
from pathlib import Path


def get_sql_definitions() -> dict[str, str]:
    """Return the fully expanded SQL of each job that has a definition, keyed by job name."""
    templates = {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }

    def expand_template(name: str) -> str:
        return re.sub(
            r"\$([a-z_]\w*)",
            lambda match: f"\n{expand_template(match[1])}",
            templates[name],
        )

    return {
        name: expand_template(name) for name in templates if not name.startswith("_")
    }
