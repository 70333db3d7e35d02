"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each package keeps them in its ``sql`` folder, one result per file. They share nothing with the Spark
code and are not written to scale, so they serve as an independent check.

``{name}`` in a statement expands to the statement in ``name.sql``. To run one on other rows, shadow
its input with a CTE: ``WITH incident_raw AS (FROM incident_corrections) FROM {staged}``.
"""

import re
from pathlib import Path


def expand_references(sql: str) -> str:
    """Make a statement self-contained by inlining each ``{name}`` reference as a subquery."""
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"(\n{get_statement(match[1])})", sql)


def get_statement(name: str) -> str:
    """Load the named statement and expand its references, so it reads only the input tables."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return expand_references(path.read_text(encoding="utf-8"))
