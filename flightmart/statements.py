"""Reference SQL implementations of the queries.

Each package keeps them in its ``sql`` folder. They are written for DuckDB, for clarity rather
than for scale, and the tests compare the Spark jobs' results against them.

A statement declares its dependencies in a ``-- uses:`` line. There, ``typed(raw_flights)`` expands
to a CTE named ``typed_raw_flights``: the statement ``typed`` with ``raw_flights`` as ``:input``.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load the statement ``name`` as a self-contained query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _expand_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _expand_ctes(reference: str) -> dict[str, str]:
    name, _, input_table = reference.rstrip(")").partition("(")
    sql = SQL_FILES[name].read_text().replace(":input", input_table)
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    ctes = {}
    for dependency in uses_match[1].split(", ") if uses_match else []:
        ctes |= _expand_ctes(dependency)
    return ctes | {f"{name}_{input_table}" if input_table else name: sql}
