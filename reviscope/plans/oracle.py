"""Reference SQL for DuckDB that states what several jobs return.

Each ``sql/<name>.sql`` file is a query over the raw tables registered as
views under their own names.  A ``{other}`` placeholder stands for the
query in ``sql/other.sql``, used as a subquery.  The SQL is written
independently of the Spark plans (row numbers over whole series and
ASOF joins, integer arithmetic for exact rounding) so the two can check
each other.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def _raw(name: str) -> str:
    return resources.files("reviscope.plans").joinpath(f"sql/{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The self-contained SQL text of ``name`` with every placeholder expanded."""
    def expand(match: re.Match) -> str:
        return "(\n" + reference_sql(match.group(1)) + "\n)"
    text = "\n".join(line for line in _raw(name).splitlines()
                     if not line.lstrip().startswith("--"))
    return _PLACEHOLDER.sub(expand, text)


def available() -> list[str]:
    """Names of all reference queries."""
    folder = resources.files("reviscope.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
