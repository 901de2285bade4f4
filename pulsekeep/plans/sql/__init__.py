"""Reference implementations of the plans in DuckDB SQL, over views named after the tables.

The queries favour clarity over scalability; the tests compare each plan with its query. A
placeholder like `{{beats}}` expands to the common table expressions in `shared/beats.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have a reference SQL query."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def render_sql(name: str) -> str:
    """Return the SQL for a plan with its placeholders expanded recursively."""
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: render_sql(f"shared/{match[1]}"), template
    )
