"""DuckDB SQL equivalents of the named queries, used to validate results independently.

Each query's SQL is stored in ``sql/<function name>.sql`` in its package. It may reference the input
tables, the CTEs in ``shared_relations.sql`` and the ``whole_number(column)`` macro.
"""

import re
import sys
from collections.abc import Callable
from importlib import resources

_INTEGER_CAST_TEMPLATE = (
    r"TRY_CAST(regexp_extract(\1, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER)"
)


def get_equivalent_sql(query: Callable) -> str | None:
    """Return self-contained SQL over the input tables, or None if the query has no equivalent."""
    package = sys.modules[query.__module__].__package__
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return add_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def add_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to ``statement`` and expand the ``whole_number`` macro."""
    shared_ctes = (resources.files(__package__) / "shared_relations.sql").read_text(
        "utf-8"
    )
    full_sql = f"{shared_ctes}SELECT * FROM (\n{statement})"
    return re.sub(r"whole_number\(([\w.\[\]]+)\)", _INTEGER_CAST_TEMPLATE, full_sql)
