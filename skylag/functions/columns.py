"""Small general-purpose column helpers."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(operator.and_, (F.isnotnull(name) for name in names))


def ascending(*names: str) -> list[Column]:
    """Return the sort order that all results use to break ties: ascending, nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expression so that filters are not pushed through it, leaving its value unchanged.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. It does not push filters through a generator, so exploding a one-element array
    ensures that an expensive expression is evaluated only once per row.
    """
    return F.explode(F.array(expr))
