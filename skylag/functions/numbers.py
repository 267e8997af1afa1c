"""Numeric parsing of string columns that never raises an error, with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylag.functions.columns import quoted

# Accepted formats for integers and decimal numbers. Leading and trailing spaces are allowed.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+([.][0-9]*)? *\z"
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"

TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def try_parse_integer(name: str, sql_type: str = "int") -> Column:
    """Parse a string column as an integer, truncating any fraction; null if invalid or too large.

    ``' 7 '``, ``'+4'`` and ``'-12.7'`` give 7, 4 and -12; ``'NA'``, ``'.5'`` and ``'1e2'`` give
    null. The last branch defines the behaviour. The first two are regex-free fast paths for the
    common cases, words and short plain integers, and halve the cost of casting a table.
    """
    quoted_name = quoted(name)
    parse_sql = f"""CASE
        WHEN {quoted_name} >= 'A' THEN NULL
        WHEN octet_length({quoted_name}) IN (1, 2, 3, 4) AND NOT contains({quoted_name}, '.')
            AND CAST(try_cast({quoted_name} AS {sql_type}) AS string) = {quoted_name}
            THEN try_cast({quoted_name} AS {sql_type})
        WHEN {quoted_name} RLIKE r'{INTEGER_PATTERN}'
            THEN try_cast(substring_index({quoted_name}, '.', 1) AS {sql_type})
    END"""
    return F.expr(parse_sql)


def try_parse_double(name: str) -> Column:
    """Parse a string column as a double; null if invalid, including ``'NaN'`` and ``'1f'``."""
    text = F.col(quoted(name))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def type_rank(name: str) -> Column:
    """Return the index in ``TYPE_WIDENING_ORDER`` of the narrowest type that fits the raw value."""
    text = F.col(quoted(name))
    integer_rank = (
        F.when(text.try_cast("int").isNotNull(), 0)
        .when(text.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        F.when(text.rlike(r"^[+-]?[0-9]+\z"), integer_rank)
        .when(text.rlike(DECIMAL_PATTERN), 2)
        .when(text.isNotNull(), 3)
    )


def positive_or_null(name: str) -> Column:
    """Replace non-positive values with null, so that aggregates include only delayed flights."""
    return F.when(F.col(name) > 0, F.col(name))
