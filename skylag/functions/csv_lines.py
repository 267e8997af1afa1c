"""Parsing and validation of single CSV lines with RFC 4180 quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so matching takes linear time on any input.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_WELL_QUOTED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_COMMA_AND_FIELD = rf',(?:"({_QUOTED_TEXT})"(?=,|\z)|([^,]*+))'


def is_well_quoted(line: Column) -> Column:
    """Check that every quote in the line opens a field, closes one or is escaped by doubling."""
    return ~line.contains('"') | line.rlike(_WELL_QUOTED_LINE)


def split_fields(line: Column, max_fields: int | None = None) -> Column:
    """Split a CSV line into an array of unquoted fields.

    If ``max_fields`` is set, any fields beyond it are returned together as one extra element.

    Unlike ``from_csv``, this exposes the field count and accepts lines of any length. Most lines
    have no quotes and are split on commas. In the rest, each delimiter is first replaced with a
    newline, the only character that cannot occur within a line.
    """
    newline_delimited = F.regexp_replace(
        F.concat(F.lit(","), line), _COMMA_AND_FIELD, "\n$1$2"
    )
    unquoted = F.replace(F.substr(newline_delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    limit = -1 if max_fields is None else max_fields + 1
    return F.when(line.contains('"'), F.split(unquoted, "\n", limit)).otherwise(
        F.split(line, ",", limit)
    )
