"""Type inference and casting for string columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.columns import quoted
from skylag.functions.numbers import (
    TYPE_WIDENING_ORDER,
    try_parse_double,
    try_parse_integer,
    type_rank,
)
from skylag.schema import NUMBER_TEXT_COLUMNS

_INTEGER_TYPES = {
    "tinyint",
    "byte",
    "smallint",
    "short",
    "int",
    "integer",
    "bigint",
    "long",
}


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``types``, preserving names and order; invalid values become null."""
    dtypes_by_name = {name.lower(): (name, sql_type) for name, sql_type in df.dtypes}
    missing_cols = [name for name in types if name.lower() not in dtypes_by_name]
    if missing_cols:
        raise ValueError(f"no such columns: {', '.join(missing_cols)}")
    casts = {}
    for requested_name, target_type in types.items():
        name, source_type = dtypes_by_name[requested_name.lower()]
        if source_type != target_type:
            casts[name] = _lenient_cast(name, source_type, target_type.lower())
    return df.withColumns(casts) if casts else df


def infer_number_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column, in a single pass."""
    values_df = df.unpivot([], list(columns), "name", "cell").filter("cell IS NOT NULL")
    type_ranks = dict(
        values_df.distinct().groupBy("name").agg(F.max(type_rank("cell"))).collect()
    )
    return {name: TYPE_WIDENING_ORDER[type_ranks.get(name, -1)] for name in columns}


def unpack_fields(
    records: DataFrame,
    field_indices: Sequence[int],
    types: Mapping[str, str],
    null_text: str = "",
) -> DataFrame:
    """Expand the ``fields`` array into columns of ``types``, read from ``field_indices``."""
    field_cols = []
    for (name, sql_type), index in zip(types.items(), field_indices, strict=True):
        field = F.expr(f"get(fields, {index})" if index >= 0 else "string(NULL)")
        # A numeric cast already turns the null marker into null, unless the marker looks numeric.
        nulled_by_cast = sql_type != "string" and not any(map(str.isdigit, null_text))
        field_cols.append(
            (field if nulled_by_cast else F.nullif(field, F.lit(null_text))).alias(name)
        )
    passthrough_cols = [
        name for name in records.columns if name != "fields" and name not in types
    ]
    return cast_columns(records.select(*passthrough_cols, *field_cols), types)


def normalize_flights(flights: DataFrame) -> DataFrame:
    """Cast the month and any of the seven delay columns that are present to integers."""
    numeric_cols = [
        name for name in flights.columns if name.lower() in NUMBER_TEXT_COLUMNS
    ]
    return cast_columns(flights, dict.fromkeys(numeric_cols, "int"))


def fill_missing(
    flights: DataFrame, value: int = 0, subset: Sequence[str] | None = None
) -> DataFrame:
    """Normalize the flights, then fill nulls in numeric columns. String columns keep their nulls.

    No analysis applies this implicitly, because a null delay does not mean a flight was on time.
    """
    return normalize_flights(flights).fillna(value, subset)


def _lenient_cast(name: str, source_type: str, target_type: str) -> Column:
    if source_type == "string" and target_type in _INTEGER_TYPES:
        return try_parse_integer(name, target_type)
    if source_type == "string" and target_type == "double":
        return try_parse_double(name)
    return F.col(quoted(name)).try_cast(target_type)
