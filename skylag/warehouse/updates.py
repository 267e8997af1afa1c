"""Validation and conflict resolution rules for the correction feed.

An update identifies a flight by its key and either upserts (``U``) or deletes (``D``) its record.
For each key, the update with the latest ``reported_at`` wins, with nulls treated as oldest and ties
broken by the highest ``update_id``. Out-of-order or duplicate delivery does not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.numbers import try_parse_integer
from skylag.operators.casts import normalize_flights
from skylag.operators.joins import null_safe_join
from skylag.schema import CORE_COLUMNS, FLIGHT_KEY

# The columns that order a key's updates, most significant first.
PRECEDENCE_COLUMNS = {"reported_at": "timestamp_ntz", "update_id": "bigint"}

# Partition columns for message tables. A redelivered message keeps its original ``received_at``.
RECEIPT_MONTH_COLUMNS = {"receipt_year": "int", "receipt_month": "int"}


def rejection_reason() -> Column:
    """Return the reason a raw update is invalid, or null if it is valid."""
    is_known_kind = F.coalesce(F.col("change_kind").isin("U", "D"), F.lit(False))
    reason = F.when(~is_known_kind, "unknown change_kind")
    for name in FLIGHT_KEY:
        value = try_parse_integer(name) if name == "month" else F.col(name)
        reason = reason.when(value.isNull(), f"no usable {name}")
    return reason


def filter_valid_updates(updates_df: DataFrame) -> DataFrame:
    """Return the valid updates, typed and with a ``withdrawn`` flag that marks deletes."""
    valid_df = normalize_flights(updates_df.filter(rejection_reason().isNull()))
    return valid_df.withColumn("withdrawn", F.col("change_kind") == "D")


def get_latest_valid_updates(updates_df: DataFrame) -> DataFrame:
    """Return each key's latest valid update: typed values, precedence columns and ``withdrawn``."""
    return get_latest_per_key(filter_valid_updates(updates_df))


def get_latest_per_key(valid_df: DataFrame) -> DataFrame:
    """Deduplicate valid updates by key, keeping the one with the highest precedence."""
    value_columns = [name for name in CORE_COLUMNS if name not in FLIGHT_KEY]
    latest = F.max(F.struct(*PRECEDENCE_COLUMNS, "withdrawn", *value_columns)).alias(
        "latest"
    )
    # This aggregate sorts its input, which is much faster with a hash as the leading key.
    by_key = valid_df.groupBy(F.xxhash64(*FLIGHT_KEY), *FLIGHT_KEY)
    return by_key.agg(latest).select(*FLIGHT_KEY, "latest.*")


def filter_newer_updates(candidates_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Keep the candidates that supersede their key's applied update, or whose key has none."""
    precedence = F.struct(*PRECEDENCE_COLUMNS)
    current_df = applied_df.select(*FLIGHT_KEY, precedence.alias("standing"))
    joined_df = null_safe_join(candidates_df, current_df, FLIGHT_KEY, "left")
    return joined_df.filter(
        F.isnull("standing") | (precedence > F.col("standing"))
    ).drop("standing")


def with_default_update_columns(flights_df: DataFrame) -> DataFrame:
    """Add null precedence columns and a false ``withdrawn`` flag, marking flights as not updated."""
    null_columns = {
        name: F.lit(None).cast(sql_type)
        for name, sql_type in PRECEDENCE_COLUMNS.items()
    }
    return flights_df.withColumns(null_columns | {"withdrawn": F.lit(False)})


def with_receipt_month(updates_df: DataFrame) -> DataFrame:
    """Add the ``RECEIPT_MONTH_COLUMNS``, derived from ``received_at``."""
    date_parts = (F.year("received_at"), F.month("received_at"))
    return updates_df.withColumns(dict(zip(RECEIPT_MONTH_COLUMNS, date_parts)))


def receipt_period(updates_df: DataFrame, periods: int) -> Column:
    """Return a zero-based index into ``periods`` approximate quantile buckets of ``received_at``."""
    seconds = F.expr("bigint(received_at - TIMESTAMP_NTZ '1970-01-01')")
    probabilities = [period / periods for period in range(1, periods)]
    boundaries = updates_df.select(seconds.alias("seconds")).approxQuantile(
        "seconds", probabilities, 0.01
    )
    return sum(((seconds > boundary).cast("int") for boundary in boundaries), F.lit(0))
