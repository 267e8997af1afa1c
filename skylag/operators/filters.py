"""Flight filters. All expect typed flight data and match codes exactly."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.calendar import flight_date
from skylag.functions.columns import all_not_null, prevent_filter_pushdown

AirportCodes = str | Iterable[str] | None


def filter_delayed(flights: DataFrame, measure: str, threshold: int = 0) -> DataFrame:
    """Keep flights whose ``measure`` exceeds ``threshold`` minutes; null delays are dropped."""
    return flights.filter(F.col(measure) > threshold)


def filter_by_airports(
    flights: DataFrame, codes: AirportCodes, role: str = "dest"
) -> DataFrame:
    """Keep flights whose ``role`` column (origin or dest) matches ``codes``; None keeps all."""
    if codes is None:
        return flights
    return flights.filter(
        F.col(role).isin([codes] if isinstance(codes, str) else list(codes))
    )


def filter_by_year(flights: DataFrame, year: int) -> DataFrame:
    """Keep flights from the given year."""
    return flights.filter(F.col("year") == year)


def filter_before_month(flights: DataFrame, month: int) -> DataFrame:
    """Keep flights before ``month`` (exclusive); for example, 3 keeps January and February."""
    return flights.filter(F.col("month") < month)


def filter_valid_dates(flights: DataFrame) -> DataFrame:
    """Keep flights whose year, month and day form a valid date, and add it as ``flight_date``."""
    dated_flights = flights.withColumn("flight_date", flight_date())
    return filter_on_computed_columns(
        dated_flights, ["flight_date"], all_not_null("flight_date")
    )


def filter_on_computed_columns(
    df: DataFrame, columns: Sequence[str], condition: Column
) -> DataFrame:
    """Filter on ``columns`` that are expensive to compute and also needed downstream.

    Blocks predicate pushdown so each column is evaluated once, instead of being recomputed for
    every reference in ``condition``.
    """
    packed = df.withColumn("computed", prevent_filter_pushdown(F.struct(*columns)))
    unpacked = packed.withColumns({name: F.col("computed")[name] for name in columns})
    return unpacked.drop("computed").filter(condition)
