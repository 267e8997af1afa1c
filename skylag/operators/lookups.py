"""Join flights to the carrier and airport lookup tables.

Flights are inner-joined on an exact code: a flight with an unmatched code is dropped, and one
whose code appears twice in the lookup is counted twice. No join hints are used. Spark broadcasts
a lookup when it is within the session's broadcast threshold and shuffles otherwise.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.columns import quoted


@dataclass(frozen=True)
class Lookup:
    """A lookup table whose join column, ``key``, is named after the foreign key referencing it."""

    key: str
    rows: DataFrame

    @property
    def attributes(self) -> list[str]:
        """The non-key columns that a join adds."""
        return [name for name in self.rows.columns if name != self.key]

    def attach(self, df: DataFrame) -> DataFrame:
        """Inner-join ``df`` to the lookup and append the attribute columns."""
        return df.join(self.rows, self.key).select(
            *map(quoted, df.columns), *self.attributes
        )

    def scale(self, totals: DataFrame, measures: Iterable[str]) -> DataFrame:
        """Join to the deduplicated lookup, multiplying ``measures`` by the duplicate count."""
        lookup_counts = self.rows.groupBy(*self.rows.columns).agg(
            F.count("*").alias("lookup_rows")
        )
        scaled_cols = {name: F.col(name) * F.col("lookup_rows") for name in measures}
        return (
            totals.join(lookup_counts, self.key)
            .withColumns(scaled_cols)
            .drop("lookup_rows")
        )

    def keep_known(self, df: DataFrame) -> DataFrame:
        """Keep the rows of ``df`` whose key exists in the lookup, without duplicating them.

        Spark would push a semi join below an aggregate and evaluate it for every flight. An inner
        join to the distinct keys is not pushed down, so it runs only on the aggregated rows.
        """
        return df.join(self.rows.select(self.key).distinct(), self.key).select(
            *df.columns
        )

    def usage(self, flights: DataFrame) -> DataFrame:
        """Return every lookup row with its count of matching ``flights``."""
        flight_counts = flights.groupBy(self.key).agg(F.count("*").alias("flights"))
        return self.rows.join(flight_counts, self.key, "left").fillna(0, ["flights"])


def carrier_code_lookup(carriers: DataFrame) -> Lookup:
    """Build a carrier lookup with only the join key."""
    return Lookup("uniquecarrier", carriers.selectExpr("code AS uniquecarrier"))


def carrier_name_lookup(carriers: DataFrame) -> Lookup:
    """Build a carrier lookup that adds ``airline_name``."""
    lookup_df = carriers.selectExpr(
        "code AS uniquecarrier", "description AS airline_name"
    )
    return Lookup("uniquecarrier", lookup_df)


def airport_lookup(airports: DataFrame, role: str, *attributes: str) -> Lookup:
    """Build an airport lookup keyed on ``role`` that adds ``<role>_<attribute>`` columns."""
    attribute_exprs = [f"{attribute} AS {role}_{attribute}" for attribute in attributes]
    return Lookup(role, airports.selectExpr(f"iata AS {role}", *attribute_exprs))


def with_carrier(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add ``airline_name`` to each flight."""
    return carrier_name_lookup(carriers).attach(flights)


def with_airport(
    flights: DataFrame, airports: DataFrame, role: str = "dest"
) -> DataFrame:
    """Add the name, city and state of the airport in the ``role`` column."""
    return airport_lookup(airports, role, "airport", "city", "state").attach(flights)


def with_cities(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``origin_city`` and ``dest_city`` to each flight."""
    with_origin_city = airport_lookup(airports, "origin", "city").attach(flights)
    return airport_lookup(airports, "dest", "city").attach(with_origin_city)
