"""The core delay analyses: average delay of delayed flights.

Averages cover delayed flights only, combine all years, and count a flight once for each matching
carrier row. Airport filters apply to the destination, even when the measure is the departure
delay; use ``role="origin"`` to filter by origin.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.calendar import month_label, weekday_label
from skylag.functions.columns import ascending
from skylag.operators.aggregates import aggregate_totals
from skylag.operators.filters import AirportCodes, filter_by_airports
from skylag.operators.lookups import (
    Lookup,
    airport_lookup,
    carrier_code_lookup,
    carrier_name_lookup,
)
from skylag.operators.ranking import add_row_number, top_k
from skylag.plans.lineage import materialize
from skylag.schema import DELAY_MEASURES

_DIMENSIONS = ("month", "dayofweek", "uniquecarrier", "origin", "dest")
_LATE_FLAG_COLUMNS = tuple(f"{measure}_late" for measure in DELAY_MEASURES)
_CARRIER_KEYS = ("uniquecarrier", "airline_name")
_CITY_PAIR_KEYS = ("airline_name", "origin_city", "dest_city")


@dataclass(frozen=True)
class DelayCube:
    """A fact table with the dimensions and measures needed to compute average delays.

    For each delay measure, a row of ``facts`` holds a late flag, the count of non-null values and
    their sum. A row can therefore represent a single flight or an aggregate of many.
    """

    facts: DataFrame
    carriers: DataFrame

    @classmethod
    def of(
        cls, flights: DataFrame, carriers: DataFrame, threshold: int = 0
    ) -> DelayCube:
        """Build a cube from typed flights, flagging delays over ``threshold`` minutes as late."""
        measure_exprs = []
        for measure in DELAY_MEASURES:
            measure_exprs += [
                f"{measure} > {threshold:d} AS {measure}_late",
                f"CAST({measure} IS NOT NULL AS int) AS {measure}_values",
                f"{measure} AS {measure}_minutes",
            ]
        return cls(flights.selectExpr(*_DIMENSIONS, *measure_exprs), carriers)

    def condensed(self) -> DelayCube:
        """Eagerly pre-aggregate and materialize the facts so later queries do not rescan flights.

        The result size is bounded by routes, carriers and the calendar, not by the flight count.
        """
        keys = [*_DIMENSIONS, *_LATE_FLAG_COLUMNS]
        sums = {name: F.sum(name) for name in self.facts.columns if name not in keys}
        return replace(
            self,
            facts=materialize(aggregate_totals(self.facts, keys, sums), "delay-totals"),
        )

    def at(self, airports: AirportCodes, role: str = "dest") -> DelayCube:
        """Filter the cube to flights to or from ``airports``, which are aggregated together."""
        return replace(self, facts=filter_by_airports(self.facts, airports, role))

    def by_month(self, measure: str, alias: str = "average_delay") -> DataFrame:
        """Return the average delay per month, in calendar order."""
        averages = self._means(
            ["month"], measure, alias, [carrier_code_lookup(self.carriers)]
        )
        labelled = averages.select("month", month_label().alias("month_name"), alias)
        return labelled.orderBy(*ascending("month"))

    def by_weekday(self, measure: str, alias: str = "average_delay") -> DataFrame:
        """Return the average delay per weekday, starting with Monday."""
        averages = self._means(
            ["dayofweek"], measure, alias, [carrier_code_lookup(self.carriers)]
        )
        labelled = averages.select(
            "dayofweek", weekday_label().alias("week_day"), alias
        )
        return labelled.orderBy(*ascending("dayofweek"))

    def by_carrier(self, measure: str, alias: str = "average_delay") -> DataFrame:
        """Return the average delay per carrier code and name, sorted by code."""
        averages = self._means(
            _CARRIER_KEYS, measure, alias, [carrier_name_lookup(self.carriers)]
        )
        return averages.orderBy(*ascending(*_CARRIER_KEYS))

    def carrier_ranking(
        self,
        measure: str,
        alias: str = "average_delay",
        *,
        delayed_on: str | None = None,
    ) -> DataFrame:
        """Rank carriers by average delay, lowest first, adding a ``position`` column.

        If ``delayed_on`` is set, flights are filtered on that measure instead. The average then
        includes early flights too. A carrier with no values gets a null average and ranks last.
        """
        averages = self._means(
            _CARRIER_KEYS,
            measure,
            alias,
            [carrier_name_lookup(self.carriers)],
            delayed_on,
        )
        return add_row_number(averages, ascending(alias, *_CARRIER_KEYS))

    def by_city_pair(
        self, airports: DataFrame, measure: str, alias: str = "average_delay"
    ) -> DataFrame:
        """Return the average delay per airline name, origin and destination city, lowest first."""
        averages = self._city_pair_means(airports, measure, alias)
        return averages.orderBy(*ascending(alias, *_CITY_PAIR_KEYS))

    def best_city_pairs(
        self, airports: DataFrame, measure: str, k: int, alias: str = "average_delay"
    ) -> DataFrame:
        """Return the top ``k`` rows of ``by_city_pair``, adding a ``position`` column."""
        averages = self._city_pair_means(airports, measure, alias)
        return top_k(averages, ascending(alias, *_CITY_PAIR_KEYS), k)

    def _city_pair_means(
        self, airports: DataFrame, measure: str, alias: str
    ) -> DataFrame:
        lookups = [
            carrier_name_lookup(self.carriers),
            airport_lookup(airports, "origin", "city"),
            airport_lookup(airports, "dest", "city"),
        ]
        return self._means(_CITY_PAIR_KEYS, measure, alias, lookups)

    def _means(
        self,
        keys: Sequence[str],
        measure: str,
        alias: str,
        lookups: Sequence[Lookup],
        delayed_on: str | None = None,
    ) -> DataFrame:
        if not {measure, delayed_on or measure} <= set(DELAY_MEASURES):
            raise ValueError(f"a delay measure is one of {', '.join(DELAY_MEASURES)}")
        delayed = self.facts.filter(F.col(f"{delayed_on or measure}_late"))
        sums = {
            "values": F.sum(f"{measure}_values"),
            "minutes": F.sum(f"{measure}_minutes"),
        }
        totals = aggregate_totals(delayed, keys, sums, lookups)
        return totals.select(*keys, F.try_divide("minutes", "values").alias(alias))
