"""A star schema of the flights, in which every fact matches exactly one row per dimension join."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.calendar import flight_date, month_label, weekday_label
from skylag.functions.columns import all_not_null, ascending
from skylag.functions.numbers import positive_or_null
from skylag.operators.aggregates import aggregate_totals
from skylag.operators.lookups import Lookup
from skylag.operators.ranking import top_k
from skylag.plans.lineage import checkpoint
from skylag.sources.sinks import Publisher
from skylag.sources.tables import FlightTables
from skylag.warehouse.versioned_table import VersionedTable

# Maps each foreign key of the fact table to its source column and the dimension it references.
FOREIGN_KEYS = {
    "carrier_key": ("uniquecarrier", "carriers"),
    "origin_key": ("origin", "airports"),
    "dest_key": ("dest", "airports"),
    "date_key": ("flight_date", "dates"),
}


class FlightMart:
    """A data mart of the tables ``facts``, ``carriers``, ``airports`` and ``dates`` at ``path``.

    A dimension has one row, with a hashed surrogate ``key``, for each value in its lookup table or
    in the flights, including null. Each version is written to a new directory and atomically
    replaces the previous one for readers once its foreign keys have been validated.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._current = VersionedTable(spark, f"{path}/current", {"edition": "string"})

    def publish(self, tables: FlightTables) -> None:
        """Write and validate all four tables. Duplicate codes use the lookup row sorting first."""
        version_name = f"edition-{uuid.uuid4().hex}"
        publisher = Publisher(f"{self._path}/{version_name}")
        keys = {key: _key(column) for key, (column, _) in FOREIGN_KEYS.items()}
        flights_df = tables.flights.withColumn("flight_date", flight_date())
        facts_df = publisher.publish("facts", flights_df.withColumns(keys))
        stack_args = [
            f"'{target}', {key}, string({column})"
            for key, (column, target) in FOREIGN_KEYS.items()
        ]
        references_df = facts_df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (target, key, code)"
        )
        fact_keys_df = checkpoint(references_df.distinct()).frame
        dimensions = {
            name: publisher.publish(name, dimension_df)
            for name, dimension_df in _build_dimensions(tables, fact_keys_df).items()
        }
        _validate_foreign_keys(fact_keys_df, dimensions)
        pointer_df = self._spark.range(1, numPartitions=1).select(
            F.lit(version_name).alias("edition")
        )
        self._current.commit(pointer_df, replacing=self._current.partitions)

    def read(self) -> dict[str, DataFrame]:
        """Return the four tables of the latest published version, keyed by name."""
        if not self._current.version:
            raise FileNotFoundError(f"nothing has been published at {self._path}")
        version_path = f"{self._path}/{self._current.read().first().edition}"
        names = ("facts", "carriers", "airports", "dates")
        return {
            name: self._spark.read.parquet(f"{version_path}/{name}") for name in names
        }

    def quarterly_delays(self) -> DataFrame:
        """Aggregate flights and late arrivals by quarter, airline, origin and destination state."""
        mart = self.read()
        positive_delay = positive_or_null("arrdelay")
        attributes = {
            "date_key": ["year", "quarter"],
            "carrier_key": ["description AS airline_name"],
            "origin_key": ["state AS origin_state"],
            "dest_key": ["state AS dest_state"],
        }
        lookups = [
            Lookup(key, mart[FOREIGN_KEYS[key][1]].selectExpr(f"key AS {key}", *exprs))
            for key, exprs in attributes.items()
        ]
        group_keys = [name for lookup in lookups for name in lookup.attributes]
        totals = {
            "flights": F.count("*"),
            "late_flights": F.count(positive_delay),
            "minutes": F.sum(positive_delay),
        }
        totals_df = aggregate_totals(mart["facts"], group_keys, totals, lookups)
        mean_delay = F.try_divide("minutes", "late_flights")
        return totals_df.withColumn("average_arrival_delay", mean_delay).drop("minutes")


def _key(column: str) -> Column:
    return F.xxhash64(F.col(column).cast("string"))


def _build_dimensions(
    tables: FlightTables, fact_keys_df: DataFrame
) -> dict[str, DataFrame]:
    def get_referenced_codes(name: str) -> DataFrame:
        return fact_keys_df.filter(F.col("target") == name).select("code")

    def build_dimension(
        name: str, lookup_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        deduplicated_df = top_k(
            lookup_df.filter(all_not_null("code")),
            ascending(*order_by),
            1,
            within=["code"],
        )
        codes_df = get_referenced_codes(name).union(lookup_df.select("code")).distinct()
        enriched_df = codes_df.join(deduplicated_df.drop("position"), "code", "left")
        return enriched_df.select(_key("code").alias("key"), "*")

    airports_df = tables.airports.withColumnRenamed("iata", "code")
    dates_df = get_referenced_codes("dates").select(
        _key("code").alias("key"), F.to_date("code").alias("date")
    )
    return {
        "carriers": build_dimension("carriers", tables.carriers, ["description"]),
        "airports": build_dimension(
            "airports", airports_df, ["state", "city", "airport", "lat", "lon"]
        ),
        "dates": dates_df.selectExpr(
            "*",
            "year(date) AS year",
            "quarter(date) AS quarter",
            "month(date) AS month",
            "weekday(date) + 1 AS dayofweek",
        ).withColumns({"month_name": month_label(), "week_day": weekday_label()}),
    }


def _validate_foreign_keys(
    fact_keys_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    all_keys_df = fact_keys_df.selectExpr("target", "key", "0 AS members")
    for name, dimension_df in dimensions.items():
        all_keys_df = all_keys_df.union(
            dimension_df.select(F.lit(name), "key", F.lit(1))
        )
    counts_df = all_keys_df.groupBy("target", "key").agg(
        F.sum("members").alias("members")
    )
    if violation := counts_df.filter("members != 1").first():
        raise ValueError(
            f"the key {violation.key} meets {violation.members} members of {violation.target}"
        )
