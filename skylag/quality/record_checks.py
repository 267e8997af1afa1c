"""Row-level validation of flight records: valid dates and consistent delays and durations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.calendar import flight_date
from skylag.functions.columns import prevent_filter_pushdown
from skylag.functions.numbers import try_parse_integer
from skylag.schema import DELAY_CAUSES, NUMBER_TEXT_COLUMNS
from skylag.sources.sinks import Publisher

# The failure condition of each check on a typed record. A condition that evaluates to null passes.
CHECKS = {
    "bad_date": "flight_date IS NULL",
    "bad_weekday": "flight_date IS NOT NULL AND NOT dayofweek <=> weekday(flight_date) + 1",
    "bad_elapsed": "arrdelay - depdelay != actualelapsedtime - crselapsedtime",
    "bad_causes": f"arrdelay >= 15 AND arrdelay != {' + '.join(DELAY_CAUSES)}",
}


def find_invalid_records(raw_flights_df: DataFrame) -> DataFrame:
    """Return the raw records that fail any check, with the check names in ``failed_checks``."""
    numeric_columns = [*NUMBER_TEXT_COLUMNS, "actualelapsedtime", "crselapsedtime"]
    typed_df = raw_flights_df.select(
        F.struct("*").alias("record"),
        "year",
        "dayofmonth",
        "dayofweek",
        *(
            try_parse_integer(name).cast("bigint").alias(name)
            for name in numeric_columns
        ),
    )
    return (
        typed_df.withColumn("flight_date", flight_date())
        .select(
            "record", prevent_filter_pushdown(_failed_check_names()).alias("failed")
        )
        .filter("failed != ''")
        .select("record.*", F.split("failed", ",").alias("failed_checks"))
    )


def validate_records(raw_flights_df: DataFrame, publisher: Publisher) -> DataFrame:
    """Publish the invalid records as ``quarantine`` and count the failures per carrier."""
    quarantined_df = publisher.publish(
        "quarantine", find_invalid_records(raw_flights_df)
    )
    failure_counts_df = quarantined_df.groupBy("uniquecarrier").agg(
        *(
            F.count_if(F.array_contains("failed_checks", name)).alias(name)
            for name in CHECKS
        ),
        F.count("*").alias("bad_flights"),
    )
    flight_counts_df = raw_flights_df.groupBy("uniquecarrier").agg(
        F.count("*").alias("flights")
    )
    counts_df = flight_counts_df.unionByName(
        failure_counts_df, allowMissingColumns=True
    ).fillna(0)
    return counts_df.groupBy("uniquecarrier").agg(
        *(F.sum(name).alias(name) for name in ("flights", *CHECKS, "bad_flights"))
    )


def _failed_check_names() -> Column:
    return F.concat_ws(
        ",", *(F.when(F.expr(condition), name) for name, condition in CHECKS.items())
    )
