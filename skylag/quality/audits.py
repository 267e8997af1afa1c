"""Audits for duplicate records, unparseable numbers and missing or duplicate lookup codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.numbers import try_parse_integer
from skylag.plans.lineage import checkpoint
from skylag.plans.sizing import repartition_by_row_count
from skylag.schema import NUMBER_TEXT_COLUMNS
from skylag.sources.tables import FlightTables

# Size of the duplicate-fingerprint bitmap in 64-bit words; small enough to always broadcast.
_BITMAP_WORDS = 2**19


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add the occurrence count as ``copies``, without casting or trimming.

    A first pass shuffles only a hash fingerprint of each row and flags the repeated ones in a
    bitmap. Unflagged rows are unique and skip the shuffle. Flagged rows are compared on all
    columns, so hash collisions do not affect the result. ``df`` must return the same rows on
    every scan.
    """
    # Maps cannot be hashed, and collated strings can compare equal but hash differently.
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "collate" not in dtype
    ]
    hashed_df = df.withColumn("_fingerprint", F.xxhash64(F.lit(0), *hashable_columns))
    word_index = F.expr(f"pmod(shiftright(_fingerprint, 6), {_BITMAP_WORDS})")
    bit_mask = F.expr("shiftleft(1L, int(_fingerprint & 63))")
    bitmap = checkpoint(
        repartition_by_row_count(
            hashed_df.select("_fingerprint"), ["_fingerprint"], df.count()
        )
        .groupBy("_fingerprint")
        .count()
        .filter("count > 1")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    joined_df = hashed_df.join(
        F.broadcast(bitmap.frame), word_index == F.col("_word"), "left"
    )
    is_possible_duplicate = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    unique_df = joined_df.filter(~is_possible_duplicate).select(
        *df.columns, F.expr("1L AS copies")
    )
    return unique_df.union(
        joined_df.filter(is_possible_duplicate).groupBy(*df.columns).count()
    )


def profile_number_cells(raw_flights_df: DataFrame) -> DataFrame:
    """Count null, ``NA``, valid and invalid values per numeric string column, with min and max.

    Values are grouped first so that each distinct string is parsed only once per column.
    """
    columns = list(NUMBER_TEXT_COLUMNS)
    value_counts_df = (
        raw_flights_df.select(columns)
        .unpivot([], columns, "column_name", "cell")
        .groupBy("column_name", "cell")
        .agg(F.count("*").alias("cells"))
        .withColumn("number", try_parse_integer("cell"))
    )
    zero_counts_df = raw_flights_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(columns)).alias("column_name"), F.lit(0).alias("cells")
    )
    return (
        value_counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(cell IS NULL, cells, 0)) AS null_cells"),
            F.expr("sum(if(trim(cell) = 'NA', cells, 0)) AS na_cells"),
            F.expr("sum(if(number IS NOT NULL, cells, 0)) AS number_cells"),
            F.expr(
                "sum(if(trim(cell) != 'NA' AND number IS NULL, cells, 0)) AS bad_cells"
            ),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
        )
    )


def audit_lookup_codes(tables: FlightTables) -> DataFrame:
    """Return the codes in use that do not match exactly one lookup row, with their flight counts.

    Lookup joins drop these flights if ``lookup_rows`` is 0 and duplicate them if it is above 1.
    """
    join_keys = ["column_name", "code"]
    flight_counts_df = (
        tables.flights.groupBy("uniquecarrier", "origin", "dest")
        .count()
        .unpivot("count", ["uniquecarrier", "origin", "dest"], *join_keys)
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("flights"))
    )
    lookup_counts_df = (
        tables.carriers.selectExpr("'uniquecarrier' AS column_name", "code")
        .union(tables.airports.selectExpr("explode(array('origin', 'dest'))", "iata"))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("lookup_rows"))
    )
    audit_df = flight_counts_df.join(lookup_counts_df, join_keys, "left").fillna(
        0, ["lookup_rows"]
    )
    return audit_df.filter("lookup_rows != 1").select(
        *join_keys, "lookup_rows", "flights"
    )
