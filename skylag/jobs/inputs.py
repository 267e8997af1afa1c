"""CSV input configuration for the report jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from skylag.sources.flight_files import read_by_header
from skylag.sources.lookup_files import read_airports_by_header, read_carriers_by_header
from skylag.sources.tables import FlightTables


@dataclass(frozen=True)
class CsvInputs:
    """Paths to the flights directory and the carrier and airport lookup files.

    Flight files are named ``<year>.csv`` and discovered recursively. Columns are resolved by header
    name. ``null_text`` is the string that represents a null value. If ``further_columns`` is set,
    flight columns outside the standard schema are also kept.
    """

    flights: str
    carriers: str
    airports: str
    null_text: str = ""
    further_columns: bool = False

    def read(self, spark: SparkSession, year: int | None = None) -> FlightTables:
        """Read the typed tables, loading flights for ``year`` or for all years if omitted."""
        pattern = f"{'*' if year is None else year}.csv"
        options = {"null_text": self.null_text, "further_columns": self.further_columns}
        scan = read_by_header(spark, self.flights, pattern, **options)
        if not scan.files:
            raise FileNotFoundError(f"no flight file named {pattern} in {self.flights}")
        return FlightTables(
            scan.flights,
            read_carriers_by_header(spark, self.carriers, self.null_text).complete(),
            read_airports_by_header(spark, self.airports, self.null_text).complete(),
        )
