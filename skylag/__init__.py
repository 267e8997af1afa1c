"""Flight punctuality and route-network analytics on PySpark."""

from skylag.sources.tables import FlightTables

__all__ = ["FlightTables"]
